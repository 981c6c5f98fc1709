"""Literal-cell parsing and catalog building, checked against Python's own literal parser."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.functions.literals import extract_job, extract_names, is_list_literal
from reelrank.operators import catalog as cat
from reelrank.plans import prepare
from tests import brute


def test_literal_cells_read_as_python_literals(spark):
    # Made-up cells for the test: keywords, quotes inside names, escapes and broken text.
    cells = [
        "[{'id': 18, 'name': 'Drama'}, {'id': 35, 'name': 'Comedy'}]",
        "[{'id': 1, 'name': \"O'Brien\", 'adult': True, 'x': None}]",
        "[{'name': 'Caf\\xe9\\xa0Noir', 'job': 'Director'}]",
        "[{'id': 2}, {'id': 3, 'name': 'Kept'}, 7, 'text']",
        "[{'id': 18, 'name': 'Dra",
        "{'id': 18, 'name': 'Drama'}",
        "[]",
        None,
        "not a literal",
        "[{'name': 'None True False', 'flag': False}]",
    ]
    df = spark.createDataFrame(pd.DataFrame({"i": range(len(cells)), "cell": cells}))
    got = {r["i"]: list(r["names"]) for r in df.select("i", extract_names(F.col("cell")).alias("names")).collect()}
    for i, cell in enumerate(cells):
        assert got[i] == brute.names(cell), (i, cell)


def test_director_is_first_exact_job_match(spark):
    # Made-up crew cells for the test.
    cells = [
        "[{'job': 'Writer', 'name': 'A'}, {'job': 'Director', 'name': 'B'}, {'job': 'Director', 'name': 'C'}]",
        "[{'job': 'director', 'name': 'A'}]",
        "[{'job': 'Director'}, {'job': 'Director', 'name': 'D', 'extra': None}]",
        None,
        "[{'job': 'Director', 'name': 'E'",
    ]
    df = spark.createDataFrame(pd.DataFrame({"i": range(len(cells)), "cell": cells}))
    got = {r["i"]: r["d"] for r in df.select("i", extract_job(F.col("cell")).alias("d")).collect()}
    for i, cell in enumerate(cells):
        assert got[i] == brute.director(cell), (i, cell)


def test_list_literal_check(spark):
    cells = ["[{'a': 1}]", "[{'a': 1", "{'a': 1}", None, "[]"]
    df = spark.createDataFrame(pd.DataFrame({"i": range(len(cells)), "cell": cells}))
    got = {r["i"]: r["ok"] for r in df.select("i", is_list_literal(F.col("cell")).alias("ok")).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: True}


def test_catalog_id_reading(spark):
    texts = ["862", " 862 ", "862.0", "1995-10-20", "/img.jpg", None, "12.5", "\t7\n", "1e3", "862d", "862f"]
    df = spark.createDataFrame(pd.DataFrame({"t": texts}))
    got = [r[0] for r in df.select(cat.catalog_id(F.col("t"))).collect()]
    assert got == [brute.catalog_id(t) for t in texts]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_parse_jobs_match_literal_eval(spark, request, tables):
    base = request.getfixturevalue(tables)
    meta = brute.first_per_id(brute.read(base, "movie_metadata"))
    want = {int(i): brute.names(g) for i, g in zip(meta["item_id"], meta["genres"])}
    got = {r["item_id"]: list(r["genre_list"]) for r in prepare.parse_genres(spark, base).collect()}
    assert got == want

    kw = brute.first_per_id(brute.read(base, "keywords"))
    want = {int(i): brute.names(c) for i, c in zip(kw["item_id"], kw["keywords"])}
    rows = prepare.parse_keywords(spark, base).collect()
    assert {r["item_id"]: list(r["keyword_list"]) for r in rows} == want
    assert all(r["n_keywords"] == len(r["keyword_list"]) for r in rows)

    cr = brute.first_per_id(brute.read(base, "credits"))
    want = {int(i): (" ".join(brute.names(c)[:3]), brute.director(w))
            for i, c, w in zip(cr["item_id"], cr["cast"], cr["crew"])}
    got = {r["item_id"]: (r["cast_str"], r["director"]) for r in prepare.parse_credits(spark, base).collect()}
    assert got == want


def test_load_catalog_content_and_rated_items(spark, small):
    content = brute.serving_content(small)
    rows = prepare.load_catalog(spark, small).collect()
    assert rows, "the small tables have rated catalog items"
    for r in rows:
        assert r["content"] == content[r["item_id"]]
    ratings = brute.read(small, "ratings")
    links = brute.read(small, "links").dropna(subset=["tmdb_id"]).drop_duplicates("movie_id", keep="last")
    rated = set(ratings.merge(links, on="movie_id")["tmdb_id"].astype("int64"))
    assert {r["item_id"] for r in rows} == rated & set(content)

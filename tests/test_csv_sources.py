"""The same jobs over CSV copies of the tables (quoted newlines and quotes inside cells)
give the same results as over Parquet."""

from __future__ import annotations

import os

from reelrank.plans import prepare
from reelrank.plans.inputs import Inputs
from reelrank.sources.tables import EXPORT, read_table
from tests import brute


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_inputs_match_parquet(spark, small, scratch):
    for name in ("ratings", "links", "movie_metadata", "keywords", "credits"):
        brute.read(small, name).to_csv(os.path.join(scratch, f"{name}.csv"), index=False)
    pq = Inputs(spark, small)
    csv = Inputs(spark, scratch, fmt="csv")
    assert _rows(csv.crosswalk()) == _rows(pq.crosswalk())
    assert _rows(csv.clean().drop("src_pos")) == _rows(pq.clean().drop("src_pos"))
    cols = ["item_id", "title", "genre_str", "keyword_str", "cast_str", "director", "content", "overview",
            "vote_average", "vote_count", "release_date"]
    assert _rows(csv.catalog().select(*cols)) == _rows(pq.catalog().select(*cols))
    assert prepare.catalog_quality_report(spark, small).count() > 0


def test_exports_under_their_own_names(spark, scratch):
    """Made-up files with the cells that CSV readers tend to spoil, and without the side tables."""
    files = {
        "ratings.csv": 'extra,timestamp,rating,movieId,userId\nx,1112486027,3.5,2,1\nx,-1,4.0,2,2\nx,,9.0,2,3\n',
        "links.csv": "movieId,imdbId,tmdbId\n2,0113497,8844.0\n3,0,\n",
        "movies_metadata.csv": 'title,id,overview,genres\n NA ,1,,\nNA,8844,"A ""quoted"" line\nand \\ another, ü",'
                               '"[{\'id\': 1, \'name\': \'Drama\'}]"\n"",7,"",\n',
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text)
    meta = read_table(spark, os.path.join(scratch, "movies_metadata.csv"), "movie_metadata", EXPORT)
    assert [tuple(r) for r in meta.select("id", "title", "overview", "status").collect()] == [
        ("1", " NA ", None, None), ("8844", "NA", 'A "quoted" line\nand \\ another, ü', None), ("7", "", "", None)]
    catalog = prepare.load_exports(spark, scratch, os.path.join(scratch, "out"))
    assert [(r["item_id"], r["title"], r["genre_str"], r["keyword_str"]) for r in catalog.collect()] == [(8844, "NA", "Drama", "")]
    ratings = spark.read.parquet(os.path.join(scratch, "out", "ratings_clean")).orderBy("user_id")
    assert [(r["user_id"], r["item_id"], r["rating"], str(r["rated_at"])) for r in ratings.collect()] == [
        (1, 8844, 3.5, "2005-04-02 23:53:47"), (2, 8844, 4.0, "1969-12-31 23:59:59")]


def test_whole_numbers_in_any_spelling(spark, scratch):
    """Made-up cells: plain, padded, signed and fractional spellings, long ones and malformed ones."""
    cells = {"12": 12, " 12 ": 12, "-7": -7, "+7": 7, "007": 7, "862.0": 862, "1e3": 1000, "862.5": None, "862x": None, "1 2": None, "-": None,
             "123456789012345": 123456789012345, "1234567890123456": 1234567890123456, "99999999999999999999": None, "NaN": None}
    with open(os.path.join(scratch, "links.csv"), "w", encoding="utf-8") as file:
        file.write("movieId,imdbId,tmdbId\n" + "".join(f'{k},x,"{cell}"\n' for k, cell in enumerate(cells)))
    links = read_table(spark, os.path.join(scratch, "links.csv"), "links", EXPORT)
    assert {r["movie_id"]: r["tmdb_id"] for r in links.collect()} == dict(enumerate(cells.values()))
    with open(os.path.join(scratch, "title_queries.csv"), "w", encoding="utf-8") as file:
        file.write("query_id,query_text,top_n\n1,x,10\n2,x,10.0\n3,x,2000000000\n4,x,3000000000\n5,x,\n")
    sizes = read_table(spark, os.path.join(scratch, "title_queries.csv"), "title_queries", "csv")
    assert {r["query_id"]: r["top_n"] for r in sizes.collect()} == {1: 10, 2: 10, 3: 2000000000, 4: None, 5: None}

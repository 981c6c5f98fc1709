"""Catalog reports, genre statistics, anchors, affinity, title queries, estimates and the
dataset summary, each restated in plain Python over the same tables."""

from __future__ import annotations

import ast
import math
import re
from collections import Counter, defaultdict

import pytest
from reelrank.plans import content, prepare
from tests import brute


def _valid(r):
    return r is not None and not math.isnan(r) and 0.5 <= r <= 5.0


def _clean(base):
    ratings = brute.read(base, "ratings")
    links = brute.read(base, "links").dropna(subset=["tmdb_id"]).drop_duplicates("movie_id", keep="last")
    xwalk = dict(zip(links["movie_id"], links["tmdb_id"].astype("int64")))
    rows = []
    for pos, (u, m, r) in enumerate(zip(ratings["user_id"], ratings["movie_id"], ratings["rating"])):
        if m in xwalk and _valid(r):
            rows.append((pos, int(u), int(xwalk[m]), float(r)))
    return rows


def _readable(cell):
    try:
        return isinstance(ast.literal_eval(cell), list)
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return False


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_catalog_quality_report(spark, request, tables):
    base = request.getfixturevalue(tables)
    got = {(r["table_name"], r["check"]): r["n_rows"] for r in prepare.catalog_quality_report(spark, base).collect()}
    for name, cell in (("movie_metadata", "genres"), ("keywords", "keywords"), ("credits", "cast")):
        df = brute.read(base, name)
        ids = [brute.catalog_id(v) for v in df["id"]]
        valid = [i for i in ids if i is not None]
        rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in rec)
                for rec in df.itertuples(index=False, name=None)]
        want = {"rows": len(df), "bad_id": sum(i is None for i in ids),
                "repeated_id": len(valid) - len(set(valid)), "exact_repeat": len(rows) - len(set(rows)),
                "unparseable_cell": sum(c is not None and not _readable(c) for c in df[cell])}
        for check, n in want.items():
            assert got[(name, check)] == n, (name, check)
    links = brute.read(base, "links")
    assert got[("links", "null_target")] == int(links["tmdb_id"].isna().sum())
    assert got[("links", "repeated_movie_id")] == len(links) - links["movie_id"].nunique()


def test_genre_rating_stats(spark, small):
    meta = brute.first_per_id(brute.read(small, "movie_metadata"))
    genres = {int(i): set(brute.names(g)) for i, g in zip(meta["item_id"], meta["genres"])}
    acc = defaultdict(lambda: [0, set(), set(), 0.0])
    for _, u, i, r in _clean(small):
        for g in genres.get(i, ()):
            a = acc[g]
            a[0] += 1; a[1].add(u); a[2].add(i); a[3] += r
    got = {r["genre"]: r for r in prepare.genre_rating_stats(spark, small).collect()}
    assert set(got) == set(acc)
    for g, (n, us, its, s) in acc.items():
        r = got[g]
        assert (r["n_ratings"], r["n_users"], r["n_items"]) == (n, len(us), len(its))
        assert math.isclose(r["mean_rating"], s / n)


def _anchors(base):
    catalog = set(brute.serving_content(base))
    rated = {i for _, _, i, _ in _clean(base)}
    by_user = defaultdict(list)
    for pos, u, i, r in _clean(base):
        by_user[u].append((-r, pos, i, r))
    out = {}
    for u, rows in by_user.items():
        top = sorted(rows)[:5]
        out[u] = [(rank, i, r) for rank, (_, _, i, r) in enumerate(top, start=1) if i in catalog and i in rated]
    return out


def test_user_anchors(spark, small):
    want = {(u, rank): (i, r) for u, rows in _anchors(small).items() for rank, i, r in rows}
    got = {(r["user_id"], r["anchor_rank"]): (r["item_id"], r["rating"]) for r in prepare.user_anchors(spark, small).collect()}
    assert got == want


def test_content_affinity(spark, small):
    vectors = brute.tfidf(brute.serving_content(small))
    anchors = _anchors(small)
    users = set(brute.read(small, "rec_requests")["user_id"].astype(int))
    want = {}
    for u in users:
        items = [i for _, i, _ in anchors.get(u, [])]
        if not items:
            continue
        for other in brute.serving_content(small):
            a = sum(brute.cosine(vectors.get(i, {}), vectors.get(other, {})) for i in items) / len(items)
            if a > 1e-12:
                want[(u, other)] = a
    got = {(r["user_id"], r["item_id"]): r["affinity"] for r in content.content_affinity(spark, small).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_similar_items(spark, small):
    docs = brute.serving_content(small)
    vectors = brute.tfidf(docs)
    catalog = sorted(docs)
    lists, looked = content.similar_items_with_status(spark, small)
    status = {r["query_id"]: r for r in looked.collect()}
    got = defaultdict(list)
    for r in lists.collect():
        got[r["query_id"]].append((r["rank"], r["item_id"], r["score"]))
    queries = brute.read(small, "title_queries")
    for qid, top_n in zip(queries["query_id"], queries["top_n"]):
        item = status[qid]["item_id"]
        n = 10 if top_n is None or math.isnan(top_n) else int(top_n)
        n = min(n, len(catalog) - 1)
        if item is None or n < 1:
            assert qid not in got
            continue
        want = brute.neighbors(vectors, catalog, item, n)
        ranked = sorted(got[qid])
        assert [x[1] for x in ranked] == [w[0] for w in want]
        assert all(abs(x[2] - round(w[1], 4)) < 1e-9 for x, w in zip(ranked, want))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_approx_distinct_raters_within_bounds(spark, request, tables):
    base = request.getfixturevalue(tables)
    ratings = brute.read(base, "ratings")
    exact = defaultdict(set)
    for u, m, r in zip(ratings["user_id"], ratings["movie_id"], ratings["rating"]):
        if _valid(r):
            exact[int(m)].add(int(u))
    got = {r["movie_id"]: r["approx_raters"] for r in prepare.approx_distinct_raters(spark, base).collect()}
    assert set(got) == set(exact)
    for m, us in exact.items():
        n = len(us)
        assert abs(got[m] - n) <= (2 if n < 100 else 0.05 * n)


def test_dataset_summary(spark, small):
    r = prepare.dataset_summary(spark, small).first()
    clean = _clean(small)
    assert r["n_ratings_read"] == len(brute.read(small, "ratings"))
    assert r["n_ratings_linked"] == len(clean)
    assert r["n_users"] == len({u for _, u, _, _ in clean})
    assert r["n_items"] == prepare.load_catalog(spark, small).count()
    kw = brute.read(small, "keywords")
    tokens = sum(len(" ".join(brute.names(c)).split()) for i, c in zip(kw["id"], kw["keywords"])
                 if brute.catalog_id(i) is not None)
    assert r["n_keyword_tokens"] == tokens
    n_after = prepare.filter_sparse(spark, small).count()
    assert r["n_after_filter"] == n_after
    assert math.isclose(r["share_dropped"], 1 - n_after / len(clean))

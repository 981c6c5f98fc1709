"""TF-IDF vectors, cosine neighbours and title lookup against plain-Python versions."""

from __future__ import annotations

import math
import random
import re

import pytest

from reelrank.operators import content as operators
from reelrank.plans import content
from reelrank.session import cut_lineage
from tests import brute


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_term_counts_and_tfidf(spark, request, tables):
    small = request.getfixturevalue(tables)
    docs = brute.serving_content(small)
    want_counts = brute.term_counts(docs)
    got = {}
    for r in content.term_counts(spark, small).collect():
        got.setdefault(r["item_id"], {})[r["term"]] = r["n"]
    assert got == {i: dict(c) for i, c in want_counts.items() if c}

    want = brute.tfidf(docs)
    rows = content.build_tfidf(spark, small).collect()
    assert len(rows) == sum(len(v) for v in want.values())
    for r in rows:
        assert math.isclose(r["weight"], want[r["item_id"]][r["term"]], rel_tol=1e-9)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_item_neighbors_exact(spark, request, tables):
    small = request.getfixturevalue(tables)
    docs = brute.serving_content(small)
    vectors = brute.tfidf(docs)
    catalog = sorted(docs)
    got = {}
    for r in content.item_neighbors(spark, small).collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["neighbor_id"], r["score"]))
    assert set(got) == set(catalog)
    for item in catalog:
        want = brute.neighbors(vectors, catalog, item, 10)
        ranked = sorted(got[item])
        assert [x[0] for x in ranked] == list(range(1, len(want) + 1))
        assert [x[1] for x in ranked] == [w[0] for w in want], item
        for (_, _, score), (_, sim) in zip(ranked, want):
            assert abs(score - round(sim, 4)) < 1e-9


def test_lookup_titles_statuses(spark, small):
    rows = {r["query_id"]: r for r in content.lookup_titles(spark, small).collect()}
    queries = brute.read(small, "title_queries")
    assert set(rows) == set(queries["query_id"])
    for qid, text in zip(queries["query_id"], queries["query_text"]):
        r = rows[qid]
        if text.strip() == "":
            assert r["status"] == "blank" and r["item_id"] is None
        elif r["status"] == "exact":
            assert r["title"] == text.strip()
        elif r["status"] == "search":
            import re
            assert re.search(text.strip(), r["title"], re.IGNORECASE)
        else:
            assert r["status"] in ("no_match", "bad_pattern") and r["item_id"] is None


def test_approx_neighbors_recall_and_true_scores(spark, small):
    docs = brute.serving_content(small)
    vectors = brute.tfidf(docs)
    catalog = sorted(docs)
    got = {}
    for r in content.approx_item_neighbors(spark, small).collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["neighbor_id"], r["score"]))
    recalls = []
    for item in catalog:
        rows = sorted(got.get(item, []))
        assert [x[0] for x in rows] == list(range(1, len(rows) + 1))
        for _, other, score in rows:
            assert other != item
            assert abs(score - round(brute.cosine(vectors[item], vectors[other]), 4)) < 1e-9
        exact = [o for o, s in brute.neighbors(vectors, catalog, item, 10) if s > 0]
        positive = sum(1 for o in catalog if o != item and brute.cosine(vectors.get(item, {}), vectors.get(o, {})) > 0)
        if positive >= 10:
            recalls.append(len(set(exact) & {x[1] for x in rows}) / len(exact))
    assert recalls and sum(recalls) / len(recalls) >= 0.9


def test_approx_neighbors_with_terms_that_most_items_share(spark):
    pick = random.Random(5)
    counts = [(i, term, 1) for i in range(900) for term in {"common", f"genre{i % 3}", f"set{i // 12}", *(f"w{pick.randrange(300)}" for _ in range(4))}]
    counts = spark.createDataFrame(counts, "item_id long, term string, n long")
    tfidf = cut_lineage(operators.build_tfidf(counts, operators.build_vocabulary(counts, 900)))
    ids = tfidf.select("item_id").distinct()
    exact = operators.item_neighbors(tfidf, ids).select("item_id", "neighbor_id")
    assert exact.join(operators.approx_item_neighbors(tfidf), ["item_id", "neighbor_id"], "left_semi").count() >= 0.9 * 9000


def test_affinity_is_added_up_in_blocks(spark):
    profiles = {1: {"a": 0.5, "b": 0.25}, 2: {"c": 1.0}, 3: {"none": 1.0}}
    vectors = {i: {t: 1.0 + i for t in "abcd"[i % 4:]} for i in range(9)}
    as_table = lambda rows, key: spark.createDataFrame([(k, t, w) for k, v in rows.items() for t, w in v.items()], f"{key} long, term string, weight double")
    expected = {(u, i): sum(w * v.get(t, 0) for t, w in p.items()) for u, p in profiles.items() for i, v in vectors.items() if set(p) & set(v)}
    for pairs in (4, 1000):
        found = operators.content_affinity(as_table(profiles, "user_id"), as_table(vectors, "item_id"), pairs_per_block=pairs)
        assert {(r["user_id"], r["item_id"]): r["affinity"] for r in found.collect()} == expected
        assert not re.search(r"Join Inner, \(+term", found._jdf.queryExecution().optimizedPlan().toString())

"""Blocked top-n scoring, the SGD kernels and factor initialisation, checked against plain
NumPy versions written here."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from reelrank.operators import models
from reelrank.operators.models import FactorModel


def _random_model(spark, n_users=37, n_items=53, k=3, seed=7):
    rng = np.random.default_rng(seed)
    # factors on a coarse grid so many scores tie exactly and tie-breaking is exercised
    P = rng.integers(-2, 3, size=(n_users, k)) / 4.0
    Q = rng.integers(-2, 3, size=(n_items, k)) / 4.0
    bu = rng.integers(-2, 3, size=n_users) / 8.0
    bi = rng.integers(-2, 3, size=n_items) / 8.0
    uids = np.arange(n_users) * 3 + 1
    iids = np.arange(n_items) * 5 + 2
    users = spark.createDataFrame(pd.DataFrame({"user_id": uids, "bias": bu, "factors": list(P)}))
    items = spark.createDataFrame(pd.DataFrame({"item_id": iids, "bias": bi, "factors": list(Q)}))
    return FactorModel(users, items, 3.0, k), (uids, iids, P, Q, bu, bi)


def test_blocked_top_n_equals_full_matrix(spark):
    model, (uids, iids, P, Q, bu, bi) = _random_model(spark)
    rng = np.random.default_rng(3)
    pen = rng.integers(0, 3, size=len(iids)) / 16.0
    seen = [(int(u), int(i)) for u in uids for i in iids if rng.random() < 0.2]
    ns = {int(u): int(rng.integers(1, 15)) for u in uids}
    users = spark.createDataFrame(pd.DataFrame({"user_id": list(ns), "n": list(ns.values())}))
    items = model.items.join(spark.createDataFrame(pd.DataFrame({"item_id": iids, "pen": pen})), "item_id")
    exclude = spark.createDataFrame(pd.DataFrame(seen, columns=["user_id", "item_id"]))
    got = models.top_n_items(model, users, items, exclude, items_per_block=8, users_per_block=5).toPandas()

    S = 3.0 + bu[:, None] + bi[None, :] + P @ Q.T - pen[None, :]
    seen_set = set(seen)
    want = []
    for r, u in enumerate(uids):
        cand = [(-S[r, c], int(i)) for c, i in enumerate(iids) if (int(u), int(i)) not in seen_set]
        for rank, (neg, i) in enumerate(sorted(cand)[: ns[int(u)]], start=1):
            want.append((int(u), rank, i, -neg))
    got_rows = sorted((int(a), int(b), int(c), float(d)) for a, b, c, d in
                      got[["user_id", "rank", "item_id", "score"]].itertuples(index=False))
    assert [g[:3] for g in got_rows] == [w[:3] for w in sorted(want)]
    assert np.allclose([g[3] for g in got_rows], [w[3] for w in sorted(want)])


def test_init_factors_are_normal_and_repeatable(spark):
    ids = spark.range(0, 400).withColumnRenamed("id", "id")
    a = models.init_factors(ids, "user", k=50, std=0.1, seed=5)
    b = models.init_factors(ids.repartition(7), "user", k=50, std=0.1, seed=5)
    va = np.stack(a.orderBy("id").toPandas()["factors"].to_numpy())
    vb = np.stack(b.orderBy("id").toPandas()["factors"].to_numpy())
    assert np.array_equal(va, vb)
    assert abs(va.mean()) < 0.005 and abs(va.std() - 0.1) < 0.005
    assert a.where(F.col("bias") != 0).count() == 0


def test_score_and_clip(spark):
    model, (uids, iids, P, Q, bu, bi) = _random_model(spark, 4, 5)
    pairs = spark.createDataFrame(pd.DataFrame({"user_id": [uids[0], uids[1], 999], "item_id": [iids[0], iids[2], iids[0]]}))
    got = {(r["user_id"], r["item_id"]): r for r in models.score_pairs(pairs, model).collect()}
    assert len(got) == 2, "pairs with an unknown id drop out"
    r = got[(int(uids[1]), int(iids[2]))]
    assert np.isclose(r["bpr_score"], P[1] @ Q[2])
    assert np.isclose(r["score"], 3.0 + bu[1] + bi[2] + P[1] @ Q[2])
    pred = models.predict_ratings(pairs, FactorModel(model.users, model.items, 10.0, 3)).collect()
    assert all(p["prediction"] == 5.0 for p in pred)


def test_blended_lists_equal_every_pair_scored(spark):
    rng = np.random.default_rng(4)
    sides = {side: [(k, float(rng.normal()), rng.normal(size=3).tolist()) for k in range(n)] for side, n in (("user", 9), ("item", 40))}
    users, items = (spark.createDataFrame(rows, f"{side}_id long, bias double, factors array<double>") for side, rows in sides.items())
    vectors = {side: {(k, f"t{t}"): float(rng.random()) for k in range(1, n) for t in rng.choice(12, 4, replace=False)}
               for side, n in (("user", 9), ("item", 40))}
    profiles, tfidf = (spark.createDataFrame([(*k, w) for k, w in vectors[side].items()], f"{side}_id long, term string, weight double")
                       for side in ("user", "item"))
    seen = spark.createDataFrame([(u, u) for u in range(9)], "user_id long, item_id long")
    got = models.top_n_items(FactorModel(users, items, 0.5, 3), users.select("user_id", F.lit(5).alias("n")), exclude=seen,
                             items_per_block=15, users_per_block=4, blend=models.ContentBlend(profiles, tfidf, 0.7))
    lists = {(r["user_id"], r["rank"]): (r["item_id"], r["score"]) for r in got.collect()}
    assert len(lists) == 45
    for u, bu, p in sides["user"]:
        scored = sorted((-(0.7 * (0.5 + bu + bi + np.dot(p, q)) + 0.3 * sum(
            w * vectors["item"].get((i, t), 0.0) for (v, t), w in vectors["user"].items() if v == u)), i)
            for i, bi, q in sides["item"] if i != u)
        for rank, (score, item) in enumerate(scored[:5], 1):
            assert lists[u, rank][0] == item and abs(lists[u, rank][1] + score) < 1e-9


def test_few_items_are_scored_to_find_the_best(monkeypatch):
    rng, scored = np.random.default_rng(3), []
    items = pd.DataFrame({"item_id": rng.permutation(9000)[:6000], "bias": rng.integers(-4, 5, 6000) / 8, "pen": rng.integers(3, size=6000) / 16,
                          "factors": list(rng.integers(-4, 5, (6000, 2)) / 4)})
    users = pd.DataFrame({"user_id": range(40), "bias": 0.5, "n": 7, "factors": list(rng.integers(-4, 5, (40, 2)) / 4),
                          "excl": [rng.choice(items["item_id"], 30) for _ in range(40)]})
    found_items = models._Leaves.items
    monkeypatch.setattr(models._Leaves, "items", lambda self, leaves: (scored.append(len(leaves)), found_items(self, leaves))[1])
    got = models._topn_block(3.0, None, None)(None, users, items)
    assert 0 < sum(scored) * models._LEAF_ITEMS < 40 * 6000 / 2
    for user, own in got.groupby("user_id"):
        row = users.iloc[user]
        scores = 3.5 + items["bias"] + np.stack(items["factors"]) @ row["factors"] - items["pen"]
        best = sorted((-s, i) for s, i in zip(scores, items["item_id"]) if i not in set(row["excl"]))[:7]
        assert [(-s, i) for s, i in zip(own["score"], own["item_id"])] == best
    assert got["user_id"].nunique() == 40


def test_users_who_are_alike_are_searched_once(monkeypatch):
    rng, searched = np.random.default_rng(5), []
    items = pd.DataFrame({"item_id": range(500), "bias": rng.random(500), "pen": 0.0, "factors": list(rng.random((500, 2)))})
    # Users 0, 3, 6... are alike; the others differ from them in a value or in what they exclude.
    users = pd.DataFrame({"user_id": range(30), "bias": [0.5 if k % 3 else 0.0 for k in range(30)], "n": 4, "factors": [np.array([1.0, k if k % 3 == 1 else 0]) for k in range(30)],
                          "excl": [np.array([k, 7]) if k % 3 == 2 else None for k in range(30)]})
    best = models._best_rows
    monkeypatch.setattr(models, "_best_rows", lambda *args: searched.append(1) or best(*args))
    got = models._topn_block(1.0, None, None)(None, users, items)
    assert len(searched) == 21
    for user, own in got.groupby("user_id"):
        row = users.iloc[user]
        scores = items["bias"] + np.stack(items["factors"]) @ row["factors"]
        assert own["item_id"].tolist() == [i for i in np.argsort(-scores) if row["excl"] is None or i not in row["excl"]][:4]
    assert got["user_id"].nunique() == 30


def test_items_scored_hardly_grow_with_the_catalog(monkeypatch):
    rng, scored = np.random.default_rng(8), {}
    found_items = models._Leaves.items
    users = pd.DataFrame({"user_id": range(50), "bias": 0.0, "n": 10, "factors": list(rng.integers(-8, 9, (50, 4)) / 8), "excl": None})
    for size in (10_000, 80_000):
        items = pd.DataFrame({"item_id": rng.permutation(size), "bias": rng.integers(-4, 5, size) / 16, "pen": rng.random(size) / 20,
                              "factors": list(rng.integers(-8, 9, (size, 4)) / 8)})
        monkeypatch.setattr(models._Leaves, "items", lambda self, leaves: (scored.setdefault(size, []).append(len(leaves)), found_items(self, leaves))[1])
        got = models._topn_block(3.0, None, None)(None, users, items)
        scores = 3.0 + items["bias"].to_numpy() + np.stack(users["factors"]) @ np.stack(items["factors"]).T - items["pen"].to_numpy()
        for user, own in got.groupby("user_id"):
            best = np.lexsort((items["item_id"], -scores[user]))[:10]
            assert own["item_id"].tolist() == items["item_id"].iloc[best].tolist()
    assert sum(scored[80_000]) < 50 * 15 and sum(scored[80_000]) < 2 * sum(scored[10_000])

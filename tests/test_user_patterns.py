"""Sparsity filter, common likes and fitted users against plain Python, on made-up ratings."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelrank.operators import colikes, fold_in, interactions
from reelrank.operators.models import FactorModel
from reelrank.plans import prepare


def _ratings(spark, seed: int, n: int):
    pick = random.Random(seed)
    rows = [(int(pick.paretovariate(0.7)) % 60, int(pick.paretovariate(0.6)) % 40, pick.randint(1, 10) / 2) for _ in range(n)]
    return rows, spark.createDataFrame(rows, "user_id long, item_id long, rating double")


@pytest.mark.parametrize("passes", [0, 1, 2, 9])
def test_filter_equals_recounting(spark, passes):
    rows, df = _ratings(spark, 5, 400)
    for _ in range(passes):
        users, items = Counter(r[0] for r in rows), Counter(r[1] for r in rows)
        rows = [r for r in rows if users[r[0]] >= 4 and items[r[1]] >= 6]
    assert sorted(map(tuple, interactions.filter_sparse(df, 4, 6, passes).collect())) == sorted(rows)


def _also_liked(rows, n=10):
    liked = defaultdict(set)
    for user, item, rating in rows:
        if rating >= 3.5:
            liked[item].add(user)
    out = []
    for item, users in liked.items():
        near = [(-round(len(users & others) / math.sqrt(len(users) * len(others)), 9), other, len(users & others))
                for other, others in liked.items() if other != item and users & others]
        out += [(item, rank, other, common, -s) for rank, (s, other, common) in enumerate(sorted(near)[:n], 1)]
    return sorted(out)


@pytest.mark.parametrize("per_part", [1, 3, 500])
def test_also_liked_equals_all_pairs(spark, per_part):
    rows, df = _ratings(spark, 6, 900)
    assert sorted(map(tuple, colikes.also_liked(df, likes_per_part=per_part).collect())) == _also_liked(rows)
    assert colikes.also_liked(df.limit(0)).count() == 0


def test_also_liked_never_joins_likes_to_likes(spark):
    plan = colikes.also_liked(_ratings(spark, 6, 900)[1])._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join Inner, \(+user_id", plan)


def test_common_users_in_steps(monkeypatch):
    monkeypatch.setattr(colikes, "_STEP", 3)
    likes, starts = np.array([0, 2, 0, 1, 2, 3, 2, 3]), np.array([0, 2, 6, 8])
    for n_items in (4, 400):
        found, common = colikes._common_users(likes, starts, np.array([0, 1, 2]), n_items)
        assert (found.tolist(), common.tolist()) == ([0, 1, 2, 3], [2, 1, 3, 2])


def test_also_liked_over_the_log(spark, small):
    rows = [tuple(r)[:3] for r in prepare.filter_sparse(spark, small).collect()]
    assert sorted(map(tuple, prepare.also_liked_items(spark, small).collect())) == _also_liked(rows)


def test_fitted_users_minimise_their_error(spark):
    rows, df = _ratings(spark, 7, 500)
    pick = np.random.default_rng(1)
    items = {i: (float(pick.normal()), pick.normal(size=3).tolist()) for i in range(0, 40, 2)}
    model = FactorModel(None, spark.createDataFrame([(i, *v) for i, v in items.items()], "item_id long, bias double, factors array<double>"), 3.1, 3)
    got = {r["user_id"]: [r["bias"], *r["factors"]] for r in fold_in.fit_users(df, model, 0.02).collect()}
    shuffled = {r["user_id"]: [r["bias"], *r["factors"]] for r in fold_in.fit_users(df.repartition(5, "rating"), model, 0.02).collect()}
    assert got.keys() == {u for u, i, _ in rows if i in items} == shuffled.keys()
    for user, found in got.items():
        own = [(np.array([1.0, *items[i][1]]), r - 3.1 - items[i][0]) for u, i, r in rows if u == user and i in items]
        # Each row brings its own penalty: as many further rows that ask for zero.
        x = np.vstack([x for x, _ in own] + [math.sqrt(0.02) * np.eye(4)] * len(own))
        y = np.array([y for _, y in own] + [0.0] * 4 * len(own))
        assert np.allclose(found, np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-9)
        assert np.allclose(found, shuffled[user], atol=1e-9)

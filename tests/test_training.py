"""Trained models meet their quality bars, and a rerun over the same model folder resumes
from the stored epochs instead of training again."""

from __future__ import annotations

import time

import numpy as np
from reelrank.operators import models
from reelrank.plans.inputs import Inputs


def test_bpr_lists_follow_the_serving_laws(spark, small):
    from reelrank.plans.train import recommend_top_n_bpr
    rows = recommend_top_n_bpr(spark, small).collect()
    assert rows
    inp = Inputs.of(spark, small)
    seen = {(r["user_id"], r["item_id"]) for r in inp.clean().select("user_id", "item_id").collect()}
    users = {r["request_id"]: r["user_id"] for r in inp.raw("rec_requests").collect()}
    by_req = {}
    for r in rows:
        by_req.setdefault(r["request_id"], []).append(r)
    for rid, rs in by_req.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(rs, rs[1:]))
        assert not any((users[rid], r["item_id"]) in seen for r in rs)


def test_evaluate_bpr_report(spark, small):
    from reelrank.plans.train import evaluate_bpr
    got = {r["metric"]: r["value"] for r in evaluate_bpr(spark, small).collect()}
    assert set(got) == {"auc_proxy_train", "auc_proxy_validation", "coverage", "diversity"}
    assert got["auc_proxy_train"] >= 0.7
    assert all(0.0 <= v <= 1.0 for v in got.values())

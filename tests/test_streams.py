"""Streaming jobs end with the same tables as their batch definitions, and a rerun over the
same folder changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.operators.current import finalize_current, upsert_current
from reelrank.operators.recommend import request_status
from reelrank.plans import streams
from reelrank.plans.inputs import Inputs
from reelrank.streaming import buckets


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_independent_of_batching(spark, odd):
    raw = Inputs(spark, odd).raw("ratings").drop("src_pos")
    whole = finalize_current(upsert_current(None, raw))
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=1)
    state = None
    for part in parts:
        state = upsert_current(state, part)
    assert _rows(finalize_current(state)) == _rows(whole)


def test_every_request_has_one_of_five_statuses(spark):
    rows = [(1, 1, "plain", "warm", "ok"), (2, 1, "plain", "warm", "bad_n"), (3, 2, "plain", "cold", "bad_n"),
            (4, 3, "hybrid", "unknown", "bad_n"), (5, 1, "other", "warm", "bad_mode"), (6, 2, "plain", "cold", "cold_plain")]
    validated = spark.createDataFrame(rows, "request_id long, user_id long, mode string, user_status string, status string")
    served = spark.createDataFrame([(1,)], "request_id long")
    found = {r["request_id"]: r["status"] for r in request_status(validated, served).collect()}
    assert found == {1: "served", 2: "empty", 3: "cold_plain", 4: "unknown_user", 5: "bad_mode", 6: "cold_plain"}


def test_merged_files_count_once_after_any_stop(spark, odd, scratch, monkeypatch):
    raw = Inputs(spark, odd).raw("ratings").drop("src_pos")
    log, root = f"{scratch}/log", f"{scratch}/table"
    parts = raw.randomSplit([0.5, 0.3, 0.2], seed=2)
    for n, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(log)
        if n == 1:  # the new buckets are written, but the merge stops before they are listed
            listing = buckets.write_table

            def stop(df, path, *args, **kwargs):
                if "/lists/" in path:
                    raise KeyboardInterrupt
                return listing(df, path, *args, **kwargs)
            monkeypatch.setattr(buckets, "write_table", stop)
            with pytest.raises(KeyboardInterrupt):
                streams.merge_current_ratings(spark, log, root)
            monkeypatch.setattr(buckets, "write_table", listing)
        got = streams.merge_current_ratings(spark, log, root)
        assert _rows(streams.merge_current_ratings(spark, log, root)) == _rows(got)
    assert _rows(got) == _rows(finalize_current(upsert_current(None, raw)))
    # A replaced file takes its rows with it.
    parts[0].coalesce(1).write.mode("overwrite").parquet(log)
    assert _rows(streams.merge_current_ratings(spark, log, root)) == _rows(finalize_current(upsert_current(None, parts[0])))


def test_a_merge_rewrites_only_its_buckets(spark, scratch):
    def total(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))
    table = buckets.BucketTable(spark, scratch, "k long, n long", ["k"], total, n_buckets=8)
    assert table.read().count() == 0
    assert table.merge(spark.range(100).selectExpr("id k", "1L n"), ["a"])
    before = table._listed(1)[0]
    assert table.merge(spark.range(3, 4).selectExpr("id k", "5L n"), ["b"]) and not table.merge(spark.range(9).selectExpr("id k", "1L n"), ["b"])
    after = table._listed(2)[0]
    assert sum(before[b] != after[b] for b in before) == 1
    assert _rows(table.read()) == [(k, 6 if k == 3 else 1) for k in range(100)]

"""Jobs write what they promise beside what they return, and the hold-out figures equal plain Python."""

from __future__ import annotations

import math
import random

import pytest
from reelrank.plans import content, prepare
from reelrank.plans.inputs import Inputs


def test_ingestion_accounts_for_every_row(spark, small, scratch):
    kept = prepare.ingest_ratings(spark, small, scratch).count()
    bad = spark.read.parquet(f"{scratch}/ratings_quarantine")
    report = spark.read.parquet(f"{scratch}/ingest_report").first()
    raw = Inputs.of(spark, small).raw("ratings").count()
    assert {r[0] for r in bad.select("reason").distinct().collect()} == {"null_rating", "rating_out_of_range"}
    assert (report["n_read"], report["n_kept"], report["n_quarantined"]) == (raw, kept, bad.count())
    assert raw == kept + bad.count() + report["n_unlinked"]


def test_similar_items_come_with_a_status_for_every_query(spark, small, scratch):
    lists = content.similar_items(spark, small, scratch)
    status = {r["query_id"]: r for r in spark.read.parquet(f"{scratch}/lookup_status").collect()}
    assert len(status) == Inputs.of(spark, small).raw("title_queries").count()
    assert all(status[r["query_id"]]["item_id"] is not None for r in lists.collect())

"""Requests answered from stored tables: the answers equal those over the raw inputs where both
have the same rows, and outlive the raw inputs."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from reelrank.operators.models import FactorModel
from reelrank.plans.inputs import Inputs


def _model(inp: Inputs) -> FactorModel:
    """Made-up factors for the users and items of the filtered ratings."""
    def side(name: str, step: int):
        factors = F.array(*[F.pmod(F.col(name) * (step + d), F.lit(13)) / 8.0 for d in range(3)])
        return inp.filtered().select(name).distinct().select(name, (F.col(name) % 5 / 8.0).alias("bias"), factors.alias("factors"))
    return FactorModel(side("user_id", 3), side("item_id", 5), 3.0, 3)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_rows_without_a_rating_are_seen_but_never_seeds(spark):
    from reelrank.operators import interactions
    rows = [(1, 10, None, 0), (1, 11, float("nan"), 1), (1, 12, 2.0, 2), (2, 13, None, 3)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double, src_pos int")
    assert _rows(interactions.seed_items(ratings)) == [(1, 12, 2.0)]
    assert _rows(interactions.user_anchors(ratings, ratings.select("item_id"))) == [(1, 1, 12, 2.0)]
    assert interactions.item_popularity(ratings).count() == 4

"""Negative sampling for pairwise ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.scalars import uniform
from reelrank.operators.interactions import dense_index
from reelrank.sources.tables import POS


def sample_negatives(rows: DataFrame, n_samples: int = 5, threshold: float = 3.5, seed: int = 42) -> DataFrame:
    """For each positive row (numbered ``pos_row``), ``n_samples`` draws uniform with
    replacement over the model items the user does not like.

    A draw is a number ``r`` below the count of those items and stands for the one with ``r``
    others of them before it.  Its place among all items is ``r`` plus the liked items that
    come earlier, which one running count over the user's liked items and draws gives; so
    every draw hits, however much of the catalog a user likes.  Users who like every item get
    no draws."""
    items = dense_index(rows.select("item_id").distinct(), ["item_id"], "idx")
    n_items = items.count()
    positives = rows.where(F.col("rating") >= threshold)
    pos_rows = dense_index(positives.select("user_id", F.col("item_id").alias("pos_item"), POS), [POS], "pos_row")
    liked = positives.select("user_id", "item_id").distinct().join(items, "item_id")
    free = liked.groupBy("user_id").agg((F.lit(n_items) - F.count(F.lit(1))).alias("free")).where("free > 0")
    draws = (pos_rows.join(free, "user_id")
             .select("user_id", "pos_item", "pos_row", F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1))).alias("draw"), "free")
             .withColumn("at", F.floor(uniform(seed, "user_id", "pos_row", "draw") * F.col("free")).cast("long")).drop("free"))
    by_item = Window.partitionBy("user_id").orderBy("idx")
    # As many items that the user does not like come before a liked one.
    marks = liked.select("user_id", (F.col("idx") - F.row_number().over(by_item) + 1).alias("at"))
    line = Window.partitionBy("user_id").orderBy("at", F.col("draw").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    placed = (draws.unionByName(marks, allowMissingColumns=True)
              .withColumn("idx", F.col("at") + F.count(F.when(F.col("draw").isNull(), 1)).over(line))
              .where(F.col("draw").isNotNull()))
    return placed.join(items, "idx").select("user_id", "pos_item", "pos_row", "draw", F.col("item_id").alias("neg_item"))

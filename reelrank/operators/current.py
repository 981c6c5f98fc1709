"""Current rating per (user, movie), as a mergeable state.

State per key: the winning row (latest rated_at, then latest loaded_at, then higher
rating), the number of valid rows and the earliest rated_at.  Merging states is
associative and commutative, so a table built batch by batch equals one built at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ingest import is_valid

STATE_SCHEMA = ("user_id long, movie_id long, best struct<rated_at: timestamp_ntz, loaded_at: timestamp_ntz, "
                "rating: double>, n_ratings long, first_rated_at timestamp_ntz")


def current_state(rows: DataFrame) -> DataFrame:
    """Per-key state of the valid rows of ``rows``."""
    return rows.where(is_valid()).groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "loaded_at", "rating")).alias("best"),
        F.count(F.lit(1)).alias("n_ratings"), F.min("rated_at").alias("first_rated_at"))


def combine_current(states: DataFrame) -> DataFrame:
    """Merge states of the same key."""
    return states.groupBy("user_id", "movie_id").agg(
        F.max("best").alias("best"), F.sum("n_ratings").alias("n_ratings"),
        F.min("first_rated_at").alias("first_rated_at"))


def finalize_current(states: DataFrame) -> DataFrame:
    return states.select("user_id", "movie_id", F.col("best.rating").alias("rating"),
                         F.col("best.rated_at").alias("rated_at"), F.col("best.loaded_at").alias("loaded_at"),
                         F.col("n_ratings").cast("long"), "first_rated_at")


def upsert_current(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of log rows into a stored state table (None: empty)."""
    state = current_state(batch)
    return combine_current(state if stored is None else stored.unionByName(state))

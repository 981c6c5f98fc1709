"""Streaming and upsert jobs over a folder of raw tables."""

from __future__ import annotations

import hashlib
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.current import STATE_SCHEMA, combine_current, current_state, finalize_current
from reelrank.plans.inputs import listed_files
from reelrank.session import shared_dir
from reelrank.sources.tables import SCHEMAS, table_path
from reelrank.streaming import jobs
from reelrank.streaming.buckets import BucketTable


def merge_current_ratings(spark: SparkSession, log: str, root: str) -> DataFrame:
    """Merge the files of a rating log that are new into the stored table of current ratings under
    ``root``, and return the table.

    A stop at any point neither loses nor repeats a file.  Once a merged file has been replaced or
    is gone, its rows can't be taken back: another table is then built from all files."""
    files = {f"{path}|{size}|{changed}": path for path, size, changed in listed_files(spark, log) if not path.rsplit("/", 1)[-1].startswith(("_", "."))}
    for generation in count():
        table = BucketTable(spark, f"{root}/{generation}", STATE_SCHEMA, ["user_id", "movie_id"], combine_current)
        merged = set(table.batches())
        if merged <= files.keys():
            break
    new = sorted(files.keys() - merged)
    if new:
        rows = spark.read.schema(SCHEMAS["ratings"]).parquet(*(files[name] for name in new))
        table.merge(current_state(rows), new)
    return finalize_current(table.read())


def upsert_current_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each user's current rating of each movie, kept in a table that new log files are merged into."""
    root = shared_dir(spark, "current-ratings", hashlib.sha256(base.encode()).hexdigest()[:12])
    return merge_current_ratings(spark, table_path(base, "ratings"), root)


def stream_ingest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The ratings table built by continuous ingestion of the log."""
    return jobs.ingest_stream(spark, base)[0]


def stream_current_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The current-rating table kept up to date from the streamed log."""
    return jobs.current_ratings_stream(spark, base)


def stream_item_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Running per-movie rating statistics from the streamed log."""
    return jobs.item_stats_stream(spark, base)


def stream_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Daily ratings and raters by rating day, from the streamed log."""
    return jobs.daily_activity_stream(spark, base)

"""Helpers the training-data operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value
from reelrank.session import shared_dir

ship_by_value(__name__)

#: A word is a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def as_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, null as empty: Python's ``bytes.split`` and ``bytes.lower``
    know ASCII only, which is how words are defined here."""
    return F.coalesce(text, F.lit("")).cast("binary")


def join_lookup(df: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                broadcast_rows: int = 100_000) -> DataFrame:
    """Join ``lookup`` (one row per ``key``, null included) to ``df``.

    A lookup of up to ``broadcast_rows`` rows is sent to every task, so that a key holding a
    large share of ``df`` moves nothing; a larger one is joined by a shuffle that splits
    skewed keys.  ``lookup`` should be materialised: it is counted first."""
    right = lookup.withColumnRenamed(key, "_lookup_key")
    if lookup.limit(broadcast_rows + 1).count() <= broadcast_rows:
        right = F.broadcast(right)
    return df.join(right, df[key].eqNullSafe(right["_lookup_key"]), how).drop("_lookup_key")


def written(df: DataFrame) -> DataFrame:
    """Cut lineage by a Parquet table in the session's shared folder, which takes a third of
    the room of a checkpoint for wide rows."""
    path = shared_dir(df.sparkSession, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, the cluster's default one unless it names
    another, as readers outside Spark need it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    full = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    return f"{full.getScheme()}://{full.getAuthority() or ''}{full.getPath()}"


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level tokenizer files: printable ones
    for themselves, the others for the characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]

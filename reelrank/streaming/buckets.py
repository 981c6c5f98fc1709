"""A keyed table that batches are merged into, stored in hash buckets.

A merge rewrites only the buckets that its keys fall into, into a new folder, and then writes a
small list: which folder now holds each bucket, and which batches the table contains.  The list is
what readers go by and is complete or absent, so a merge that stops half way has not happened, and
one that is repeated does nothing.  Folders of earlier lists stay, for readers that still use them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import cut_lineage
from reelrank.sources.sinks import table_exists, write_table


class BucketTable:
    """``combine(df)`` merges rows of ``schema`` with the same ``keys``; it must be associative and
    commutative so that the division into batches and their order don't matter.  A table keeps the
    number of buckets it was made with; a bucket should fit well into one task."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str],
                 combine: Callable[[DataFrame], DataFrame], n_buckets: int = 64):
        self.spark, self.root, self.schema, self.keys, self.combine, self.n_buckets = spark, root, schema, keys, combine, n_buckets

    def _version(self) -> int:
        """Number of merges so far: lists are numbered without gaps."""
        low, high = 0, 1
        while table_exists(self.spark, f"{self.root}/lists/{high}"):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if table_exists(self.spark, f"{self.root}/lists/{middle}") else (low, middle)
        return low

    def _listed(self, version: int) -> tuple[dict[int, str], list[str]]:
        """The folder of each bucket, and the batches in the table."""
        rows = self.spark.read.parquet(f"{self.root}/lists/{version}").collect() if version else []
        return {r["bucket"]: r["name"] for r in rows if r["bucket"] is not None}, [r["name"] for r in rows if r["bucket"] is None]

    def batches(self) -> list[str]:
        """Names of the batches that the table contains."""
        return self._listed(self._version())[1]

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.root}/data/{name}/bucket={b}" for b, name in sorted(folders.items())))

    def read(self) -> DataFrame:
        return self._rows(self._listed(self._version())[0])

    def merge(self, rows: DataFrame, names: list[str]) -> bool:
        """Merge ``rows``, which hold the batches ``names``; false if the table has them all already."""
        version = self._version()
        folders, merged = self._listed(version)
        if set(names) <= set(merged):
            return False
        if set(names) & set(merged):
            raise ValueError("some of these batches are in the table already: merge the others alone")
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.n_buckets)).cast("int")
        new = cut_lineage(self.combine(rows))
        touched = [r[0] for r in new.select(bucket.alias("bucket")).distinct().collect()]
        stored = self._rows({b: folders[b] for b in touched if b in folders})
        name = uuid.uuid4().hex
        write_table(self.combine(stored.unionByName(new)).withColumn("bucket", bucket).repartition("bucket"),
                    f"{self.root}/data/{name}", partition_by=["bucket"])
        listed = [*(folders | dict.fromkeys(touched, name)).items(), *((None, batch) for batch in [*merged, *names])]
        write_table(self.spark.createDataFrame(listed, "bucket int, name string").coalesce(1), f"{self.root}/lists/{version + 1}")
        return True

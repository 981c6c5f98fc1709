"""Typed scans of the raw tables.

Every reader declares its schema instead of inferring one, and attaches ``src_pos``,
a compact sortable scan position ``struct(file, block, row)``.  Operators that need
"the first/last row in file order" order by it; it is 24 bytes per row, so it can travel
through shuffles at scale.  Within one Parquet file ``row`` is the exact row index;
within one CSV split it is a monotonically increasing id, which preserves the split's
row order.  Files are ordered by a hash of their path, which is deterministic.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ratings": _schema(
        ("user_id", L), ("movie_id", L), ("rating", D), ("rated_at", TS), ("loaded_at", TS)
    ),
    "links": _schema(("movie_id", L), ("imdb_id", S), ("tmdb_id", L)),
    "movie_metadata": _schema(
        ("adult", S), ("budget", S), ("genres", S), ("id", S), ("imdb_id", S),
        ("original_language", S), ("original_title", S), ("overview", S), ("popularity", S),
        ("release_date", S), ("runtime", D), ("status", S), ("tagline", S), ("title", S),
        ("vote_average", S), ("vote_count", S),
    ),
    "keywords": _schema(("id", S), ("keywords", S)),
    "credits": _schema(("cast", S), ("crew", S), ("id", S)),
    "rec_requests": _schema(
        ("request_id", L), ("user_id", L), ("mode", S), ("top_n", I), ("requested_at", TS)
    ),
    "title_queries": _schema(("query_id", L), ("query_text", S), ("top_n", I)),
}

POS = "src_pos"

#: Format of CSV files as the rating service exports them: file names and header names that differ
#: from the tables'; rating times are in seconds since 1970.
EXPORT = "export"
EXPORT_FILES = {"movie_metadata": "movies_metadata"}
EXPORT_HEADERS = {
    "ratings": {"user_id": "userId", "movie_id": "movieId", "rated_at": "timestamp"},
    "links": {"movie_id": "movieId", "imdb_id": "imdbId", "tmdb_id": "tmdbId"},
}
#: Tables whose cells never hold a line break: their CSV files can be read in many parts.
_ONE_LINE = {"ratings", "links"}
#: Stands for a quoted empty cell while a CSV file is read: Spark reads a plain one as null.
_EMPTY_TEXT = "\uE000"


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` inside folder ``base``."""
    if fmt == EXPORT:
        return os.path.join(base, f"{EXPORT_FILES.get(name, name)}.csv")
    return os.path.join(base, f"{name}.{fmt}")


def _with_position(df: DataFrame, path: str, fmt: str) -> DataFrame:
    """Files are in order of their names within the table, wherever the table lies."""
    file_key = F.substring_index("_metadata.file_path", os.path.basename(path.rstrip("/")), -1)
    if fmt == "parquet":
        pos = F.struct(file_key.alias("file"), F.lit(0).cast("long").alias("block"),
                       F.col("_metadata.row_index").alias("row"))
    else:
        pos = F.struct(file_key.alias("file"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("row"))
    return df.withColumn(POS, pos)


def _from_text(col: Column, dtype: T.DataType) -> Column:
    """A CSV text cell as ``dtype``: malformed values read as null instead of failing the
    job, and whole numbers written with a fraction ('862.0') read as integers."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        value = col.try_cast("double")
        whole = (value.isNotNull() & ~F.isnan(value) & (value == F.floor(value))
                 & (F.abs(value) < F.lit(9.2e18 if isinstance(dtype, T.LongType) else 2.1e9)))
        # Most cells are short whole numbers, which need no detour by way of fractions.
        short = F.when(F.octet_length(col) < (16 if isinstance(dtype, T.LongType) else 10), col.try_cast(dtype))
        return F.coalesce(short, F.when(whole, value.cast(dtype)))
    if isinstance(dtype, T.StringType):
        return F.when(col == _EMPTY_TEXT, "").otherwise(col)
    return col.try_cast(dtype)


def _from_seconds(col: Column) -> Column:
    """Seconds since 1970 as a time without zone; null if malformed."""
    return F.timestamp_seconds(_from_text(col, L)).cast(TS)


def _read_csv(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    """A CSV file's columns by their header names, whatever their order; missing ones are null,
    further ones are left out, and an empty cell is null unless it is quoted."""
    headers = EXPORT_HEADERS.get(name, {}) if fmt == EXPORT else {}
    raw = (spark.read.option("header", True).option("multiLine", name not in _ONE_LINE).option("escape", '"')
           .option("emptyValue", _EMPTY_TEXT).option("mode", "PERMISSIVE").csv(path))

    def column(field: T.StructField) -> Column:
        header = headers.get(field.name, field.name)
        if header not in raw.columns:
            return F.lit(None).cast(field.dataType).alias(field.name)
        cell = F.col(f"`{header}`")
        return (_from_seconds(cell) if header == "timestamp" else _from_text(cell, field.dataType)).alias(field.name)

    return raw.select(*map(column, SCHEMAS[name].fields), "_metadata")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               with_position: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``path`` with its declared schema.

    Parquet columns are read by name; CSV files are read by header as text and then
    converted by name, since an explicit CSV schema binds by position.  Quoted newlines and
    doubled quotes inside CSV cells are supported; malformed numbers read as null.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt in ("csv", EXPORT):
        df = _read_csv(spark, path, name, fmt)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    if with_position:
        df = _with_position(df, path, fmt)
    if fmt != "parquet":
        df = df.drop("_metadata")
    return df


def empty_table(spark: SparkSession, name: str, with_position: bool = True) -> DataFrame:
    """An empty DataFrame with table ``name``'s schema (and the position column)."""
    schema = SCHEMAS[name]
    if with_position:
        schema = T.StructType(schema.fields + [T.StructField(POS, T.StructType([
            T.StructField("file", S), T.StructField("block", L), T.StructField("row", L)]))])
    return spark.createDataFrame([], schema)


def read_optional_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                        with_position: bool = True) -> DataFrame:
    """Like :func:`read_table`, but a missing input gives an empty table instead of failing."""
    try:
        df = read_table(spark, path, name, fmt, with_position)
        df.schema  # resolves the path now
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_table(spark, name, with_position)
        raise

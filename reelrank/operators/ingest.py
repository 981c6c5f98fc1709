"""Rating-log ingestion: validation, quarantine, id crosswalk and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.config import DATA, DataConfig
from reelrank.functions.scalars import valid_rating
from reelrank.sources.tables import POS

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]


def resolve_links(links: DataFrame) -> DataFrame:
    """Crosswalk ``(movie_id, item_id)``: per movie_id, the last row in file order among
    rows with a non-null ``tmdb_id``.  Several movie_ids may share one item_id."""
    return (links.where(F.col("tmdb_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.max_by("tmdb_id", POS).alias("item_id")))


def is_valid(cfg: DataConfig = DATA):
    return valid_rating(F.col("rating"), cfg.rating_lo, cfg.rating_hi)


def quarantine(ratings: DataFrame, cfg: DataConfig = DATA) -> DataFrame:
    """Invalid rating rows with a ``reason``: 'null_rating' or 'rating_out_of_range'."""
    reason = F.when(F.col("rating").isNull(), "null_rating").otherwise("rating_out_of_range")
    cols = [c for c in ratings.columns if c != POS]
    return ratings.where(~is_valid(cfg)).select(*cols, reason.alias("reason"))


def remap_ratings(ratings: DataFrame, crosswalk: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Inner-join ratings to the crosswalk, swapping ``movie_id`` for the catalog ``item_id``.

    The crosswalk has one row per movie_id, so the join never multiplies rows.  Spark
    broadcasts it while its size statistics stay under the broadcast threshold and falls
    back to a shuffle join (with adaptive skew splitting for hot movies) beyond it.
    """
    keep = keep if keep is not None else ["user_id", "item_id", "rating", "rated_at"]
    return ratings.join(crosswalk, "movie_id", "inner").select(*keep)


def clean_ratings(ratings: DataFrame, links: DataFrame, cfg: DataConfig = DATA,
                  keep_position: bool = False) -> DataFrame:
    """Valid, linked ratings ``(user_id, item_id, rating, rated_at)``; repeats are kept."""
    keep = RATING_COLUMNS + ([POS] if keep_position else [])
    return remap_ratings(ratings.where(is_valid(cfg)), resolve_links(links), keep)


def ingest_counts(ratings: DataFrame, links: DataFrame, cfg: DataConfig = DATA) -> DataFrame:
    """One row: rows read, kept (valid and linked), quarantined and unlinked (valid, no link)."""
    crosswalk = resolve_links(links).select("movie_id", F.lit(True).alias("_linked"))
    tagged = ratings.select("movie_id", is_valid(cfg).alias("_valid")).join(crosswalk, "movie_id", "left")
    return tagged.agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(F.col("_valid") & F.col("_linked").isNotNull()).alias("n_kept"),
        F.count_if(~F.col("_valid")).alias("n_quarantined"),
        F.count_if(F.col("_valid") & F.col("_linked").isNull()).alias("n_unlinked"),
    )


def rating_quality_report(ratings: DataFrame, links: DataFrame,
                          span_start: str = "1996-01-01 00:00:00",
                          span_end: str = "2025-12-31 23:59:59") -> DataFrame:
    """Defect counts of the raw rating log: one row per check with its share of all rows.

    'exact_repeat' and 'repeated_pair' count rows beyond the first occurrence, so they are
    computed as (rows - distinct groups) from one aggregation each, without ordering rows.
    """
    linked = (links.where(F.col("tmdb_id").isNotNull()).select("movie_id").distinct()
              .withColumn("_linked", F.lit(1)))
    base = ratings.drop(POS)
    row_checks = base.join(linked, "movie_id", "left").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("rating").isNotNull() & ((F.col("rating") < 0.5) | (F.col("rating") > 5.0)
                                                  | F.isnan("rating"))).alias("rating_out_of_range"),
        F.count_if(F.col("_linked").isNull()).alias("unlinked"),
        F.count_if(F.col("loaded_at") > F.col("rated_at") + F.expr("INTERVAL 24 HOURS")).alias("late"),
        F.count_if((F.col("rated_at") < F.lit(span_start).cast("timestamp_ntz"))
                   | (F.col("rated_at") > F.lit(span_end).cast("timestamp_ntz"))).alias("time_outside_span"),
    )
    exact = (base.groupBy(*base.columns).count()
             .agg(F.lit("exact_repeat").alias("check"),
                  F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n_rows")))
    pairs = (base.groupBy("user_id", "movie_id").count()
             .agg(F.lit("repeated_pair").alias("check"),
                  F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n_rows")))
    singles = ["rows", "null_rating", "rating_out_of_range", "unlinked", "late", "time_outside_span"]
    long = unpivot_row(row_checks, singles).unionByName(exact).unionByName(pairs)
    return with_share(long, ["check"])


def unpivot_row(one_row: DataFrame, columns: list[str], name: str = "check") -> DataFrame:
    """Turn a one-row frame of counts into ``(name, n_rows)`` rows."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("long").alias("n_rows")) for c in columns
    ])).alias("_c")).select(f"_c.{name}", "_c.n_rows")


def with_share(long: DataFrame, keys: list[str], group: list[str] | None = None,
               total_check: str = "rows", check_col: str = "check") -> DataFrame:
    """Add ``share`` = n_rows / (the 'rows' count of the same group), null when that is 0.

    The frames here hold one row per check (a handful), so the window is tiny."""
    from pyspark.sql import Window
    w = Window.partitionBy(*(group or []))
    total = F.max(F.when(F.col(check_col) == total_check, F.col("n_rows"))).over(w)
    return long.select(*keys, "n_rows",
                       F.when(total > 0, F.col("n_rows") / total).alias("share"))

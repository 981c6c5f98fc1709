"""Jobs that load, validate, describe and prepare the raw tables.

Each public function takes ``(spark, base)``, where ``base`` is the folder holding the raw
tables, and returns a DataFrame.  ``*_job`` functions also write their outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import colikes, ingest, interactions, stats
from reelrank.plans.inputs import Inputs, drop_position
from reelrank.session import fresh_dir
from reelrank.sources.sinks import read_written, write_table
from reelrank.sources.tables import EXPORT


# ---------------------------------------------------------------- ingestion
def resolve_links(spark: SparkSession, base: str) -> DataFrame:
    """Crosswalk from rating movie ids to catalog ids (last non-null link per movie)."""
    return Inputs.of(spark, base).crosswalk()


def ingest_ratings(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned ratings: valid rows that have a link, with the catalog item id, as
    :func:`ingest_ratings_job` writes them."""
    out_dir = out_dir or fresh_dir(spark, "ingest")
    ingest_ratings_job(spark, base, out_dir)
    return read_written(spark, f"{out_dir}/ratings_clean")


def ingest_ratings_job(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write the cleaned ratings and the quarantine table; return the row counts.

    Law: rows read = kept + unlinked + quarantined."""
    inp = Inputs.of(spark, base)
    write_table(drop_position(inp.clean()), os.path.join(out_dir, "ratings_clean"))
    write_table(ingest.quarantine(inp.raw("ratings")), os.path.join(out_dir, "ratings_quarantine"))
    counts = ingest.ingest_counts(inp.raw("ratings"), inp.raw("links")).first().asDict()
    write_table(spark.createDataFrame([counts]), os.path.join(out_dir, "ingest_report"))
    return counts


def rating_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Defects and lateness of the raw rating log, one row per check."""
    inp = Inputs.of(spark, base)
    return ingest.rating_quality_report(inp.raw("ratings"), inp.raw("links"))


# ---------------------------------------------------------------- catalog
def parse_genres(spark: SparkSession, base: str) -> DataFrame:
    """Genre names per catalog id."""
    return cat.parse_genres(Inputs.of(spark, base).raw("movie_metadata"))


def parse_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keyword names per catalog id."""
    return cat.parse_keywords(Inputs.of(spark, base).raw("keywords"))


def parse_credits(spark: SparkSession, base: str) -> DataFrame:
    """Director and top-billed cast per catalog id."""
    return cat.parse_credits(Inputs.of(spark, base).raw("credits"))


def load_catalog(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Enriched catalog of rated movies with the content text used for similarity, as
    :func:`load_catalog_job` writes it."""
    return read_written(spark, load_catalog_job(spark, base, out_dir or fresh_dir(spark, "catalog")))


def load_catalog_job(spark: SparkSession, base: str, out_dir: str) -> str:
    """Write the catalog table; missing keywords or credits leave those fields empty."""
    return write_table(Inputs.of(spark, base).catalog().select(*cat.CATALOG_COLUMNS), os.path.join(out_dir, "catalog"))


def load_exports(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the rating service's CSV exports: write the catalog and the cleaned ratings to
    ``out_dir`` and return the catalog.

    ``folder`` holds ratings.csv, links.csv, movies_metadata.csv and, if there are any, keywords.csv
    and credits.csv, each a file or a folder of parts."""
    inp = Inputs.of(spark, folder, EXPORT)
    write_table(drop_position(inp.clean()), os.path.join(out_dir, "ratings_clean"))
    return read_written(spark, write_table(inp.catalog().select(*cat.CATALOG_COLUMNS), os.path.join(out_dir, "catalog")))


def catalog_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Defect counts of the raw catalog inputs, per table and check."""
    inp = Inputs.of(spark, base)
    return cat.catalog_quality_report(inp.raw("movie_metadata"), inp.raw("keywords"),
                                      inp.raw("credits"), inp.raw("links"))


# ---------------------------------------------------------------- interactions
def filter_sparse(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned ratings after the bounded sparsity filter (5 per user, 10 per item)."""
    return Inputs.of(spark, base).filtered().select("user_id", "item_id", "rating", "rated_at")


def interaction_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows per user and per item of the cleaned ratings."""
    return interactions.interaction_counts(Inputs.of(spark, base).clean())


def item_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Log-scaled popularity of every rated item."""
    return interactions.item_popularity(Inputs.of(spark, base).clean())


def index_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense 0-based positions of the filtered users and items, by first appearance."""
    return Inputs.of(spark, base).index()


def first_n_users(spark: SparkSession, base: str) -> DataFrame:
    """The first 500 users in index order."""
    return interactions.first_n_users(Inputs.of(spark, base).index(), 500)


def split_rows(spark: SparkSession, base: str) -> DataFrame:
    """Random 90/10 train/validation split of the filtered ratings."""
    return interactions.split_rows(Inputs.of(spark, base).filtered()).select(
        "user_id", "item_id", "rating", "split")


def split_users(spark: SparkSession, base: str) -> DataFrame:
    """Whole-user holdout for the ranking model."""
    inp = Inputs.of(spark, base)
    return interactions.split_users(inp.filtered(), inp.index())


def sample_rows(spark: SparkSession, base: str, epoch: int = 1) -> DataFrame:
    """The monitoring sample of training rows for one epoch."""
    split = interactions.split_rows(Inputs.of(spark, base).filtered())
    return interactions.sample_rows(split.where(F.col("split") == "train"), epoch)


def also_liked_items(spark: SparkSession, base: str) -> DataFrame:
    """For every movie, the ten others most liked by the same users."""
    return colikes.also_liked(Inputs.of(spark, base).filtered())


def user_positive_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each user's sorted liked items."""
    return interactions.user_positive_lists(Inputs.of(spark, base).clean())


def seed_items(spark: SparkSession, base: str) -> DataFrame:
    """Each user's single best-rated item."""
    return interactions.seed_items(Inputs.of(spark, base).clean())


def user_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Each user's best-rated catalogued items."""
    inp = Inputs.of(spark, base)
    return interactions.user_anchors(inp.clean(), inp.catalog())


def route_users(spark: SparkSession, base: str) -> DataFrame:
    """Warm / cold / unknown status of each requesting user."""
    return Inputs.of(spark, base).routed()


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Normalised and checked recommendation requests."""
    inp = Inputs.of(spark, base)
    return interactions.validate_requests(inp.raw("rec_requests"), inp.routed())


# ---------------------------------------------------------------- statistics
def user_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-user activity profile."""
    return stats.user_rating_stats(Inputs.of(spark, base).raw("ratings"))


def item_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-movie rating profile."""
    return stats.item_rating_stats(Inputs.of(spark, base).raw("ratings"))


def genre_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Ratings, raters, items and mean rating per genre."""
    inp = Inputs.of(spark, base)
    return stats.genre_rating_stats(drop_position(inp.clean()), cat.parse_genres(inp.raw("movie_metadata")))


def weekly_top_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten most-rated movies of each week."""
    return stats.weekly_top_items(Inputs.of(spark, base).raw("ratings"))


def rating_value_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Star-value frequencies before and after half stars."""
    return stats.rating_value_distribution(Inputs.of(spark, base).raw("ratings"))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Lateness of log rows per arrival day."""
    return stats.late_arrival_report(Inputs.of(spark, base).raw("ratings"))


def approx_distinct_raters(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie."""
    return stats.approx_distinct_raters(Inputs.of(spark, base).raw("ratings"))


def approx_rating_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th-percentile rating per movie."""
    return stats.rating_quantiles(Inputs.of(spark, base).raw("ratings"))


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary: ratings read and kept, users, items, keyword tokens and the share
    removed by the sparsity filter.  Only scalars reach the driver."""
    inp = Inputs.of(spark, base)
    n_read = inp.raw("ratings").count()
    clean = inp.clean()
    linked = clean.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u")).first()
    n_items = inp.catalog().count()
    kw = inp.raw("keywords")
    words = F.filter(F.split(cat.keyword_text(F.col("keywords")), r"[\s\p{Z}]+"), lambda w: w != "")
    n_tokens = (kw.where(cat.catalog_id(F.col("id")).isNotNull())
                .agg(F.coalesce(F.sum(F.size(words)), F.lit(0))).first()[0])
    n_after = inp.filtered(5, 10).count()
    n_linked = int(linked["n"])
    row = (n_read, n_linked, int(linked["u"]), n_items, int(n_tokens), n_after,
           (1.0 - n_after / n_linked) if n_linked else None)
    return spark.createDataFrame([row], "n_ratings_read long, n_ratings_linked long, n_users long, "
                                        "n_items long, n_keyword_tokens long, n_after_filter long, "
                                        "share_dropped double")

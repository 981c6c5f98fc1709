"""Catalog preparation: id cleaning, literal-cell parsing, enrichment and quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.literals import extract_job, extract_names, is_list_literal
from reelrank.functions.text import strip_ws
from reelrank.operators.ingest import unpivot_row, with_share
from reelrank.sources.tables import POS

_LONG_LIMIT = 9.2e18


def _number(text: Column) -> Column:
    """The number a text is, else null; a cast alone would also read suffixes, as in '862d'."""
    bare = strip_ws(text)
    return F.when(bare.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), bare.try_cast("double"))


def catalog_id(text: Column) -> Column:
    """Catalog id text as a whole number (white space allowed, '862.0' reads 862), else null."""
    value = _number(text)
    whole = (value.isNotNull() & ~F.isnan(value) & (F.abs(value) < _LONG_LIMIT)
             & (value == F.floor(value)))
    return F.when(whole, value.cast("long"))


def numeric_or_zero(text: Column) -> Column:
    """The number the text reads as, else 0 (NaN also reads as 0)."""
    value = _number(text)
    return F.when(value.isNull() | F.isnan(value), F.lit(0.0)).otherwise(value)


def first_per_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows with a whole-number catalog id as ``item_id``, keeping the first per id in file order.

    ``min_by`` over the scan position is an aggregate, so Spark combines map-side and
    shuffles one candidate row per id and partition."""
    cols = [c for c in df.columns if c != POS]
    keyed = df.withColumn("item_id", catalog_id(F.col(id_col))).where(F.col("item_id").isNotNull())
    return (keyed.groupBy("item_id")
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols], F.col(POS)), POS).alias("_r"))
            .select("item_id", "_r.*"))


def parse_genres(metadata: DataFrame) -> DataFrame:
    """``(item_id, genre_list, genre_str)`` per catalog id of the metadata."""
    first = first_per_id(metadata.select("id", "genres", POS))
    names = extract_names(F.col("genres"))
    return first.select("item_id", names.alias("genre_list")).withColumn(
        "genre_str", F.array_join("genre_list", " "))


def keyword_text(cell: Column) -> Column:
    """Space-joined keyword names of a literal cell."""
    return F.array_join(extract_names(cell), " ")


def parse_keywords(keywords: DataFrame) -> DataFrame:
    """``(item_id, keyword_list, keyword_str, n_keywords)``; the first row per id wins."""
    first = first_per_id(keywords.select("id", "keywords", POS))
    return (first.select("item_id", extract_names(F.col("keywords")).alias("keyword_list"))
            .withColumn("keyword_str", F.array_join("keyword_list", " "))
            .withColumn("n_keywords", F.size("keyword_list")))


def parse_credits(credits: DataFrame, n_cast: int = 3, job: str = "Director") -> DataFrame:
    """``(item_id, cast_names, cast_str, director)``: billed cast names, the first ``n_cast``
    of them space-joined, and the first crew member whose job is exactly ``job``."""
    first = first_per_id(credits.select("id", "cast", "crew", POS))
    return first.select(
        "item_id",
        extract_names(F.col("cast")).alias("cast_names"),
        extract_job(F.col("crew"), job).alias("director"),
    ).select("item_id", "cast_names",
             F.array_join(F.slice("cast_names", 1, n_cast), " ").alias("cast_str"), "director")


def build_content(genre_str: Column, director: Column, keyword_str: Column, cast_str: Column,
                  genre_weight: int = 3, director_weight: int = 2, sep: str = "") -> Column:
    """Content text: genres repeated, director repeated, keywords and cast, stripped.

    The repeats are joined with ``sep`` ('' glues them into one token, as the default)."""
    def rep(c: Column, n: int) -> Column:
        return F.array_join(F.array_repeat(c, n), sep)
    text = F.concat_ws(" ", rep(genre_str, genre_weight), rep(director, director_weight),
                       keyword_str, cast_str)
    return strip_ws(text)


def enrich_catalog(metadata: DataFrame, keywords: DataFrame, credits: DataFrame) -> DataFrame:
    """Every catalog id with parsed attributes, side tables left-joined, and content text."""
    meta = first_per_id(metadata.select("id", "title", "genres", "overview", "vote_average",
                                        "vote_count", "release_date", POS))
    kw = parse_keywords(keywords).select("item_id", "keyword_str")
    cr = parse_credits(credits).select("item_id", "cast_str", "director")
    genre_list = extract_names(F.col("genres"))
    joined = meta.join(kw, "item_id", "left").join(cr, "item_id", "left")
    out = joined.select(
        "item_id", "title",
        genre_list.alias("genre_list"),
        F.coalesce("keyword_str", F.lit("")).alias("keyword_str"),
        F.coalesce("cast_str", F.lit("")).alias("cast_str"),
        F.coalesce("director", F.lit("")).alias("director"),
        F.coalesce("overview", F.lit("")).alias("overview"),
        numeric_or_zero(F.col("vote_average")).alias("vote_average"),
        numeric_or_zero(F.col("vote_count")).alias("vote_count"),
        "release_date", POS,
    ).withColumn("genre_str", F.array_join("genre_list", " "))
    out = out.withColumn("content", build_content(F.col("genre_str"), F.col("director"),
                                                  F.col("keyword_str"), F.col("cast_str")))
    return out.select("item_id", "title", "genre_list", "genre_str", "keyword_str", "cast_str",
                      "director", "content", "overview", "vote_average", "vote_count",
                      "release_date", POS)


CATALOG_COLUMNS = ["item_id", "title", "genre_list", "genre_str", "keyword_str", "cast_str",
                   "director", "content", "overview", "vote_average", "vote_count", "release_date"]


def rated_catalog(catalog: DataFrame, rated_item_ids: DataFrame) -> DataFrame:
    """Catalog rows whose item_id occurs in ``rated_item_ids`` (semi-join; never multiplies)."""
    return catalog.join(rated_item_ids.select("item_id"), "item_id", "left_semi")


SERVING_COLUMNS = ["item_id", "title", "genre_str", "content", "overview"]


def serving_catalog(catalog: DataFrame) -> DataFrame:
    """The serving projection of the catalog (with the scan position of each id's first row)."""
    return catalog.select(*SERVING_COLUMNS, POS)


def catalog_quality_report(metadata: DataFrame, keywords: DataFrame, credits: DataFrame,
                           links: DataFrame) -> DataFrame:
    """Defect counts per (table_name, check) of the raw catalog inputs, with their share."""
    def side(df: DataFrame, name: str, cell: str) -> DataFrame:
        cols = [c for c in df.columns if c != POS]
        ids = df.withColumn("_id", catalog_id(F.col("id")))
        one = ids.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_id").isNull()).alias("bad_id"),
            F.count_if(F.col(cell).isNotNull() & ~F.coalesce(is_list_literal(F.col(cell)), F.lit(False)))
            .alias("unparseable_cell"),
        )
        repeated = (ids.where(F.col("_id").isNotNull()).groupBy("_id").count()
                    .agg(F.lit("repeated_id").alias("check"),
                         F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n_rows")))
        exact = (df.groupBy(*cols).count()
                 .agg(F.lit("exact_repeat").alias("check"),
                      F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n_rows")))
        long = unpivot_row(one, ["rows", "bad_id", "unparseable_cell"]).unionByName(repeated).unionByName(exact)
        return long.withColumn("table_name", F.lit(name))

    cols = [c for c in links.columns if c != POS]
    one = links.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("tmdb_id").isNull()).alias("null_target"))
    rep = (links.groupBy("movie_id").count()
           .agg(F.lit("repeated_movie_id").alias("check"),
                F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n_rows")))
    exact = (links.groupBy(*cols).count()
             .agg(F.lit("exact_repeat").alias("check"),
                  F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n_rows")))
    link_rows = (unpivot_row(one, ["rows", "null_target"]).unionByName(rep).unionByName(exact)
                 .withColumn("table_name", F.lit("links")))
    long = (side(metadata, "movie_metadata", "genres").unionByName(side(keywords, "keywords", "keywords"))
            .unionByName(side(credits, "credits", "cast")).unionByName(link_rows))
    return with_share(long, ["table_name", "check"], group=["table_name"]).select(
        "table_name", "check", F.col("n_rows").cast("long"), "share")

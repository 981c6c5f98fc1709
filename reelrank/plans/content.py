"""Content-similarity jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import content, interactions, titles
from reelrank.operators.recommend import recommend_cold_start as cold_start_lists
from reelrank.operators.recommend import request_sizes
from reelrank.plans.inputs import Inputs
from reelrank.session import cut_lineage, fresh_dir
from reelrank.sources.sinks import read_written, write_table


def content_index(inp: Inputs):
    """(term counts, vocabulary, tfidf) over the serving catalog, memoised on ``inp``.

    The vectors are checkpointed once: every similarity, affinity and cold-start plan
    joins them, and they are bounded by catalog size times distinct terms per item."""
    def build():
        serving = inp.serving()
        counts = content.term_counts(serving)
        n_docs = serving.count()
        vocab = content.build_vocabulary(counts, n_docs)
        return counts, vocab, cut_lineage(content.build_tfidf(counts, vocab))
    return inp._get("content_index", build)


def term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Term occurrences per catalog item's content text."""
    return content_index(Inputs.of(spark, base))[0]


def build_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Similarity vocabulary with inverse document frequencies."""
    return content_index(Inputs.of(spark, base))[1]


def build_tfidf(spark: SparkSession, base: str) -> DataFrame:
    """Unit-length TF-IDF vector of every catalog item."""
    return content_index(Inputs.of(spark, base))[2]


def item_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Ten most similar other items for every catalog item."""
    inp = Inputs.of(spark, base)
    return content.item_neighbors(content_index(inp)[2], inp.serving().select("item_id"), 10)


def approx_item_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Approximate ten most similar items for every catalog item, with exact scores."""
    return content.approx_item_neighbors(content_index(Inputs.of(spark, base))[2], 10)


def approx_neighbor_recall(spark: SparkSession, base: str) -> DataFrame:
    """Share of the exact ten nearest items that the approximate job finds, by catalog size and setting."""
    inp = Inputs.of(spark, base)
    return content.neighbor_recall(content_index(inp)[2], inp.serving())


def lookup_titles(spark: SparkSession, base: str) -> DataFrame:
    """Typed title queries resolved to catalog items."""
    inp = Inputs.of(spark, base)
    return titles.lookup_titles(inp.raw("title_queries"), inp.serving())


def similar_items_with_status(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(lists, lookup status per query) for the title-query batch."""
    inp = Inputs.of(spark, base)
    serving = inp.serving()
    looked = cut_lineage(titles.lookup_titles(inp.raw("title_queries"), serving))
    n_catalog = serving.count()
    reqs = (inp.raw("title_queries").select("query_id", "top_n").join(looked, "query_id")
            .where(F.col("item_id").isNotNull()))
    reqs = request_sizes(reqs).withColumn("n", F.least(F.col("n"), F.lit(max(n_catalog - 1, 0))))
    reqs = reqs.where(F.col("n") >= 1)
    n_max = reqs.agg(F.max("n")).first()[0]
    if n_max is None:
        empty = spark.createDataFrame([], "query_id long, rank int, item_id long, title string, score double")
        return empty, looked
    near = content.nearest_items(content_index(inp)[2], serving.select("item_id"),
                                 reqs.select("query_id", "item_id", "n"), int(n_max))
    lists = near.select("query_id", "rank", F.col("neighbor_id").alias("item_id"), "score")
    named = serving.select("item_id", F.col("title").alias("_t"))
    lists = lists.join(named, "item_id", "left").select(
        "query_id", "rank", "item_id", F.coalesce("_t", content.unknown_title(F.col("item_id"))).alias("title"),
        "score")
    return lists, looked


def similar_items(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Most similar movies for each typed title query.

    The lists are written to ``out_dir/lists`` and how each query was resolved to
    ``out_dir/lookup_status``."""
    out_dir = out_dir or fresh_dir(spark, "similar-items")
    lists, looked = similar_items_with_status(spark, base)
    write_table(looked, f"{out_dir}/lookup_status")
    return read_written(spark, write_table(lists, f"{out_dir}/lists"))


def content_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Mean content cosine between each requesting user's anchors and every catalog item."""
    inp = Inputs.of(spark, base)
    return requester_affinity(inp)


def requester_profiles(inp: Inputs, requests: DataFrame | None = None) -> DataFrame:
    """Mean anchor vectors ``(user_id, term, weight)`` of the distinct users of ``requests``
    (default: all requests)."""
    requests = inp.raw("rec_requests") if requests is None else requests
    users = requests.select("user_id").distinct()
    anchors = interactions.user_anchors(inp.clean().join(users, "user_id", "left_semi"), inp.catalog())
    return content.user_profiles(anchors, content_index(inp)[2])


def requester_affinity(inp: Inputs, requests: DataFrame | None = None) -> DataFrame:
    """Affinity rows for the distinct users of ``requests`` (default: all requests)."""
    return content.content_affinity(requester_profiles(inp, requests), content_index(inp)[2])


def recommend_cold_start(spark: SparkSession, base: str) -> DataFrame:
    """Content recommendations for cold users, seeded by their best-rated movie."""
    inp = Inputs.of(spark, base)
    return cold_start_for(inp)


def cold_start_for(inp: Inputs) -> DataFrame:
    cold = inp.routed().where(F.col("status") == "cold").select("request_id")
    reqs = inp.raw("rec_requests").join(cold, "request_id", "left_semi")
    seeds = interactions.seed_items(inp.clean().join(reqs.select("user_id"), "user_id", "left_semi"))
    return cold_start_lists(reqs, seeds, content_index(inp)[2], inp.serving())

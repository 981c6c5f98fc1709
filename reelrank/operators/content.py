"""Content similarity: term counts, vocabulary, TF-IDF, cosine neighbours and per-user content
affinity.

Vectors are long tables ``(item_id, term, weight)``; neighbours are searched term by term with
bounds on what is left (``reelrank.operators.nearest``), so no item-by-item matrix is ever built."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.config import CONTENT
from reelrank.functions.shipping import ship_by_value
from reelrank.functions.text import ENGLISH_STOP_WORDS, tokens
from reelrank.operators.interactions import dense_index
from reelrank.operators.models import ITEMS_PER_BLOCK, affinities, term_postings, with_vectors
from reelrank.operators.nearest import RANK_DECIMALS, nearest_vectors
from reelrank.session import cut_lineage

ship_by_value(__name__)

#: Pairs of a user and an item that one task holds.
PAIRS_PER_BLOCK = 4_000_000
#: Similarity up to which the approximate search may miss neighbours.
OVERLOOKED = 0.1


def term_counts(docs: DataFrame, text_col: str = "content", stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``(item_id, term, n)``: occurrences of each lower-cased token, stop words removed."""
    exploded = docs.select("item_id", F.explode(tokens(F.col(text_col))).alias("term"))
    if stop_words:
        exploded = exploded.where(~F.col("term").isin(list(stop_words)))
    return exploded.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("n"))


def build_vocabulary(counts: DataFrame, n_docs: int, max_features: int = CONTENT.max_features) -> DataFrame:
    """The ``max_features`` terms with the highest total count (ties by term), with
    ``idf = ln((1 + N) / (1 + df)) + 1``.  The cut is a bounded top-k."""
    totals = counts.groupBy("term").agg(F.sum("n").alias("total_count"), F.count(F.lit(1)).alias("df"))
    kept = totals.orderBy(F.desc("total_count"), F.asc("term")).limit(max_features)
    return kept.select("term", F.col("total_count").cast("long"), F.col("df").cast("long"),
                       (F.log((F.lit(1.0) + n_docs) / (F.col("df") + 1.0)) + 1.0).alias("idf"))


def build_tfidf(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(item_id, term, weight)``: n * idf over kept terms, L2-normalised per item.

    The vocabulary is at most ``max_features`` rows, so it is broadcast."""
    raw = counts.join(F.broadcast(vocab.select("term", "idf")), "term").select(
        "item_id", "term", (F.col("n") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("item_id")))
    return raw.select("item_id", "term", (F.col("w") / norm).alias("weight"))


def nearest_items(tfidf: DataFrame, catalog_ids: DataFrame, queries: DataFrame, n_max: int) -> DataFrame:
    """Top neighbours of each query item, never itself.

    ``queries`` has ``item_id`` and ``n`` (list length) plus any key columns; the result
    has the key columns, ``rank``, ``neighbor_id`` and ``score`` (rounded half-even to 4
    decimals after ranking).  Items at similarity 0 fill a short list in ascending id
    order, for which the lowest ``n_max + 1`` catalog ids are enough.  Lists stop at catalog size - 1."""
    items = queries.groupBy("item_id").agg(F.max("n").alias("n"))
    positive = nearest_vectors(tfidf, items)
    lowest = [row[0] for row in catalog_ids.select("item_id").orderBy("item_id").limit(n_max + 1).collect()]
    fill = items.select("item_id", F.explode(F.lit(lowest).cast("array<long>")).alias("other_id"), F.lit(0.0).alias("sim"))
    cands = (positive.unionByName(fill).groupBy("item_id", "other_id").agg(F.max("sim").alias("sim"))
             .where(F.col("item_id") != F.col("other_id")))
    ranked = cands.withColumn("rank", F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc(F.round("sim", RANK_DECIMALS)), "other_id")))
    ranked = ranked.where(F.col("rank") <= n_max)
    keys = [c for c in queries.columns if c not in ("item_id", "n")]
    return (queries.join(ranked, "item_id").where(F.col("rank") <= F.col("n"))
            .select(*keys, "item_id", F.col("rank").cast("int"), F.col("other_id").alias("neighbor_id"),
                    F.bround("sim", 4).alias("score")))


def item_neighbors(tfidf: DataFrame, catalog_ids: DataFrame, n: int = 10) -> DataFrame:
    """For every catalog item, its ``n`` most similar other items."""
    queries = catalog_ids.select("item_id", F.lit(n).alias("n"))
    return nearest_items(tfidf, catalog_ids, queries, n).select("item_id", "rank", "neighbor_id", "score")


def approx_item_neighbors(tfidf: DataFrame, n: int = 10, overlooked: float = OVERLOOKED) -> DataFrame:
    """Approximate ``n`` nearest items of every item with a vector, by exact cosine.

    An item's search ends once it can only miss others of a similarity of at most ``overlooked``,
    even if fewer than ``n`` are found by then; listed scores are true similarities.  Items at
    similarity 0 are not listed."""
    sims = nearest_vectors(tfidf, tfidf.select("item_id", F.lit(n).alias("n")).distinct(), overlooked).where(F.col("sim") > 0)
    ranked = sims.withColumn("rank", F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc(F.round("sim", RANK_DECIMALS)), "other_id")))
    return ranked.where(F.col("rank") <= n).select(
        "item_id", F.col("rank").cast("int"), F.col("other_id").alias("neighbor_id"),
        F.bround("sim", 4).alias("score"))


def unknown_title(item_id) -> F.Column:
    return F.format_string("Unknown(tmdb=%d)", item_id)


# ---------------------------------------------------------------- affinity
def user_profiles(anchors: DataFrame, tfidf: DataFrame) -> DataFrame:
    """``(user_id, term, weight)``: the sum of the user's anchor vectors divided by the
    number of surviving anchors (repeats count), so profile . item = mean anchor cosine."""
    n_anchors = anchors.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_anchors"))
    summed = (anchors.select("user_id", "item_id").join(tfidf, "item_id")
              .groupBy("user_id", "term").agg(F.sum("weight").alias("w")))
    return summed.join(n_anchors, "user_id").select("user_id", "term", (F.col("w") / F.col("n_anchors")).alias("weight"))


def _affinity_block(_, users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
    found = {"user_id": [np.zeros(0, np.int64)], "item_id": [np.zeros(0, np.int64)], "affinity": [np.zeros(0)]}
    if len(users) and len(items):
        ids, postings = items["item_id"].to_numpy(), term_postings(items)
        for user, terms, weights in zip(users["user_id"], users["terms"], users["weights"]):
            scores = affinities(postings, terms, weights, len(ids))
            near = np.flatnonzero(scores > 0)
            for name, values in (("user_id", np.full(len(near), user)), ("item_id", ids[near]), ("affinity", scores[near])):
                found[name].append(values)
    return pd.DataFrame({name: np.concatenate(values) for name, values in found.items()})


def content_affinity(profiles: DataFrame, tfidf: DataFrame, pairs_per_block: int = PAIRS_PER_BLOCK) -> DataFrame:
    """``(user_id, item_id, affinity)`` for pairs with positive affinity.

    Users and items are dealt to blocks, and a task adds up all the products of a user block and an
    item block in place: what a pair's terms contribute is never shuffled."""
    users = cut_lineage(with_vectors(profiles.select("user_id").distinct(), profiles, "user_id"))
    items = cut_lineage(with_vectors(tfidf.select("item_id").distinct(), tfidf, "item_id"))
    n_items = items.count()
    n_item_blocks = max(1, math.ceil(n_items / ITEMS_PER_BLOCK))
    n_user_blocks = max(1, math.ceil(users.count() * n_items / n_item_blocks / pairs_per_block))

    def dealt(df: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)).groupBy("ub", "ib")

    return (dealt(users, "user_id", "ub", n_user_blocks, "ib", n_item_blocks).cogroup(dealt(items, "item_id", "ib", n_item_blocks, "ub", n_user_blocks))
            .applyInPandas(_affinity_block, "user_id long, item_id long, affinity double"))


def neighbor_recall(tfidf: DataFrame, catalog_ids: DataFrame, n: int = 10, steps=(8, 4, 2, 1), settings=(OVERLOOKED, 0.3)) -> DataFrame:
    """Share of the exact ``n`` nearest items that the approximate search finds, by catalog size.

    For each of ``steps``, only every such item in order of ids takes part.  Items with fewer than
    ``n`` others of positive similarity are not measured."""
    spark, rows = tfidf.sparkSession, []
    placed = cut_lineage(dense_index(catalog_ids.select("item_id"), ["item_id"], "at"))
    for step in steps:
        kept = placed.where(F.col("at") % step == 0).select("item_id")
        vectors = cut_lineage(tfidf.join(kept, "item_id", "left_semi"))
        full = Window.partitionBy("item_id")
        exact = approx_item_neighbors(vectors, n, overlooked=0.0).withColumn("_n", F.count(F.lit(1)).over(full)).where(F.col("_n") == n)
        exact, n_items = cut_lineage(exact.select("item_id", "neighbor_id")), kept.count()
        for setting in settings:
            near = approx_item_neighbors(vectors, n, setting).select("item_id", "neighbor_id", F.lit(1).alias("hit"))
            found = exact.join(near, ["item_id", "neighbor_id"], "left").agg(F.count_distinct("item_id"), F.count("hit")).first()
            rows.append((1.0 / step, f"overlooked={setting}", setting == OVERLOOKED, n_items, found[0], found[1] / (n * found[0]) if found[0] else None))
    return spark.createDataFrame(rows, "catalog_share double, setting string, is_default boolean, n_items long, n_measured long, recall double")

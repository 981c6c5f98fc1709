"""Recommendation lists: penalised top-n, hybrid blending, cold start and request routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.config import CONTENT, RECOMMEND
from reelrank.operators.content import nearest_items, unknown_title
from reelrank.operators.models import ContentBlend, FactorModel, top_n_items

LIST_SCHEMA = "request_id long, rank int, item_id long, title string, score double"


def penalised_items(model: FactorModel, popularity: DataFrame, penalty: float,
                    restrict: DataFrame | None = None) -> DataFrame:
    """Model items with ``pen = penalty * popularity`` (0 for an item without popularity)."""
    items = model.items.select("item_id", "bias", "factors")
    if restrict is not None:
        items = items.join(restrict.select("item_id"), "item_id", "left_semi")
    pen = (F.lit(float(penalty)) * F.coalesce(F.col("popularity"), F.lit(0.0))) if penalty > 0 else F.lit(0.0)
    return items.join(popularity.select("item_id", "popularity"), "item_id", "left").select(
        "item_id", "bias", "factors", pen.alias("pen"))


def request_sizes(requests: DataFrame, default_n: int = RECOMMEND.n) -> DataFrame:
    """Requests with ``n`` = top_n (default when null); requests asking for < 1 are dropped."""
    return (requests.withColumn("n", F.coalesce(F.col("top_n"), F.lit(default_n)).cast("int"))
            .where(F.col("n") >= 1))


def attach_titles(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left lookup of titles; an absent item or null title reads 'Unknown(tmdb=<id>)'."""
    titles = catalog.select("item_id", F.col("title").alias("_t"))
    return lists.join(titles, "item_id", "left").withColumn(
        "title", F.coalesce(F.col("_t"), unknown_title(F.col("item_id")))).drop("_t")


def recommend_top_n(model: FactorModel, requests: DataFrame, popularity: DataFrame, seen: DataFrame,
                    catalog: DataFrame, penalty: float = RECOMMEND.popularity_penalty) -> DataFrame:
    """For requests of warm users: the ``n`` best unseen model items by penalised score.

    One scoring pass per distinct user at the largest ``n`` of its requests; each request
    then keeps its own prefix."""
    reqs = request_sizes(requests)
    users = reqs.groupBy("user_id").agg(F.max("n").alias("n"))
    lists = top_n_items(model, users, penalised_items(model, popularity, penalty), exclude=seen)
    out = reqs.select("request_id", "user_id", F.col("n").alias("_n")).join(lists, "user_id") \
        .where(F.col("rank") <= F.col("_n"))
    return attach_titles(out, catalog).select("request_id", "rank", "item_id", "title", "score")


def recommend_for_users(model: FactorModel, users: DataFrame, popularity: DataFrame,
                        seen: DataFrame | None, n: int = RECOMMEND.n,
                        penalty: float = RECOMMEND.popularity_penalty, decimals: int | None = None) -> DataFrame:
    """``(user_id, rank, item_id, score)``: top ``n`` per given user; ``seen`` pairs are
    excluded unless it is None (evaluation lists keep seen items)."""
    u = users.select("user_id").distinct().withColumn("n", F.lit(int(n)))
    return top_n_items(model, u, penalised_items(model, popularity, penalty), exclude=seen, decimals=decimals)


def recommend_hybrid(model: FactorModel, requests: DataFrame, popularity: DataFrame, seen: DataFrame,
                     catalog: DataFrame, profiles: DataFrame, tfidf: DataFrame, alpha: float = CONTENT.alpha,
                     penalty: float = RECOMMEND.popularity_penalty) -> DataFrame:
    """Blend ``alpha * (score - penalty * pop) + (1 - alpha) * affinity`` over unseen items
    that are in both the model and the catalog, then rank.

    ``profiles(user_id, term, weight)`` are the users' mean anchor vectors, so a profile's
    dot product with an item's TF-IDF vector is the item's affinity.  Both parts are scored
    and blended in the same blocks, which return ``n`` rows a user at most."""
    reqs = request_sizes(requests)
    users = reqs.groupBy("user_id").agg(F.max("n").alias("n"))
    items = penalised_items(model, popularity, penalty, restrict=catalog)
    ranked = top_n_items(model, users, items, exclude=seen, blend=ContentBlend(profiles, tfidf, alpha))
    out = (reqs.select("request_id", "user_id", F.col("n").alias("_n")).join(ranked, "user_id")
           .where(F.col("rank") <= F.col("_n")))
    return attach_titles(out, catalog).select("request_id", F.col("rank").cast("int"), "item_id", "title", "score")


def recommend_cold_start(requests: DataFrame, seeds: DataFrame, tfidf: DataFrame,
                         serving: DataFrame) -> DataFrame:
    """For requests of cold users: items most similar to the user's best-rated (seed)
    item, the seed itself never included.  Seeds without a catalog row give no rows."""
    reqs = request_sizes(requests).join(seeds.select("user_id", F.col("item_id").alias("seed")), "user_id")
    reqs = reqs.join(serving.select(F.col("item_id").alias("seed")), "seed", "left_semi")
    n_max = reqs.agg(F.max("n")).first()[0]
    if n_max is None:
        return reqs.sparkSession.createDataFrame([], LIST_SCHEMA)
    queries = reqs.select("request_id", F.col("seed").alias("item_id"), "n")
    near = nearest_items(tfidf, serving.select("item_id"), queries, int(n_max))
    out = near.select("request_id", "rank", F.col("neighbor_id").alias("item_id"), "score")
    return attach_titles(out, serving).select("request_id", "rank", "item_id", "title", "score")


def serve(validated: DataFrame, plain: DataFrame, hybrid: DataFrame, cold: DataFrame) -> DataFrame:
    """Route each request to one list by mode and user status; everything else gets no rows."""
    v = validated.select("request_id", "mode", "user_status", "status")

    def pick(lists: DataFrame, mode: str, user_status: str, source: str) -> DataFrame:
        routed = v.where((F.col("status") == "ok") & (F.col("mode") == mode)
                         & (F.col("user_status") == user_status)).select("request_id")
        return lists.join(routed, "request_id", "left_semi").withColumn("source", F.lit(source))

    return (pick(plain, "plain", "warm", "cf").unionByName(pick(hybrid, "hybrid", "warm", "hybrid"))
            .unionByName(pick(cold, "hybrid", "cold", "content")))


def request_status(validated: DataFrame, served: DataFrame) -> DataFrame:
    """Per request: 'served', 'empty' (routed but no rows, as for a list length below 1),
    'unknown_user', 'cold_plain' or 'bad_mode'."""
    got = served.select("request_id").distinct().withColumn("_got", F.lit(True))
    return validated.join(got, "request_id", "left").select(
        "request_id", "user_id", F.when(~F.col("status").isin("ok", "bad_n"), F.col("status"))
        .when(F.col("user_status") == "unknown", "unknown_user")
        .when((F.col("mode") == "plain") & (F.col("user_status") == "cold"), "cold_plain")
        .when(F.col("_got").isNotNull(), "served").otherwise("empty").alias("status"))

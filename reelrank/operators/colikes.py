"""Items liked by the same users."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value
from reelrank.operators.interactions import dense_index
from reelrank.session import cut_lineage

ship_by_value(__name__)

#: Likes of the items that one group counts common users for.
LIKES_PER_PART = 4_000_000
#: Likes looked at in one step.
_STEP = 4_000_000


def _common_users(likes: np.ndarray, starts: np.ndarray, users: np.ndarray, n_items: int) -> tuple[np.ndarray, np.ndarray]:
    """The items that some of ``users`` like, and how many of them do.  User ``u`` likes
    ``likes[starts[u]:starts[u + 1]]``."""
    sizes = starts[users + 1] - starts[users]
    ends = np.cumsum(sizes)
    if ends[-1] < n_items // 8:
        at = np.repeat(starts[users] - ends + sizes, sizes) + np.arange(ends[-1])
        return np.unique(likes[at], return_counts=True)
    total = np.zeros(n_items, np.int64)
    for part in np.split(np.arange(len(users)), np.flatnonzero(np.diff(ends // _STEP)) + 1):
        own = sizes[part]
        at = np.repeat(starts[users[part]] - np.cumsum(own) + own, own) + np.arange(own.sum())
        total += np.bincount(likes[at], minlength=n_items)
    found = np.flatnonzero(total)
    return found, total[found]


def _nearest(n: int, n_groups: int):
    def kernel(key, users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        out = {"item_id": [], "other_id": [], "n_common": [], "n_users": [], "n_others": []}
        if len(users):
            items = items.sort_values("code")
            ids, n_users = items["item_id"].to_numpy(), items["n_users"].to_numpy()
            starts = np.append(0, np.cumsum(users["likes"].map(len).to_numpy()))
            likes = np.concatenate(users["likes"].to_list())
            own = np.flatnonzero(likes % n_groups == key[0])
            own = own[np.argsort(likes[own], kind="stable")]
            owner = np.searchsorted(starts, own, "right") - 1
            for liked_by in np.split(np.arange(len(own)), np.flatnonzero(np.diff(likes[own])) + 1):
                item = likes[own[liked_by[0]]]
                others, common = _common_users(likes, starts, owner[liked_by], len(ids))
                others, common = others[others != item], common[others != item]
                near = common / np.sqrt(n_users[item] * n_users[others].astype(np.float64))
                if len(near) > n:
                    # Those that may tie with the last one after rounding stay too.
                    keep = near >= np.partition(near, len(near) - n)[len(near) - n] - 2e-9
                    others, common = others[keep], common[keep]
                for name, values in (("item_id", np.full(len(others), ids[item])), ("other_id", ids[others]), ("n_common", common),
                                     ("n_users", np.full(len(others), n_users[item])), ("n_others", n_users[others])):
                    out[name].append(values)
        return pd.DataFrame({name: np.concatenate(v) if v else np.zeros(0, np.int64) for name, v in out.items()})
    return kernel


def also_liked(ratings: DataFrame, n: int = 10, threshold: float = 3.5, likes_per_part: int = LIKES_PER_PART) -> DataFrame:
    """``(item_id, rank, other_id, n_common, similarity)``: for each item, the ``n`` others with the
    highest share of common users, ``n_common / sqrt(users of one * users of the other)``.

    Ratings of at least ``threshold`` are likes; a user's repeated ones count once.  Items that no
    user likes together are not listed; equal similarities go to the lower id.

    Items are dealt to groups.  A group gets the likes of every user who likes one of its items, as one
    list a user, and counts its items' common users there: pairs of items are never shuffled."""
    likes = cut_lineage(ratings.where(F.col("rating") >= threshold).select("user_id", "item_id").distinct())
    items = cut_lineage(dense_index(likes.where("item_id IS NOT NULL").groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users")), ["item_id"], "code")
                        .withColumn("code", F.col("code").cast("int")))
    n_likes, cores = likes.count(), ratings.sparkSession.sparkContext.defaultParallelism
    n_groups = max(1, math.ceil(n_likes / likes_per_part), min(cores, n_likes // 50_000))
    lists = (likes.where("user_id IS NOT NULL").join(items.select("item_id", "code"), "item_id")
             .groupBy("user_id").agg(F.sort_array(F.collect_list("code")).alias("likes")).where(F.size("likes") > 1))
    dealt = lists.select(F.explode(F.array_distinct(F.transform("likes", lambda code: code % n_groups))).alias("g"), "likes")
    every = items.select(F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("g"), "item_id", "code", "n_users")
    near = dealt.groupBy("g").cogroup(every.groupBy("g")).applyInPandas(
        _nearest(n, n_groups), "item_id long, other_id long, n_common long, n_users long, n_others long")
    similarity = F.round(F.col("n_common") / F.sqrt(F.col("n_users").cast("double") * F.col("n_others")), 9)
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "other_id")
    return (near.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("item_id", "rank", "other_id", "n_common", "similarity"))

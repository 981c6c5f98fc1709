"""Factor models as tables, and scoring.

A model is two factor tables, ``users(user_id, bias, factors)`` and
``items(item_id, bias, factors)``, plus the global mean ``mu``.  A pairwise-ranking
model has zero biases and ``mu`` 0.  Pair scoring is a pair of equi-joins; whole-catalog
scoring (every item for many users) is a blocked matrix product in Arrow batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.config import MF
from reelrank.functions.scalars import clip, dot, normal
from reelrank.functions.shipping import ship_by_value
from reelrank.session import cut_lineage

ship_by_value(__name__)


@dataclass
class FactorModel:
    users: DataFrame
    items: DataFrame
    mu: float
    k: int

    def as_table(self) -> DataFrame:
        """``(side, id, bias, factors)`` rows of both factor tables."""
        return (self.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "bias", "factors")
                .unionByName(self.items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"),
                                               "bias", "factors")))


def score_expr(mu: float, dot_col: F.Column) -> F.Column:
    """mu + user bias + item bias + p.q, added in that order."""
    return F.lit(float(mu)) + F.col("bu") + F.col("bi") + dot_col


def join_factors(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Attach ``bu, pu, bi, qi`` to (user_id, item_id) pairs; pairs of unknown ids drop out."""
    u = model.users.select("user_id", F.col("bias").alias("bu"), F.col("factors").alias("pu"))
    i = model.items.select("item_id", F.col("bias").alias("bi"), F.col("factors").alias("qi"))
    return pairs.join(u, "user_id").join(i, "item_id")


def score_pairs(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Unclipped ``score`` and the factor-only ``bpr_score`` for each pair row."""
    j = join_factors(pairs, model)
    d = dot(F.col("pu"), F.col("qi"))
    return j.withColumn("bpr_score", d).withColumn("score", score_expr(model.mu, F.col("bpr_score"))) \
        .drop("bu", "pu", "bi", "qi")


def predict_ratings(pairs: DataFrame, model: FactorModel, lo: float = MF.clip_lo, hi: float = MF.clip_hi) -> DataFrame:
    """``prediction``: the model score clipped to [lo, hi]."""
    j = join_factors(pairs, model)
    pred = clip(score_expr(model.mu, dot(F.col("pu"), F.col("qi"))), lo, hi)
    return j.withColumn("prediction", pred).drop("bu", "pu", "bi", "qi")


def init_factors(ids: DataFrame, side: str, k: int = MF.k, std: float = MF.init_std, seed: int = MF.seed) -> DataFrame:
    """``(side, id, bias 0, factors)`` with independent normal(0, std) draws from a seeded
    hash of (side, id, position); repeatable and independent of partitioning."""
    factors = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                          lambda d: normal(seed, F.lit(side), F.col("id"), d) * F.lit(float(std)))
    return ids.select(F.lit(side).alias("side"), "id", F.lit(0.0).alias("bias"), factors.alias("factors"))


def bias_baseline(train: DataFrame) -> tuple[float, DataFrame, DataFrame]:
    """Bias-only model: mu, item offsets (mean residual), then user offsets (mean residual
    after the item offset).  Returns (mu, users(user_id, bias), items(item_id, bias))."""
    mu = train.agg(F.avg("rating")).first()[0]
    mu = float(mu) if mu is not None else 0.0
    items = train.groupBy("item_id").agg(F.avg(F.col("rating") - F.lit(mu)).alias("bias"))
    users = (train.join(items.withColumnRenamed("bias", "bi"), "item_id")
             .groupBy("user_id").agg(F.avg(F.col("rating") - F.lit(mu) - F.col("bi")).alias("bias")))
    return mu, users, items


# ---------------------------------------------------------------- blocked top-n scoring
# Rows per group on each side.  Blocks are large, so that users are hardly replicated over item
# blocks nor items over user blocks.  Inside a group, users are scored in chunks so that one
# chunk's matrices stay near 32 MB whatever the block sizes.
ITEMS_PER_BLOCK = 200_000
USERS_PER_BLOCK = 100_000
_CHUNK_CELLS = 4_000_000
#: Most items in a leaf, the share of leaves above which a user is scored with every item, and the share
#: that is scored before it is judged whether there will be more.
_LEAF_ITEMS, _FEW_LEAVES, _FIRST_LEAVES = 64, 0.2, 0.01
#: Users after whom a block's searches may be given up.
_TRIED_USERS = 64
#: Users with more excluded items than this are hardly alike, and are not compared.
_SHORT_HISTORY = 50


def _empty_lists() -> pd.DataFrame:
    return pd.DataFrame({"user_id": pd.Series(dtype="int64"), "item_id": pd.Series(dtype="int64"),
                         "score": pd.Series(dtype="float64")})


def term_postings(items: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The items' terms in order, each with its item's row and its weight there."""
    terms, weights = (np.concatenate(items[c].to_list()) for c in ("terms", "weights"))
    rows, order = np.repeat(np.arange(len(items)), items["terms"].map(len)), np.argsort(terms, kind="stable")
    return terms[order], rows[order], weights[order]


def affinities(postings: tuple[np.ndarray, np.ndarray, np.ndarray], terms: np.ndarray, weights: np.ndarray,
               n_items: int) -> np.ndarray:
    """Dot product of one sparse vector with every item's."""
    listed, rows, item_weights = postings
    first = np.searchsorted(listed, terms, "left")
    found = np.searchsorted(listed, terms, "right") - first
    at = np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())
    return np.bincount(rows[at], item_weights[at] * np.repeat(weights, found), n_items)


def _best_rows(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Rows of the ``n`` highest finite scores, best first; ties go to the lower id."""
    least, whole = -np.inf, len(scores) // _LEAF_ITEMS * _LEAF_ITEMS
    if n <= whole // _LEAF_ITEMS:
        # n stretches whose highest scores reach a value hold n rows that do.
        tops = scores[:whole].reshape(-1, _LEAF_ITEMS).max(axis=1)
        least = np.partition(tops, len(tops) - n)[len(tops) - n]
    rows = np.flatnonzero(scores >= least)
    rows = rows[np.isfinite(scores[rows])]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:n]]


class _Leaves:
    """Items in leaves of similar ones: a leaf's lowest and highest values bound all its scores, so
    that a user's best items are found without scoring the leaves that can't hold any."""

    def __init__(self, base: np.ndarray, factors: np.ndarray, weights: np.ndarray):
        """``weights`` says how much each factor counts for the users who will ask."""
        points, leaves, todo = np.column_stack([base, factors]), [], [np.arange(len(base))]
        while todo:
            rows = todo.pop()
            if len(rows) <= _LEAF_ITEMS:
                leaves.append(rows)
                continue
            part = points[rows]
            widest = np.argmax((part.max(axis=0) - part.min(axis=0)) * np.append(1.0, weights))
            order = rows[np.argpartition(part[:, widest], len(rows) // 2)]
            todo += [order[:len(rows) // 2], order[len(rows) // 2:]]
        self.rows, sizes = np.concatenate(leaves), np.array([len(rows) for rows in leaves])
        self.starts = np.append(0, np.cumsum(sizes))
        self.low, self.high = (f.reduceat(points[self.rows], self.starts[:-1], axis=0) for f in (np.minimum, np.maximum))

    def bounds(self, factors: np.ndarray) -> np.ndarray:
        """The most that each leaf's items can add to each user's score."""
        return np.maximum(factors, 0) @ self.high[:, 1:].T + np.minimum(factors, 0) @ self.low[:, 1:].T + self.high[:, 0]

    def items(self, leaves: np.ndarray) -> np.ndarray:
        sizes = self.starts[leaves + 1] - self.starts[leaves]
        ends = np.cumsum(sizes)
        return self.rows[np.repeat(self.starts[leaves] - ends + sizes, sizes) + np.arange(ends[-1])]

    def candidates(self, bound: np.ndarray, n: int, score, slack: float) -> tuple[np.ndarray, np.ndarray] | None:
        """Items among which are the ``n`` best by ``score(items)``, and their scores; None if too many
        leaves may hold one.

        Leaves are scored from the highest bound down, more of them each time, so that the n-th best
        score so far soon rules out nearly all others."""
        open_, rows, scores, least, n_next = np.arange(len(bound)), [], [], -np.inf, 1 + 2 * n // _LEAF_ITEMS
        n_scored, few, first = 0, _FEW_LEAVES * len(bound), _FIRST_LEAVES * len(bound)
        while len(open_):
            if len(open_) > n_next:
                order = np.argpartition(-bound[open_], n_next)
                part, open_ = open_[order[:n_next]], open_[order[n_next:]]
            else:
                part, open_ = open_, open_[:0]
            n_scored += len(part)
            if n_scored > few:
                return None
            rows.append(self.items(part))
            scores.append(score(rows[-1]))
            best = np.concatenate(scores)
            if np.count_nonzero(best > -np.inf) >= n:
                least = np.partition(best, len(best) - n)[len(best) - n]
                open_ = open_[bound[open_] >= least - slack - 1e-9 * abs(least)]
            if n_scored > first and n_scored + len(open_) > few:
                return None
            n_next *= 2
        return np.concatenate(rows), np.concatenate(scores)


def _alike(users: pd.DataFrame) -> list[np.ndarray]:
    """Rows of users who get the same list: they ask for as many items, exclude the same ones and have
    the same values.  New users with one or two ratings often do."""
    groups: dict[tuple, list[int]] = {}
    excluded = (row if ex is not None and len(ex) > _SHORT_HISTORY else np.sort([] if ex is None else ex).tobytes() for row, ex in enumerate(users["excl"]))
    values = ([v.tobytes() for v in users[name]] for name in ("factors", "terms", "weights") if name in users)
    for row, key in enumerate(zip(users["n"].tolist(), users["bias"].tolist(), excluded, *values)):
        groups.setdefault(key, []).append(row)
    return [np.array(rows) for rows in groups.values()]


def _topn_block(mu: float, alpha: float | None, decimals: int | None):
    def kernel(key, users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return _empty_lists()
        item_ids = items["item_id"].to_numpy(np.int64)
        Q = np.stack(items["factors"].to_numpy())
        bi = items["bias"].to_numpy(np.float64)
        pen = items["pen"].to_numpy(np.float64)
        by_id = np.argsort(item_ids)
        shut = np.zeros(len(item_ids), bool)
        postings = None if alpha is None else term_postings(items)
        P_all = np.stack(users["factors"].to_numpy())
        bu_all, ns = users["bias"].to_numpy(np.float64), users["n"].to_numpy(np.int64)
        plain = alpha is None and np.isfinite(bi - pen).all() and np.isfinite(Q).all() and np.isfinite(P_all).all()
        leaves = _Leaves(bi - pen, Q, np.sqrt((P_all ** 2).mean(axis=0))) if plain else None
        slack = 1e-9 + (0.0 if decimals is None else 10.0 ** -decimals)
        user_ids, alike = users["user_id"].to_numpy(np.int64), {rows[0]: rows for rows in _alike(users)}
        out_u, out_i, out_s = [], [], []

        def excluded(r: int) -> np.ndarray:
            ex = users["excl"].iat[r]
            if ex is None or not len(ex):
                return np.zeros(0, np.int64)
            at = by_id[np.minimum(np.searchsorted(item_ids, ex, sorter=by_id), len(by_id) - 1)]
            return at[item_ids[at] == ex]

        def rounded(scores: np.ndarray) -> np.ndarray:
            return scores if decimals is None else np.round(scores, decimals)

        def listed(r: int, ids: np.ndarray, scores: np.ndarray) -> None:
            rows, own = _best_rows(ids, scores, int(ns[r])), user_ids[alike[r]]
            out_u.append(np.repeat(own, len(rows)))
            out_i.append(np.tile(ids[rows], len(own)))
            out_s.append(np.tile(scores[rows], len(own)))

        def search(r: int, bound: np.ndarray) -> bool:
            """List the user's items if few leaves are enough for that."""
            def score(rows: np.ndarray) -> np.ndarray:
                return np.where(shut[rows], -np.inf, rounded(((mu + bu_all[r]) + bi[rows] + Q[rows] @ P_all[r]) - pen[rows]))
            out = excluded(r)
            shut[out] = True
            found = leaves.candidates(bound + (mu + bu_all[r]), int(ns[r]), score, slack)
            shut[out] = False
            if found is not None:
                listed(r, item_ids[found[0]], found[1])
            return found is not None

        left = np.array([r for r in alike if ns[r] > 0], np.int64)
        if leaves is not None:
            chunk = max(1, _CHUNK_CELLS // len(leaves.high))
            parts, left, n_found = [left[start:start + chunk] for start in range(0, len(left), chunk)], [], 0
            for tried, (r, bound) in enumerate((r, bound) for part in parts for r, bound in zip(part, leaves.bounds(P_all[part]))):
                # Where bounds hardly ever help, users are no longer searched.
                if (tried >= _TRIED_USERS and n_found < tried / 8) or not search(r, bound):
                    left.append(r)
                else:
                    n_found += 1
        chunk = max(1, _CHUNK_CELLS // len(item_ids))
        for start in range(0, len(left), chunk):
            part = left[start:start + chunk]
            scores = (((mu + bu_all[part])[:, None] + bi[None, :]) + P_all[part] @ Q.T) - pen[None, :]
            for r, row in zip(part, scores):
                if postings is not None:
                    row = alpha * row + (1.0 - alpha) * affinities(postings, users["terms"].iat[r], users["weights"].iat[r], len(items))
                row = rounded(row)
                if not plain:
                    row = np.where(np.isfinite(row), row, -np.inf)
                row[excluded(r)] = -np.inf
                listed(r, item_ids, row)
        if not out_u:
            return _empty_lists()
        return pd.DataFrame({"user_id": np.concatenate(out_u), "item_id": np.concatenate(out_i),
                             "score": np.concatenate(out_s)})
    return kernel


@dataclass
class ContentBlend:
    """Sparse vectors to blend into scores: ``alpha`` times the model's score plus
    ``1 - alpha`` times the dot product of ``profiles(user_id, term, weight)`` and
    ``vectors(item_id, term, weight)``.  Without a vector the product is 0."""
    profiles: DataFrame
    vectors: DataFrame
    alpha: float


def with_vectors(rows: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    """Add each row's vector as the arrays ``terms`` (hashed, in order) and ``weights``."""
    packed = vectors.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.xxhash64("term").alias("term"), "weight"))).alias("_v"))
    return (rows.join(packed, key, "left")
            .withColumn("terms", F.coalesce("_v.term", F.array().cast("array<long>")))
            .withColumn("weights", F.coalesce("_v.weight", F.array().cast("array<double>"))).drop("_v"))


def top_n_items(model: FactorModel, users: DataFrame, items: DataFrame | None = None,
                exclude: DataFrame | None = None, items_per_block: int = ITEMS_PER_BLOCK,
                users_per_block: int = USERS_PER_BLOCK, blend: ContentBlend | None = None,
                decimals: int | None = None) -> DataFrame:
    """Best items per user by ``mu + b_u + b_i + p.q - pen``, blended with content if asked.

    ``users(user_id, n)`` asks for up to ``n`` items;
    ``items(item_id, bias, factors, pen)`` are the candidates (default: every model item,
    pen 0); ``exclude(user_id, item_id)`` pairs are never returned.  Ties go to the lower
    item id; with ``decimals``, scores are rounded before they are compared.  Returns ``(user_id, rank, item_id, score)``.

    Users and items are hashed into blocks.  Each user row goes to every item block and
    each item row to every user block, so a (user block, item block) pair meets in one
    cogroup.  There, items lie in leaves of similar ones, and a user is scored only with
    those of leaves that may hold one of the n best, or with all items in chunks of matrix
    products where too many may.  The lists are exact either way; a ranking window merges the per-block lists (n rows per user and
    item block).  Item blocks are large, so a movie catalog is normally one block and user
    rows are shuffled once; there are at least as many user blocks as cores, so the
    scoring spreads over the cluster.  No side passes through the driver and no group
    holds more than one block of each side."""
    spark = users.sparkSession
    if items is None:
        items = model.items.withColumn("pen", F.lit(0.0))
    # The candidate items (at most the catalog) are counted and then scored; materialising
    # them once keeps their popularity aggregate and joins from running twice.
    items = items.select("item_id", "bias", "factors", "pen")
    if blend is not None:
        items = with_vectors(items, blend.vectors, "item_id")
    items = cut_lineage(items)
    n_items = items.count()
    n_users = users.count()
    if n_items == 0 or n_users == 0:
        return spark.createDataFrame([], "user_id long, rank int, item_id long, score double")
    parallel = spark.sparkContext.defaultParallelism
    n_ib = max(1, math.ceil(n_items / items_per_block))
    n_ub = max(math.ceil(n_users / users_per_block), min(2 * parallel, math.ceil(n_users / 256)), 1)
    ufac = model.users.select("user_id", "bias", "factors")
    urows = users.select("user_id", "n").join(ufac, "user_id")
    if blend is not None:
        urows = with_vectors(urows, blend.profiles, "user_id")
    urows = urows.withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(n_ub)).cast("int"))
    irows = items.withColumn(
        "ib", F.pmod(F.xxhash64("item_id"), F.lit(n_ib)).cast("int"))
    urep = urows.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1))).alias("ib"))
    if exclude is not None:
        ex = (exclude.select("user_id", "item_id").join(users.select("user_id"), "user_id", "left_semi")
              .withColumn("ib", F.pmod(F.xxhash64("item_id"), F.lit(n_ib)).cast("int"))
              .groupBy("user_id", "ib").agg(F.collect_set("item_id").alias("excl")))
        urep = urep.join(ex, ["user_id", "ib"], "left")
    else:
        urep = urep.withColumn("excl", F.lit(None).cast("array<long>"))
    irep = irows.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))).alias("ub"))
    # A number of partitions keeps Spark from joining small blocks, which take long, into few tasks.
    urep, irep = (side.repartition(n_ub * n_ib, "ub", "ib") for side in (urep, irep))
    parts = (urep.groupBy("ub", "ib").cogroup(irep.groupBy("ub", "ib"))
             .applyInPandas(_topn_block(float(model.mu), blend and blend.alpha, decimals), "user_id long, item_id long, score double"))
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    ranked = parts.withColumn("rank", F.row_number().over(w))
    return (ranked.join(users.select("user_id", "n"), "user_id").where(F.col("rank") <= F.col("n"))
            .select("user_id", F.col("rank").cast("int"), "item_id", "score"))

"""Interaction-table operators: sparsity filter, dense ids, splits, samples and per-user picks."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.config import BPR, DATA, BPRConfig, DataConfig
from reelrank.functions.scalars import hash_long, uniform
from reelrank.session import cut_lineage
from reelrank.sources.tables import POS

_HAS_RATING = "rating IS NOT NULL AND NOT isnan(rating)"
_KEY_BITS = 53
_BUCKET_BITS = 16


def interaction_counts(ratings: DataFrame) -> DataFrame:
    """Rows per user (side 'user') and per item (side 'item'); repeats all count."""
    users = ratings.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
    items = ratings.groupBy(F.col("item_id").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (users.select(F.lit("user").alias("side"), "id", "n_rows")
            .unionByName(items.select(F.lit("item").alias("side"), "id", "n_rows")))


def item_popularity(ratings: DataFrame, model_items: DataFrame | None = None) -> DataFrame:
    """``(item_id, n_rows, popularity)`` with popularity = ln(1+n) / ln(1+m).

    ``m`` is the largest count over ``model_items`` when given (items absent from the
    ratings then score 0), else over all rated items.  All scores are 0 when m is 0.
    ``m`` is one aggregate that reaches the driver as a scalar."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    if model_items is not None:
        counts = (model_items.select("item_id").distinct().join(counts, "item_id", "left")
                  .select("item_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
    top = counts.agg(F.max("n_rows")).first()[0] or 0
    scale = F.lit(float(math.log1p(top))) if top > 0 else None
    pop = (F.log1p(F.col("n_rows").cast("double")) / scale) if scale is not None else F.lit(0.0)
    return counts.select("item_id", "n_rows", pop.alias("popularity"))


def filter_sparse(ratings: DataFrame, min_user: int = DATA.min_user_ratings,
                  min_item: int = DATA.min_item_ratings, max_passes: int = DATA.max_passes) -> DataFrame:
    """Bounded k-core filter.

    A pass counts rows per user and per item over the current rows and keeps rows whose
    user and item both meet the minimums (both counted before the pass).  Passes stop when
    one would remove nothing, or after ``max_passes``.

    The ids of all rows are set aside and counted once.  A pass then looks at the ids of the rows it removes alone and takes
    them off the counts of their partners: only ids with fewer rows than before can fall below a
    minimum in the next one.  The rows themselves are filtered and written once, at the end."""
    least = {"user_id": min_user, "item_id": min_item}
    ids = cut_lineage(ratings.select(*least))
    totals = {key: cut_lineage(ids.groupBy(key).agg(F.count(F.lit(1)).alias("n"))) for key in least}
    sparse = {key: totals[key].where(F.col("n") < least[key]).select(key) for key in least}
    removed, lost = {key: [] for key in least}, {key: [] for key in least}
    for last in (n == max_passes for n in range(1, max_passes + 1)):
        if all(df.isEmpty() for df in sparse.values()):
            break
        if not last:
            going = _without(ids, removed)
            for key in least:
                going = going.join(sparse[key].withColumn(f"_{key}", F.lit(True)), key, "left")
            going = cut_lineage(going.where("_user_id OR _item_id").select(*least))
        removed = {key: [*removed[key], sparse[key]] for key in least}
        if not last:
            lost = {key: [*lost[key], going.groupBy(key).agg(F.count(F.lit(1)).alias("gone"))] for key in least}
            sparse = {key: cut_lineage(_fallen(totals[key], lost[key], key, least[key])) for key in least}
    return cut_lineage(_without(ratings, removed))


def _without(rows: DataFrame, removed: dict[str, list[DataFrame]]) -> DataFrame:
    """Rows none of whose ids is in the lists for its column."""
    for key, parts in removed.items():
        if parts:
            rows = rows.join(reduce(DataFrame.union, parts), key, "left_anti").select(*rows.columns)
    return rows


def _fallen(totals: DataFrame, lost: list[DataFrame], key: str, least: int) -> DataFrame:
    """Ids that still have rows, but fewer than ``least``, after the lost ones are taken off."""
    gone = reduce(DataFrame.union, lost).groupBy(key).agg(F.sum("gone").alias("gone"))
    left = F.col("n") - F.col("gone")
    return totals.join(gone, key).where((left > 0) & (left < least)).select(key)


def dense_index(df: DataFrame, order_cols: list, idx_col: str = "idx",
                n_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 0, 1, 2, ... in ``order_cols`` order, without a global window.

    Rows are range-partitioned and sorted, checkpointed so the partition contents are
    fixed, numbered within their partition by ``monotonically_increasing_id`` (partition
    number in the high bits, position in the low 33 bits), and shifted by the row counts
    of the partitions before them.  Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ranged = cut_lineage(ranged)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = sorted((r["_part"], r["n"]) for r in
                   tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((int(part), running))
        running += int(size)
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    return (tagged.join(F.broadcast(off_df), "_part", "inner")
            .withColumn(idx_col, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_part", "_local", "_offset"))


def index_ids(filtered: DataFrame) -> DataFrame:
    """``(side, id, idx)``: dense 0-based positions of users and items in order of first
    appearance in file order (needs the ``src_pos`` column)."""
    users = filtered.groupBy(F.col("user_id").alias("id")).agg(F.min(POS).alias("_first"))
    items = filtered.groupBy(F.col("item_id").alias("id")).agg(F.min(POS).alias("_first"))
    u = dense_index(users, ["_first"]).select(F.lit("user").alias("side"), "id", "idx")
    i = dense_index(items, ["_first"]).select(F.lit("item").alias("side"), "id", "idx")
    return u.unionByName(i)


def first_n_users(index: DataFrame, n: int | None = 500) -> DataFrame:
    """The first ``n`` users in index order (``None``: all).  A prefix, not a sample."""
    users = index.where(F.col("side") == "user").select(F.col("id").alias("user_id"), "idx")
    return users if n is None else users.where(F.col("idx") < n)


def _row_key(seed: int, *cols) -> F.Column:
    return F.shiftright(hash_long(seed, *cols), 64 - _KEY_BITS).bitwiseAND(F.lit((1 << _KEY_BITS) - 1))


def take_first_by_hash(df: DataFrame, n_take: int, key: F.Column, tiebreak: str = POS,
                       flag: str = "_take") -> DataFrame:
    """Flag exactly the ``n_take`` rows with the smallest ``key`` (ties by ``tiebreak``).

    A histogram over the top 16 bits of the key finds the boundary bucket; only that
    bucket's rows (about n / 65536) are ranked exactly.  No global sort is needed."""
    keyed = df.withColumn("_key", key).withColumn("_bucket", F.shiftright("_key", _KEY_BITS - _BUCKET_BITS))
    hist = sorted((r["_bucket"], r["n"]) for r in
                  keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    cum, boundary, need = 0, None, 0
    for bucket, size in hist:
        if cum + size >= n_take:
            boundary, need = bucket, n_take - cum
            break
        cum += size
    if boundary is None:
        return keyed.withColumn(flag, F.lit(True)).drop("_key", "_bucket")
    inside = keyed.where(F.col("_bucket") == boundary).withColumn(
        "_r", F.row_number().over(Window.partitionBy("_bucket").orderBy("_key", tiebreak)))
    inside = inside.withColumn(flag, F.col("_r") <= need).drop("_r")
    outside = keyed.where(F.col("_bucket") != boundary).withColumn(flag, F.col("_bucket") < boundary)
    return outside.unionByName(inside).drop("_key", "_bucket")


def split_rows(filtered: DataFrame, val_ratio: float = DATA.val_ratio, seed: int = DATA.seed) -> DataFrame:
    """Label every row 'train' or 'validation'; exactly floor(n * (1 - val_ratio)) train rows.

    The choice is a seeded hash of the row's scan position, so it is uniform, repeatable and
    independent of partitioning; repeated rows are split independently."""
    n = filtered.count()
    n_train = int(math.floor(n * (1.0 - val_ratio) + 1e-9))
    flagged = take_first_by_hash(filtered, n_train, _row_key(seed, F.col(POS)))
    return flagged.withColumn("split", F.when(F.col("_take"), "train").otherwise("validation")).drop("_take")


def split_users(filtered: DataFrame, index: DataFrame, threshold: float = BPR.pos_threshold,
                train_share: float = BPR.user_split) -> DataFrame:
    """Hold out whole users: of the users with a positive row, ordered by index, the first
    floor(train_share * n) train and the rest validate."""
    positive_users = filtered.where(F.col("rating") >= threshold).select("user_id").distinct()
    users = (index.where(F.col("side") == "user").select(F.col("id").alias("user_id"), "idx")
             .join(positive_users, "user_id", "left_semi"))
    ranked = dense_index(users, ["idx"], "_pos")
    n = users.count()
    cut = int(math.floor(train_share * n + 1e-9))
    return ranked.select("user_id", F.when(F.col("_pos") < cut, "train").otherwise("validation").alias("split"))


def smallest_by_key(df: DataFrame, key: F.Column, size: int, tiebreak: str = POS,
                    n_rows: int | None = None) -> DataFrame:
    """The ``size`` rows with the smallest ``key`` (a uniform 64-bit hash), ties by
    ``tiebreak``.

    Keys are uniform, so a threshold a little above the expected ``size``-th key keeps
    about ``1.1 * size`` rows in a distributed filter; only those are sorted.  If the
    filter keeps fewer than ``size`` rows the threshold is widened, so the result is
    always exact.  No task ever sorts more than the kept rows.  ``n_rows``, when the
    caller knows it, saves counting ``df``."""
    keyed = df.withColumn("_key", key)
    n = keyed.count() if n_rows is None else int(n_rows)
    if n <= size:
        return keyed.drop("_key")
    frac = min(1.0, (1.1 * size + 64) / n)
    while True:
        cut = -(2 ** 63) + int(frac * (2 ** 64 - 1))
        kept = keyed.where(F.col("_key") <= F.lit(cut)) if frac < 1.0 else keyed
        if frac >= 1.0 or kept.count() >= size:
            return kept.orderBy("_key", tiebreak).limit(size).drop("_key")
        frac = min(1.0, frac * 2)


def sample_rows(train: DataFrame, epoch: int, size: int = 10_000, seed: int = DATA.seed) -> DataFrame:
    """``min(n, size)`` distinct rows drawn uniformly without replacement for ``epoch``:
    the rows with the smallest seeded hash of (epoch, scan position)."""
    key = hash_long(seed, F.lit(int(epoch)), F.col(POS))
    return smallest_by_key(train, key, size).select(
        F.lit(int(epoch)).alias("epoch"), "user_id", "item_id", "rating")


def user_positive_lists(ratings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Per user with a positive row: the sorted item ids of positive rows (repeats kept)."""
    return (ratings.where(F.col("rating") >= threshold).groupBy("user_id")
            .agg(F.sort_array(F.collect_list("item_id")).alias("positives"))
            .withColumn("n_positives", F.size("positives")))


def seed_items(ratings: DataFrame) -> DataFrame:
    """Per user, the item of the highest-rated row; ties go to the earliest row in file order.
    Rows without a rating don't count."""
    order = F.struct((-F.col("rating")).alias("neg"), F.col(POS).alias("pos"))
    return (ratings.where(_HAS_RATING).groupBy("user_id")
            .agg(F.min_by(F.struct("item_id", "rating"), order).alias("_s"))
            .select("user_id", "_s.item_id", "_s.rating"))


def user_anchors(ratings: DataFrame, catalog: DataFrame, n_anchor: int = 5) -> DataFrame:
    """Each user's ``n_anchor`` best-rated rows (ties to earlier file order), then those
    without a catalog row are dropped (not replaced).  ``anchor_rank`` is the position
    before dropping.  Rows without a rating don't count.  The ranking window is limited per map
    task before the shuffle."""
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.col(POS))
    top = (ratings.where(_HAS_RATING).withColumn("anchor_rank", F.row_number().over(w))
           .where(F.col("anchor_rank") <= n_anchor))
    return (top.join(catalog.select("item_id"), "item_id", "left_semi")
            .select("user_id", F.col("anchor_rank").cast("int"), "item_id", "rating"))


def route_users(requests: DataFrame, model_users: DataFrame, rated_users: DataFrame) -> DataFrame:
    """Status per request: 'warm' (user has factors), 'cold' (ratings only) or 'unknown'."""
    warm = model_users.select("user_id").distinct().withColumn("_warm", F.lit(True))
    cold = rated_users.select("user_id").distinct().withColumn("_rated", F.lit(True))
    status = (F.when(F.col("_warm").isNotNull(), "warm")
              .when(F.col("_rated").isNotNull(), "cold").otherwise("unknown"))
    return (requests.join(warm, "user_id", "left").join(cold, "user_id", "left")
            .select("request_id", "user_id", status.alias("status")))


def validate_requests(requests: DataFrame, routed: DataFrame, default_n: int = 10) -> DataFrame:
    """Normalised mode and n, the user's status and the first failing check (or 'ok')."""
    mode = F.lower(F.trim(F.regexp_replace(F.col("mode"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")))
    n = F.coalesce(F.col("top_n"), F.lit(default_n))
    base = requests.select("request_id", "user_id", mode.alias("mode"), n.cast("int").alias("n"))
    joined = base.join(routed.select("request_id", F.col("status").alias("user_status")), "request_id")
    status = (F.when(~F.coalesce(F.col("mode").isin("plain", "hybrid"), F.lit(False)), "bad_mode")
              .when(F.col("n") < 1, "bad_n")
              .when(F.col("user_status") == "unknown", "unknown_user")
              .when((F.col("user_status") == "cold") & (F.col("mode") == "plain"), "cold_plain")
              .otherwise("ok"))
    return joined.select("request_id", "user_id", "mode", "n", "user_status", status.alias("status"))

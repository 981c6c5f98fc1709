"""Splits, samples and negative draws: exact sizes, repeatability and independence of
partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelrank.operators import interactions, sampling
from reelrank.plans.inputs import Inputs


def test_split_rows_exact_and_partition_independent(spark, small):
    filtered = Inputs(spark, small).filtered()
    n = filtered.count()
    a = interactions.split_rows(filtered)
    b = interactions.split_rows(filtered.repartition(5))
    assert a.where(F.col("split") == "train").count() == math.floor(n * 0.9)
    assert a.count() == n
    key = ["src_pos"]
    joined = a.select(*key, F.col("split").alias("x")).join(b.select(*key, F.col("split").alias("y")), key)
    assert joined.where(F.col("x") != F.col("y")).count() == 0


def test_sample_rows_size_and_epochs(spark, small):
    filtered = Inputs(spark, small).filtered()
    train = interactions.split_rows(filtered).where(F.col("split") == "train")
    n = train.count()
    s1 = interactions.sample_rows(train, 1, size=100)
    s2 = interactions.sample_rows(train, 2, size=100)
    assert s1.count() == min(n, 100)
    assert interactions.sample_rows(train, 1, size=10 * n).count() == n
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, interactions.sample_rows(train, 1, size=100).collect()))
    assert sorted(map(tuple, s1.drop("epoch").collect())) != sorted(map(tuple, s2.drop("epoch").collect()))


def test_negatives_are_never_liked_and_complete(spark, small):
    filtered = Inputs(spark, small).filtered()
    neg = sampling.sample_negatives(filtered).cache()
    liked = filtered.where(F.col("rating") >= 3.5).select("user_id", F.col("item_id").alias("neg_item"))
    assert neg.join(liked, ["user_id", "neg_item"], "left_semi").count() == 0
    n_items = filtered.select("item_id").distinct().count()
    likes_all = (filtered.where(F.col("rating") >= 3.5).groupBy("user_id")
                 .agg(F.countDistinct("item_id").alias("n")).where(F.col("n") >= n_items))
    n_pos = filtered.where(F.col("rating") >= 3.5).join(likes_all, "user_id", "left_anti").count()
    assert neg.count() == 5 * n_pos
    assert neg.join(likes_all, "user_id", "left_semi").count() == 0
    assert neg.groupBy("user_id", "pos_row", "draw").count().where("count > 1").count() == 0
    again = sampling.sample_negatives(filtered)
    assert sorted(map(tuple, neg.collect())) == sorted(map(tuple, again.collect()))


def test_draws_are_uniform_over_items_not_liked(spark):
    liked = [0, 1, 5, 6, 9]
    rows = [(1, i, 5.0 if i in liked else 2.0, (1, i)) for i in range(10)] + [(1, 5, 4.0, (2, k)) for k in range(400)]
    rows += [(2, i, 5.0, (3, i)) for i in range(9)]
    log = spark.createDataFrame(rows, "user_id long, item_id long, rating double, src_pos struct<a: long, b: long>")
    drawn = sampling.sample_negatives(log).groupBy("user_id", "neg_item").count().collect()
    counts = {(r["user_id"], r["neg_item"]): r["count"] for r in drawn}
    assert set(counts) == {(1, i) for i in range(10) if i not in liked} | {(2, 9)}
    assert counts[2, 9] == 45
    assert all(abs(counts[1, i] - 405) < 90 for i in (2, 3, 4, 7, 8))

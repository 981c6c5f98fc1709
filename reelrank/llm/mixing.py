"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words.  A document is taken as many whole times as the target
holds its whole source; the rest is a sample without replacement.  A document's probability of
inclusion is proportional to its size, at the rate that makes the expected words meet the target;
those that would reach 1 are certain.  Documents are ranked by the odds of a random number over
the odds of their inclusion, and taken in that order until the target is met, so a source's words
miss its target by half a document at most.

Random numbers are hashes of the ids, so reruns agree.  The ranking is never sorted as a
whole: a histogram of 65,536 slices finds the slice where the target is met, and only that
slice is put in order.  Null texts have size 0, add nothing to a target and come in whole copies
only; null sources form one source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.scalars import uniform
from reelrank.llm.common import join_lookup, word_count
from reelrank.session import cut_lineage

_SLICES = 65_536


def with_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int,
               preference: Column | None) -> DataFrame:
    """Add ``_source``, ``_size`` and ``_luck``, the odds of a document's random number.

    ``preference`` (positive) multiplies the odds of inclusion of single documents."""
    u = uniform(seed, F.col(id_col))
    luck = u / (F.lit(1.0) - u) / (F.lit(1.0) if preference is None else preference.cast("double"))
    return docs.withColumns({"_source": F.col(source_col), "_size": word_count(F.col(text_col)), "_luck": luck})


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_ratio: float) -> DataFrame:
    """Add ``target`` to ``(_source, source_size)``, one row per source.

    Sources in order (null last) weigh ``weights`` in turn and share ``total_share`` of all
    words; no target exceeds ``max_ratio`` times its source's size, and what is above goes to
    the others by weight.  With sources ordered by size over weight, those held at their limit
    come first, and one running sum finds where the others' common share begins."""
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*map(F.lit, map(float, weights)))
    listed = (sizes.withColumn("_n", F.row_number().over(everything.orderBy(F.col("_source").asc_nulls_last())))
              .withColumn("_weight", F.element_at(cycle, (F.pmod(F.col("_n") - 1, F.lit(len(weights))) + 1).cast("int")))
              .withColumn("_most", F.col("source_size") * F.lit(float(max_ratio))))
    by_room = everything.orderBy(F.col("_most") / F.col("_weight"), "_n")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * float(total_share) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    shared = (listed.withColumn("_share", left / F.sum("_weight").over(after))
              .withColumn("_full", F.col("_share") * F.col("_weight") >= F.col("_most"))
              .withColumn("_common", F.min(F.when(~F.col("_full"), F.struct(F.col("_most") / F.col("_weight"), "_n", "_share"))).over(everything)["_share"]))
    return shared.select("_source", "source_size", F.when(F.col("_full"), F.col("_most"))
                         .otherwise(F.col("_common") * F.col("_weight")).alias("target"))


def inclusion_rates(by_size: DataFrame, targets: DataFrame) -> DataFrame:
    """``(_source, _rate)``: a document is included with probability ``_rate`` times its size, or 1.

    With the documents above a size certain, the others share the words still missing; the
    largest size whose probability then is no more than 1 gives the rate."""
    rising = Window.partitionBy("_source").orderBy("_size")
    falling = Window.partitionBy("_source").orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, -1)
    rate = (F.col("_missing") - F.coalesce(F.sum("_words").over(falling), F.lit(0))) / F.sum(
        F.col("_words").cast("double") * F.col("_size")).over(rising)
    return (join_lookup(by_size.where("_size > 0"), targets.select("_source", "_missing"), "_source")
            .withColumn("_rate", rate).where(F.col("_rate") * F.col("_size") <= 1)
            .groupBy("_source").agg(F.max_by("_rate", "_size").alias("_rate")))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                max_ratio: float = 2.0) -> DataFrame:
    """One row per source: its size and target, the whole copies of every document, the words
    still missing and the rate of inclusion that makes up for them."""
    by_size = cut_lineage(sized.groupBy("_source", "_size").agg(F.sum("_size").alias("_words")))
    sizes = by_size.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    targets = cut_lineage(
        source_targets(sizes, weights, total_share, max_ratio)
        .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("_missing", F.col("target") - F.col("_whole") * F.col("source_size")))
    rates = inclusion_rates(by_size, targets).withColumnRenamed("_source", "_s")
    return cut_lineage(targets.join(rates, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s"))


def with_ranks(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns, ``_chance`` (the probability of inclusion), ``_odds`` (the ranking
    within a source) and ``_slice``; certain documents have slice -1, before all others."""
    chance = F.least(F.lit(1.0), F.coalesce("_rate", F.lit(0.0)) * F.col("_size"))
    odds = F.when(F.col("_chance") > 0, F.col("_luck") * (1 - F.col("_chance")) / F.col("_chance"))
    # Below half a word, taking nothing is closest to the target.
    ranked = join_lookup(sized, plan, "_source").withColumn("_chance", chance).withColumn(
        "_odds", F.when(F.col("_missing") >= 0.5, odds))
    return ranked.withColumn("_slice", F.when(F.col("_chance") >= 1, -1).otherwise(
        F.floor(F.col("_odds") / (1 + F.col("_odds")) * _SLICES)).cast("int"))


def cuts(ranked: DataFrame) -> DataFrame:
    """``(_source, _cut_slice, _cut_before)``: the slice of the ranking in which the words still
    missing are reached, and the words before it."""
    slices = cut_lineage(ranked.where("_odds is not null").groupBy("_source", "_slice").agg(
        F.sum("_size").alias("_words"), F.first("_missing").alias("_missing")))
    running = Window.partitionBy("_source").orderBy("_slice")
    return cut_lineage(slices.withColumn("_sum", F.sum("_words").over(running)).where(F.col("_sum") >= F.col("_missing"))
                       .groupBy("_source").agg(F.min(F.struct("_slice", (F.col("_sum") - F.col("_words")).alias("_before"))).alias("_cut"))
                       .select("_source", F.col("_cut._slice").alias("_cut_slice"), F.col("_cut._before").alias("_cut_before")))


def with_copies(sized: DataFrame) -> DataFrame:
    """Add the columns of plan and ranking and ``copies``, how often the mix takes each document."""
    ranked = with_ranks(sized, mixing_plan(sized))
    planned = join_lookup(ranked, cuts(ranked), "_source", "left")
    at_cut = F.col("_slice") == F.col("_cut_slice")
    order = Window.partitionBy("_source").orderBy("_odds", "_size").rowsBetween(Window.unboundedPreceding, -1)
    taken_before = F.col("_cut_before") + F.coalesce(F.sum("_size").over(order), F.lit(0))
    inside = planned.where(at_cut).withColumn("_more", taken_before + F.col("_size") / 2 <= F.col("_missing"))
    outside = planned.where(~F.coalesce(at_cut, F.lit(False))).withColumn(
        "_more", F.coalesce(F.col("_slice") < F.col("_cut_slice"), F.lit(False)))
    return outside.unionByName(inside).withColumn("copies", F.col("_whole") + F.col("_more").cast("int"))


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               seed: int = 17, preference: Column | None = None) -> DataFrame:
    """``(id, size, source_size, target, taken, copies)`` of every document."""
    sized = with_sizes(docs, id_col, text_col, source_col, seed, preference)
    return with_copies(cut_lineage(sized.select(id_col, "_source", "_size", "_luck"))).select(
        id_col, F.col("_size").alias("size"), "source_size", "target",
        (F.col("copies") * F.col("_size")).alias("taken"), "copies")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 17, preference: Column | None = None) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns as they were."""
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(id_col).alias("_id"),
                         F.col(text_col).alias("_text"), F.col(source_col).alias("_from"),
                         (F.lit(1.0) if preference is None else preference).alias("_preference"))
    sized = with_sizes(packed, "_id", "_text", "_from", seed, F.col("_preference")).select("_doc", "_source", "_size", "_luck")
    return (with_copies(sized).where("copies > 0")
            .select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).select("_doc.*"))

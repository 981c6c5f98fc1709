"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by how often each occurs.  For each of 48 samples every word
draws, from hashes of the word alone, two gamma variates and a uniform one; they give a step on
the scale of its weight and a rank, and the word of lowest rank is the sample.  Two texts agree
on a sample with a probability equal to their generalised Jaccard similarity, the sum of the
smaller word counts over the sum of the larger.

Texts without words have an empty fingerprint, like each other and unlike any other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 48
#: So many samples are drawn for a word at once; longer code the JVM leaves uncompiled.
_AT_ONCE = 16
#: Neighbouring documents in a block, most blocks, and blocks in a task.
_BLOCK_DOCS, _MAX_BLOCKS, _TASK_BLOCKS = 512, 32_768, 4


def _uniform(bits: Column, at: int) -> Column:
    """A number in (0, 1) from 16 of the bits."""
    return (F.shiftright(bits, at).bitwiseAND(F.lit(0xFFFF)) + 0.5) / 65536.0


def sample(word: Column, weight: Column, k: Column) -> Column:
    """Rank of a word in sample ``k``; the least one wins, and stands for its word and step.

    With uniform u1 to u4, the gamma variates are r = -ln(u1 u2) and c = -ln(u3 u4), and the
    offset is b = -ln(u2) / r.  The step is s = floor(ln(weight) / r + b), the rank
    c exp(-r (s + 1 - b)), which is c (u1 u2)^(s + 1) / u2; for weight 1, s = 0 and it is c u1."""
    bits = F.xxhash64(word, k)
    u1, u2 = _uniform(bits, 0), _uniform(bits, 16)
    steps = F.floor(F.log(weight / u2) / -F.log(u1 * u2)) + 1
    return -F.log(_uniform(bits, 32) * _uniform(bits, 48)) * F.when(weight == 1, u1).otherwise(F.pow(u1 * u2, steps) / u2)


def fingerprints(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys`` and ``print``, an array of 16-bit samples, for each text that has a word.
    ``keys`` must tell the rows apart; rows dealt out by some of them are not moved."""
    words = texts.select(*keys, F.explode(F.split(text_col, r"[\x20\x09-\x0D]+")).alias("_word")).where("_word <> ''")
    weighted = words.groupBy(*keys, F.xxhash64("_word").alias("_word")).agg(F.count(F.lit(1)).alias("_weight"))
    runs = weighted.withColumn("_run", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - 1), F.lit(_AT_ONCE))))
    least = runs.groupBy(*keys, "_run").agg(*(
        F.min(sample(F.col("_word"), F.col("_weight"), F.col("_run") + k)).alias(f"_{k}") for k in range(_AT_ONCE)))
    # As floats, so that the same rank reached by either formula is the same number.
    names = F.array(*(F.xxhash64(F.col(f"_{k}").cast("float")).bitwiseAND(F.lit(0xFFFF)).cast("int") for k in range(_AT_ONCE)))
    return least.groupBy(*keys).agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("_run", names.alias("names")))), lambda run: run["names"])).alias("print"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints; null stands for a text without words."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(equal / F.lit(float(SAMPLES)))


def as_text(prints: Column) -> Column:
    return F.coalesce(F.array_join(F.transform(prints, lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))), ""), F.lit(""))


def _count_up_to(bounds: list[int], value: Column) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by halving steps."""
    listed = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= value, at + step).otherwise(at))


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(_block, _row, id, text, next_text, visitor)`` in ascending id order, cyclic.

    Ids are cut into blocks of neighbours at quantiles of all ids.  The first document of each
    block also visits the block before, where it is only somebody's next one; so every text
    moves once and no task sees more than a block.  Null ids come before all others."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = F.coalesce("id", F.lit(-(2 ** 63)))
    ids = rows.select(order.alias("id"))
    n_blocks = min(_MAX_BLOCKS, -(-ids.count() // _BLOCK_DOCS))
    if not n_blocks:
        return rows.select(F.lit(0).alias("_block"), F.lit(0).alias("_row"), "id", "text", F.col("text").alias("next_text"), F.lit(False).alias("visitor"))
    cuts = ids.agg(F.percentile_approx("id", [k / n_blocks for k in range(n_blocks)], 4 * n_blocks + 100)).first()[0]
    # The least id of each block there is: at most one number per block.
    bounds = sorted(r[0] for r in ids.groupBy(_count_up_to(sorted({*cuts}), F.col("id"))).agg(F.min("id").alias("m")).select("m").collect())
    # Never null, so that a join adds no filter below the shuffle and both its readers share it.
    placed = rows.withColumn("_at", F.coalesce(_count_up_to(bounds, order) - 1, F.lit(0)))
    first = order == F.get(F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>"), F.col("_at"))
    before = F.struct(F.coalesce(F.pmod(F.col("_at") - 1, F.lit(len(bounds))), F.lit(0)).alias("_block"), F.lit(True).alias("visitor"))
    own = F.struct(F.col("_at").alias("_block"), F.lit(False).alias("visitor"))
    dealt = placed.select("id", "text", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))).alias("_to")).select("id", "text", "_to.*")
    # The words of a task's documents should fit in memory, which the size of the texts does not show.
    dealt = dealt.repartition(-(-len(bounds) // _TASK_BLOCKS), "_block")
    line = Window.partitionBy("_block").orderBy("visitor", "id", "text")
    return dealt.select("_block", F.row_number().over(line).alias("_row"), "id", "text",
                        F.lead("text").over(line).alias("next_text"), "visitor")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited one, whose last half is replaced by as many first
    characters of the next document, and compare: ``(id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next)``."""
    rows = with_next(docs, id_col, text_col)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited)
    sides = rows.select("_block", "_row", F.explode(F.when(F.col("visitor"), F.array(F.struct(F.lit(0).alias("side"), "text")))
                        .otherwise(F.array(F.struct(F.lit(0).alias("side"), "text"), F.struct(F.lit(1).alias("side"), F.col("edited").alias("text"))))).alias("_s")
                        ).select("_block", "_row", "_s.*")
    prints = fingerprints(sides, ["_block", "_row", "side"], "text").groupBy("_block", "_row").agg(
        F.max(F.when(F.col("side") == 0, F.col("print"))).alias("own"), F.max(F.when(F.col("side") == 1, F.col("print"))).alias("edit"))
    about = rows.select("_block", "_row", "id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "visitor")
    line = Window.partitionBy("_block").orderBy("_row")
    return (about.join(prints, ["_block", "_row"], "left").withColumn("next", F.lead("own").over(line)).where("not visitor")
            .select(F.col("id").alias(id_col), "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("edit")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edit")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next")))

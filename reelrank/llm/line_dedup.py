"""Remove lines that repeat an earlier line, up to a few edits.

Equal lines are found by hash.  For the others, a line is split into one segment more than the
edits allowed, so two close lines share a whole segment: segments are looked up under their
line's length and their number, with only those substrings of a line that an alignment within
the limit can reach.  What meets under a segment is verified by banded edit distance on the
texts themselves.

The first occurrence in order of id and line stays; a line with an earlier close line goes,
with all its copies.  Lines shorter than ``min_chars`` go only if they equal an earlier one, as a
few edits make another line of them; blank lines, which part paragraphs, always stay.  Null texts
have no lines and stay null; rows that repeat an id and text are treated alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import join_lookup, written
from reelrank.session import cut_lineage


def _alignments(max_edits: int, less: int) -> list[tuple[int, int]]:
    """``(segment, shift)`` under which a line can find one that is ``less`` characters shorter.

    With all edits before segment ``i`` and after it within the limit together, the segment is
    at most ``i`` places off from the front and ``max_edits - i`` from the end."""
    return [(i, shift) for i in range(max_edits + 1)
            for shift in range(max(-i, less - (max_edits - i)), min(i, less + max_edits - i) + 1)]


def _segment(length: Column, i: int, max_edits: int) -> tuple[Column, Column]:
    """Where segment ``i`` of a line of ``length`` starts, and its length."""
    start = F.floor(length * i / (max_edits + 1)).cast("int")
    return start, F.floor(length * (i + 1) / (max_edits + 1)).cast("int") - start


def _keys(line: Column, length: Column, max_edits: int, less: int, stored: bool) -> list[Column]:
    """Structs ``(key, rest)``: the hash of a segment, and hashes of segments of what is left of
    the line without it.  That too is within the limit, so close lines agree on one of them;
    lines that share a common phrase and nothing else do not."""
    shorter = length - less
    align = [(i, 0) for i in range(max_edits + 1)] if stored else _alignments(max_edits, less)
    keys = []
    for i, shift in align:
        start, size = _segment(shorter, i, max_edits)
        rest = F.concat(F.substring(line, F.lit(1), start + shift), F.substring(line, start + shift + size + 1, length))
        within = [(j, more, *_segment(shorter - size, j, max_edits)) for j, more in align]
        keys.append(F.struct(
            F.xxhash64(shorter, F.lit(i), F.substring(line, start + shift + 1, size)).alias("key"),
            F.array(*(F.hash(F.lit(j), F.substring(rest, at + more + 1, n)) for j, more, at, n in within)).alias("rest")))
    return keys


def segment_keys(line: Column, max_edits: int) -> tuple[Column, Column]:
    """The keys a line is stored under, and those it looks for among lines no longer than it."""
    length = F.length(line)
    sought = [key for less in range(max_edits + 1) for key in _keys(line, length, max_edits, less, False)]
    return F.array(*_keys(line, length, max_edits, 0, True)), F.array(*sought)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(_id, _text, _pos, line)``; ``_text`` is a hash that tells texts under one id apart."""
    return (docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text"),
                        F.posexplode(F.split(text_col, "\n")).alias("_pos", "line"))
            .where(F.col("line").rlike(r"\S")))


def close_lines(first: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """``(hash, earlier)`` for each pair of different lines within ``max_edits``, the later
    one first; ``first`` has one row per distinct line with its keys."""
    stored = first.select("hash", F.explode("first.stored").alias("_s")).select("hash", "_s.*")
    sought = first.select(F.col("hash").alias("other"), F.explode("first.sought").alias("_s")).select(
        "other", "_s.key", F.col("_s.rest").alias("sought"))
    met = (stored.join(sought, "key").where((F.col("hash") != F.col("other")) & F.arrays_overlap("rest", "sought"))
           .select(F.least("hash", "other").alias("hash"), F.greatest("hash", "other").alias("other")).distinct())
    place = F.struct("first._id", "first._pos", "hash")
    pairs = (met.join(first.select("hash", place.alias("a")), "hash")
             .join(first.select(F.col("hash").alias("other"), place.alias("b")), "other")
             .select(F.greatest("a", "b")["hash"].alias("hash"), F.least("a", "b")["hash"].alias("earlier")))
    pairs = cut_lineage(pairs)
    wanted = cut_lineage(pairs.select("hash").union(pairs.select("earlier")).distinct())
    texts = join_lookup(lines.select("hash", "line"), wanted, "hash", "left_semi").dropDuplicates(["hash"])
    texts = cut_lineage(texts)
    return (pairs.join(texts, "hash")
            .join(texts.select(F.col("hash").alias("earlier"), F.col("line").alias("_line")), "earlier")
            .where(F.levenshtein("line", "_line", max_edits) >= 0).select("hash", "earlier"))


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, max_edits: int, min_chars: int) -> DataFrame:
    """``(_id, _text, dropped)``: the positions of the lines to remove from each document."""
    lines = _lines(docs, id_col, text_col).withColumn("hash", F.xxhash64("line"))
    stored, sought = segment_keys(F.col("line"), max_edits)
    long = F.length("line") >= min_chars
    # Short lines get no keys in a branch of their own: behind a condition, Spark would work out what
    # the keys have in common again for each of them.
    keyed = lines.where(long).withColumns({"stored": stored, "sought": sought}).unionByName(lines.where(~long), allowMissingColumns=True)
    first = written(keyed.groupBy("hash").agg(F.min(F.struct("_id", "_pos", "_text", "stored", "sought")).alias("first")))
    close = close_lines(first, lines, max_edits).select("hash").distinct()
    fate = first.join(close.withColumn("close", F.lit(True)), "hash", "left").select(
        "hash", F.struct("first._id", "first._pos", "first._text").alias("first"), "close")
    gone = F.coalesce("close", F.lit(False)) | ~F.struct("_id", "_pos", "_text").eqNullSafe(F.col("first"))
    return (lines.select("_id", "_pos", "_text", "hash").join(fate, "hash").where(gone)
            .groupBy("_id", "_text").agg(F.collect_set("_pos").alias("dropped")))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 1,
                min_chars: int = 30) -> DataFrame:
    """The documents with repeated lines taken out of the text, and ``n_lines_dropped``."""
    dropped = repeated_lines(docs, id_col, text_col, max_edits, min_chars)
    same = docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_text"))
    lines = F.split(text_col, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return (docs.join(dropped, same, "left").withColumn(text_col, text)
            .withColumn("n_lines_dropped", F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")))
            .drop("_id", "_text", "dropped"))

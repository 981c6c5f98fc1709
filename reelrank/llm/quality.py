"""Quality rules judged by document and by host.

Each document gets a few counts.  The share of a host's documents that break a rule is
shrunk towards the rate of all hosts with a beta prior fitted to the hosts themselves, so a
host with three documents is not condemned by one of them.  The higher the shrunk rate, the
stricter the limits for the host's documents, up to the rate at which the host itself fails; a
clean document stays wherever it comes from.

Nulls count as empty text and as a host of their own; an empty table gives an empty result."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.shipping import ship_by_value
from reelrank.llm.common import as_bytes, join_lookup
from reelrank.session import cut_lineage

ship_by_value(__name__)

WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SPACES = (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")
_SYMBOLS = (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")


@dataclass(frozen=True)
class Limits:
    """Shares above which a document breaks a rule: symbols per word, repeated lines per
    line, words in repeated windows per word."""
    symbols: float
    dup_lines: float
    repeat_words: float


NORMAL = Limits(symbols=0.3, dup_lines=0.6, repeat_words=0.2)
STRICT = Limits(symbols=0.1, dup_lines=0.3, repeat_words=0.1)
#: The shrunk failure rate above which a host fails.
MAX_RATE = 0.5


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    total = end = 0
    for start, window in enumerate(windows):
        if found[window] > 1:
            total += start + size - max(start, end)
            end = start + size
    return total


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = len(text.decode("utf-8", "replace")) - sum(map(text.count, _SPACES))
    return (len(words), letters, sum(map(text.count, _SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words))


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` (longs) for each text."""
    kind = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([count_text(t) for t in texts], columns=list(COUNTS), dtype="int64")

    return F.pandas_udf(counts, kind, F.PandasUDFType.SCALAR_ITER)(as_bytes(text))


def base_failed() -> Column:
    """Fewer than 20 words, or over 30% of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def breaks(strictness: Column) -> Column:
    """Whether a document breaks a rule, with limits from ``NORMAL`` (0) to ``STRICT`` (1)."""
    def limit(name: str) -> Column:
        normal, strict = getattr(NORMAL, name), getattr(STRICT, name)
        return F.lit(normal) + strictness * (strict - normal)

    return ((F.col("n_symbols") > limit("symbols") * F.col("n_words"))
            | (F.col("n_dup_lines") > limit("dup_lines") * F.col("n_lines"))
            | (F.col("n_repeat_words") > limit("repeat_words") * F.col("n_words")))


def host_verdicts(counted: DataFrame, host_col: str, max_rate: float = MAX_RATE) -> DataFrame:
    """``(host, host_rate, host_failed)``: the shrunk failure rate of each host and whether it
    is above ``max_rate``.

    The prior's strength follows from how far the hosts' rates differ beyond what chance
    gives (method of moments); hosts that all fail alike get a strong prior."""
    hosts = counted.groupBy(host_col).agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        F.sum((base_failed() | breaks(F.lit(0.0))).cast("double")).alias("_failed"))
    hosts = cut_lineage(hosts)
    n, failed, squares, pairs = hosts.agg(
        F.sum("_n"), F.sum("_failed"), F.sum(F.col("_failed") * (F.col("_failed") - 1)),
        F.sum(F.col("_n") * (F.col("_n") - 1))).first()
    mean = (failed + 0.5) / (n + 1) if n else 0.5
    # Two documents of one host both fail more often than two of any hosts by this much.
    excess = (squares / pairs - mean * mean) / (mean * (1 - mean)) if pairs else 0.0
    strength = min(1e4, max(2.0, 1 / excess - 1)) if excess > 0 else 1e4
    rate = (F.col("_failed") + mean * strength) / (F.col("_n") + strength)
    return hosts.select(host_col, rate.alias("host_rate"), (rate > max_rate).alias("host_failed"))


def judge(counted: DataFrame, hosts: DataFrame, host_col: str, max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``base_failed``, ``host_rate``, ``host_failed`` and ``kept`` to counted documents."""
    strictness = F.least(F.lit(1.0), F.col("host_rate") / max_rate)
    return (join_lookup(counted, hosts, host_col)
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~breaks(strictness)))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   host_col: str = "source") -> DataFrame:
    """Counts and verdict of every document; other columns are left out."""
    counted = cut_lineage(docs.select(F.col(id_col), F.col(host_col).alias("_host"),
                                      text_counts(F.col(text_col)).alias("_c"))
                          .select(id_col, "_host", "_c.*"))
    return judge(counted, host_verdicts(counted, "_host"), "_host").select(
        id_col, *COUNTS, "base_failed", "kept", "host_rate", "host_failed")


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass, with their columns as they were.  The counts are made twice
    rather than moving every text through a join."""
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(host_col).alias("_host"),
                         text_counts(F.col(text_col)).alias("_c"))
    counted = packed.select("_doc", "_host", "_c.*")
    hosts = host_verdicts(counted.drop("_doc"), "_host")
    return judge(counted, hosts, "_host").where("kept").select("_doc.*")

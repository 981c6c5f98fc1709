"""Periodic runs: stretches of words that repeat with a fixed period, as in looping generated text.

A *dictionary of basic factors* names every stretch of 1, 2, 4, 8, ... words, so that two stretches
have one name if and only if their words are the same.  The occurrences of a
factor in a window of twice its length form an arithmetic progression, and each of their distances
proposes a period.  Comparing names from the longest factor down then extends a proposal to both
sides as far as the period holds.

All texts of a batch share one dictionary: a word's first name includes its text, so that factors
never match across texts.  Only factors that occur again stay in the search."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value

ship_by_value(__name__)

MIN_LENGTH = 12
#: Words that are searched at a time, unless one text has more.
BATCH_WORDS = 1 << 19


def _renamed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One name for each different pair of names; -1 for pairs that occur only once or hold a -1."""
    names = np.full(len(first), -1, np.int32)
    live = np.flatnonzero((first >= 0) & (second >= 0))
    codes, found = pd.factorize(first[live].astype(np.int64) << 32 | second[live])
    again = np.bincount(codes, minlength=len(found)) > 1
    names[live[again[codes]]] = codes[again[codes]]
    return names


def basic_factors(words: np.ndarray, texts: np.ndarray) -> list[np.ndarray]:
    """Names of the factors of 1, 2, 4, ... words that begin at each word, until none occurs twice."""
    levels = [_renamed(texts, words)]
    while (levels[-1] >= 0).any():
        width, names = 1 << (len(levels) - 1), levels[-1]
        after = np.full(len(names), -1, np.int32)
        after[:max(len(names) - width, 0)] = names[width:]
        levels.append(_renamed(names, after))
    return levels[:-1]


def _proposals(names: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods: occurrences ``2 * width`` to ``4 * width`` words after a factor of
    ``width`` words that begins at a multiple of its length (nearer ones too for single words).

    The first period of a run whose period lies in that range holds such a factor, and half of it
    is twice the factor's length: no run is missed, and a window has few occurrences for each."""
    live = np.flatnonzero(names >= 0)
    keys = names[live].astype(np.int64) * (len(names) + 4 * width) + live
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], live[order]
    anchors = np.flatnonzero(places % width == 0)
    low = np.searchsorted(keys, keys[anchors] + (2 * width if width > 1 else 1))
    n = np.searchsorted(keys, keys[anchors] + 4 * width) - low
    later = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    starts = np.repeat(places[anchors], n)
    return starts, places[later] - starts


def _extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``at`` on, or before it, equal those a period later."""
    done = np.zeros(len(at), np.int64)
    size = len(levels[0])
    # The longest factor may fit many times; each shorter one then fits once at most.
    for level in reversed(range(len(levels))):
        names, open_ = levels[level], np.arange(len(at))
        while len(open_):
            here = at[open_] - done[open_] - (1 << level) if back else at[open_] + done[open_]
            there = here + period[open_]
            inside = (here >= 0) & (there < size)
            x, y = names[np.where(inside, here, 0)], names[np.where(inside, there, 0)]
            open_ = open_[inside & (x == y) & (x >= 0)]
            done[open_] += 1 << level
            if level < len(levels) - 1:
                break
    return done


def periodic_runs(words: np.ndarray, texts: np.ndarray, min_length: int = MIN_LENGTH) -> pd.DataFrame:
    """``(start, length, period)`` of every maximal stretch of at least ``min_length`` words and two
    periods in which words a period apart are the same; by start, then period, the smallest one of
    each stretch.  ``words`` and ``texts`` number each word and the text it is in."""
    levels, found = basic_factors(words, texts), []
    for level, names in enumerate(levels):
        at, period = _proposals(names, 1 << level)
        after = _extended(levels, at, period, back=False)
        before = _extended(levels, at, period, back=True)
        length = before + after + period
        kept = length >= np.maximum(min_length, 2 * period)
        found.append(np.stack([at - before, length, period], 1)[kept])
    rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = pd.DataFrame(rows, columns=["start", "length", "period"]).sort_values(["start", "length", "period"])
    return runs.drop_duplicates(["start", "length"]).sort_values(["start", "period"], ignore_index=True)


def kept_words(n_words: int, runs: pd.DataFrame) -> np.ndarray:
    """Whether each word lies outside all runs or in the first period of each one that holds it."""
    change = np.bincount(runs["start"] + runs["period"], minlength=n_words + 1) - np.bincount(runs["start"] + runs["length"], minlength=n_words + 1)
    return np.cumsum(change)[:n_words] == 0


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in a row, cut at ASCII white space, and how many each text has."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, text_of = pc.list_flatten(parts), pc.list_parent_indices(parts)
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), np.bincount(text_of.filter(full).to_numpy(zero_copy_only=False), minlength=len(texts))


def looped_words(ids: list[int | None], sizes: np.ndarray) -> np.ndarray:
    """Number of the word that stands at each place once every tenth text is made to repeat itself.

    With ``h`` the CRC-32 of a text's id in decimals, texts with ``h % 10 == 0`` loop from word
    ``h // 10 % n`` on, with a period that fits three to ten times into the rest."""
    places, start = np.arange(sizes.sum()), 0
    for id_, n in zip(ids, sizes.tolist()):
        part, h = places[start:start + n], zlib.crc32(str(id_).encode()) if id_ is not None else 1
        if n and h % 10 == 0:
            first = h // 10 % n
            part[first:] = start + first + np.arange(n - first) % (1 + (n - first) // (3 + h // 10 % 8))
        start += n
    return places


def _report(ids: list[int | None], texts: pa.Array, loop: bool) -> dict[str, list]:
    """Result columns of some texts that are searched together."""
    words, sizes = split_words(texts)
    if loop:
        words = words.take(pa.array(looped_words(ids, sizes)))
    text_of, starts = np.repeat(np.arange(len(ids), dtype=np.int32), sizes), np.append(0, np.cumsum(sizes))
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int32)
    runs = periodic_runs(codes, text_of)
    kept = np.flatnonzero(kept_words(len(codes), runs))
    ends = np.searchsorted(kept, starts)
    joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), words.take(pa.array(kept))), pa.scalar(" ", pa.large_string()))
    runs["text"] = text_of[runs["start"]] if len(runs) else np.zeros(0, np.int32)
    runs["start"] -= starts[runs["text"]]
    cuts = np.searchsorted(runs["text"], np.arange(len(ids) + 1)).tolist()
    listed = runs[["start", "length", "period"]].to_numpy().tolist()
    rows = []
    for text, first, last in zip(joined, cuts, cuts[1:]):
        own = listed[first:last]
        top = min(own, key=lambda run: (-run[1], run[0], run[2])) if own else [None] * 3
        rows.append((len(own), *top, top[1] and 1000 * top[1] // top[2],
                     hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in own).encode()).hexdigest(),
                     hashlib.sha256(text.as_buffer() or b"").hexdigest()))
    return dict(zip(("n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"), zip(*rows)))


def find_repeats(docs: DataFrame, loop: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text: how many, the longest one (ties: the first, then the
    smallest period; null without runs), 1000 times its length over its period, and the SHA-256 of
    all runs and of the text without the repeats.

    Words are cut at ASCII white space; null and empty texts have none.  ``loop`` first makes every
    tenth text repeat itself (:func:`looped_words`), to measure what is found.  Repeated rows are
    reported each, further columns ignored.  A text of any length is searched as a whole, in about
    sixty bytes a word."""
    columns = ["n_runs long", "start long", "length long", "period long", "exponent_milli long", "runs_sha256 string", "collapsed_sha256 string"]
    types = {"long": pa.int64(), "string": pa.string()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A word and the space after it take about six bytes.
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).cumsum() // (6 * BATCH_WORDS)
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(size)]
            for first, last in zip(cuts, cuts[1:]):
                part = batch.slice(first, last - first)
                if len(part):
                    found = _report(part["id"].to_pylist(), part["text"], loop)
                    yield pa.record_batch([part["id"], *(pa.array(found[name], types[kind]) for name, kind in map(str.split, columns))],
                                          [id_col, *(c.split()[0] for c in columns)])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(search, ", ".join([f"`{id_col}` long", *columns]))

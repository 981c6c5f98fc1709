"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers cut a text's bytes; laid side by side, the ends of their tokens are two sorted
lists, and merging them gives every pair of tokens that overlap and every byte where both have an
end.  The merge is cut as a *merge path*: a binary search along evenly spaced diagonals finds how
many ends of either list come first, so all pieces hold the same number of ends, need nothing
from each other and advance together, one end a step.  A group of tokens between two common ends
may span pieces; numbering the common ends over all pieces puts it together again.

Texts that are null or empty, or that a tokenizer doesn't give back byte for byte, have no
tokens.  Repeated rows are counted each; further columns are ignored.  A text of any length is
aligned in blocks; its own tokens take about ten times its size in memory."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value
from reelrank.llm.common import byte_characters, written
from reelrank.llm.token_files import has_single_spaces

ship_by_value(__name__)

#: Ends in a piece, and in a block of pieces that is merged at a time.
PIECE, BLOCK = 64, 1 << 20
#: Words remembered with their ids in a worker, before the less frequent half goes.
_REMEMBERED_WORDS = 600_000
#: What byte-level tokenizers merge within: contractions, letters, digits, marks, white space.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs that every task gets; rarer ones are joined.
FREQUENT_PAIRS = 1 << 20


class Ragged:
    """Lists of numbers of different lengths in a row."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, at: np.ndarray) -> Ragged:
        sizes = self.sizes[at]
        shifts = self.starts[at] - (np.cumsum(sizes) - sizes)
        return Ragged(self.values[np.repeat(shifts, sizes) + np.arange(sizes.sum())], sizes)

    def packed(self, kind: str) -> list[bytes]:
        """Each list as the bytes of an array."""
        stream, width = self.values.astype(kind).tobytes(), np.dtype(kind).itemsize
        return [stream[at * width:(at + n) * width] for at, n in zip(self.starts.tolist(), self.sizes.tolist())]

    def __add__(self, other: Ragged) -> Ragged:
        return Ragged(np.concatenate([self.values, other.values]), np.concatenate([self.sizes, other.sizes]))


def _words(ids: np.ndarray, starts_word: np.ndarray, drop_first: np.ndarray) -> Ragged:
    """Cut the ids of words in a row before each space; ``drop_first`` leaves out a word's space."""
    at = np.flatnonzero(starts_word[ids])
    sizes = np.diff(np.append(at, len(ids)))
    keep = np.ones(len(ids), bool)
    keep[at[drop_first]] = False
    return Ragged(ids[keep], sizes - drop_first)


class PairEncoder:
    """Ids of texts by a byte-level ``tokenizers`` file (which gets a space before the text) and by
    a ``sentencepiece`` model (which adds it itself), each different word encoded once.

    Neither joins characters over a single space or line end, so a text's ids are those of its
    words in a row; a text with other white space is encoded as a whole.  The byte-level file must
    number its merges in order: ``tiktoken`` then gives the same ids in a fifth of the time."""

    def __init__(self, byte_json: str, piece_model: bytes, remembered: int = _REMEMBERED_WORDS):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        file, self.pieces = Tokenizer.from_str(byte_json), SentencePieceProcessor(model_proto=piece_model)
        self.spellings = byte_spellings(file), piece_spellings(self.pieces)
        special = file.get_added_tokens_decoder()
        self.bytes = Encoding("bytes", pat_str=BYTE_LEVEL_WORDS, special_tokens={},
                              mergeable_ranks={s: i for i, s in enumerate(self.spellings[0]) if i not in special})
        self.starts_word = [np.array([s[:1] == b" " for s in side]) for side in self.spellings]
        self.remembered, self.ids, self.uses = remembered, self._encode_each(["", "\n"]), np.zeros(2, np.int64)
        self.index = defaultdict(count(2).__next__, {"": 0, "\n": 1})

    def _spell(self, ids: tuple[list[int], list[int]], text: str) -> bool:
        """Whether both id lists spell the text."""
        return all(b"".join(map(s.__getitem__, side)) == text.encode() for s, side in zip(self.spellings, ids))

    def _encode_each(self, texts: list[str], words: bool = True) -> list[Ragged]:
        """Ids of single words (a line end before one stands for its space) or whole texts; -1 for
        those that don't come back as they were."""
        found = []
        for text in texts:
            line = words and text[:1] == "\n"
            ids = (self.bytes.encode_ordinary(text if line else f" {text}"),
                   self.pieces.encode(text)[line:] or [self.pieces.piece_to_id("▁")])
            found.append(ids if self._spell(ids, text if line else f" {text}") else ([-1], [-1]))
        return [Ragged(np.array([i for ids in side for i in ids], np.int32), np.array(list(map(len, side)), np.int64))
                for side in (zip(*found) if found else ([], []))]

    def _encode_words(self, units: list[str]) -> list[Ragged]:
        """Ids of different words, encoded as one text."""
        text = " ".join(units)
        ids = self.bytes.encode_ordinary(f" {text}"), self.pieces.encode(text)
        if not units or not self._spell(ids, f" {text}"):
            return self._encode_each(units)
        lines = np.array([u[0] == "\n" for u in units])
        return [_words(np.array(side, np.int32), starts, lines) for side, starts in zip(ids, self.starts_word)]

    def _forget(self) -> None:
        """Keep the words used most often, at most half as many as may be remembered."""
        rank = np.argsort(np.argsort(-self.uses, kind="stable"))
        rank[:2] = 0
        keep = rank < self.remembered // 2
        self.ids = [side.take(np.flatnonzero(keep)) for side in self.ids]
        words = list(compress(self.index, keep.tolist()))
        self.index = defaultdict(count(len(words)).__next__, zip(words, range(len(words))))
        self.uses = self.uses[keep]

    def encode(self, texts: list[str | None]) -> list[Ragged]:
        """The ids of each text by either tokenizer; none if it can't be aligned."""
        if len(self.index) > self.remembered:
            self._forget()
        plain = [not t or (has_single_spaces(f" {t}") and "▁" not in t) for t in texts]
        before = len(self.index)
        found = [list(map(self.index.__getitem__, t.replace("\n", " \n").split(" "))) if t and p else [] for t, p in zip(texts, plain)]
        new = list(islice(reversed(self.index), len(self.index) - before))[::-1]
        self.ids = [old + side for old, side in zip(self.ids, self._encode_words(new))]
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        # Whole texts are numbered behind the words and not remembered.
        whole = [t for t, p in zip(texts, plain) if not p]
        at = count(len(self.index))
        found = [ids if p else [next(at)] for ids, p in zip(found, plain)]
        units, sizes = np.fromiter(chain.from_iterable(found), np.int64), np.array(list(map(len, found)), np.int64)
        self.uses += np.bincount(units, minlength=len(self.uses))[:len(self.uses)]
        text_of = np.repeat(np.arange(len(texts)), sizes)
        sides = [(side + more if whole else side).take(units) for side, more in zip(self.ids, self._encode_each(whole, words=False))]
        wrong = np.bincount(np.repeat(text_of, sides[0].sizes)[sides[0].values < 0], minlength=len(texts)) > 0
        out = []
        for side in sides:
            of = np.repeat(text_of, side.sizes)
            out.append(Ragged(side.values[~wrong[of]], np.where(wrong, 0, np.bincount(of, minlength=len(texts)))))
        return out


def byte_spellings(tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level ``tokenizers`` tokenizer."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(byte_of[c] for c in name) if set(name) <= byte_of.keys() else name.encode() for name in names]


def piece_spellings(processor) -> list[bytes]:
    """The bytes of every id of a ``sentencepiece`` model."""
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return [bytes([int(n[1:-1], 16)]) if processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


def id_kind(n_ids: int) -> str:
    """Array type that holds ids below ``n_ids``."""
    return "H" if n_ids <= 1 << 16 else "I"


def _splits(a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """For each diagonal ``d``, how many of the first ``d`` merged ends are from ``a``, which goes
    first where both have the same end."""
    low, high = np.maximum(0, diagonals - len(b_ends)), np.minimum(diagonals, len(a_ends))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        i, j = np.minimum(middle, len(a_ends) - 1), np.clip(diagonals - middle - 1, 0, len(b_ends) - 1)
        more = open_ & (a_ends[i] <= b_ends[j])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low


def merge_path(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE, block: int = BLOCK) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge two strictly rising lists of token ends that have the same last end.

    Yields by block ``(a, b, common)`` for every pair of overlapping tokens in text order: the
    numbers of both tokens, and whether both end where their overlap ends."""
    total = len(a_ends) + len(b_ends)
    # An end beyond all others lets every piece read on past the end of a list.
    last = np.iinfo(a_ends.dtype).max
    a_next, b_next = np.append(a_ends, last), np.append(b_ends, last)
    for start in range(0, total, block):
        diagonals = np.arange(start, min(start + block, total), piece)
        i = _splits(a_ends, b_ends, diagonals)
        j = diagonals - i
        shape = piece, len(diagonals)
        a, b, kept, common = np.empty(shape, np.int32), np.empty(shape, np.int32), np.empty(shape, bool), np.empty(shape, bool)
        for step in range(piece):
            a_end, b_end = a_next[i], b_next[j]
            from_a = a_end <= b_end
            a[step], b[step] = i, j
            common[step] = a_end == b_end
            # The end of b that comes after an equal one of a closes nothing new.
            kept[step] = from_a | (a_next[i - 1] != b_end) | (i == 0)
            i, j = np.minimum(i + from_a, len(a_ends)), np.minimum(j + ~from_a, len(b_ends))
        # Steps of a last piece that is not full lie beyond both lists.
        kept &= (a < len(a_ends)) & (b < len(b_ends))
        kept[:, -1] &= np.arange(piece) < total - diagonals[-1]
        kept = kept.T.ravel()
        yield tuple(x.T.ravel()[kept] for x in (a, b, common))


class Aligner:
    """Aligns the ids of many texts at once."""

    def __init__(self, spellings: tuple[list[bytes], list[bytes]]):
        self.sizes = [np.array([len(s) for s in side], np.int64) for side in spellings]
        self.kinds = [id_kind(len(s)) for s in spellings]

    def tokens(self, a: list[bytes], b: list[bytes]) -> tuple[np.ndarray, ...]:
        """Ids and ends of all texts in a row, by either tokenizer."""
        ids = [np.frombuffer(b"".join(side), kind) for side, kind in zip((a, b), self.kinds)]
        return *ids, *(np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids))

    def pairs(self, a: list[bytes], b: list[bytes]) -> Iterator[np.ndarray]:
        """By block, the ids of all overlapping tokens as ``a << 32 | b``."""
        a_ids, b_ids, a_ends, b_ends = self.tokens(a, b)
        for i, j, _ in merge_path(a_ends, b_ends):
            yield a_ids[i].astype(np.int64) << 32 | b_ids[j]


def marked_ids(n_a: int, n_b: int) -> pa.Array:
    """Every id of a, then of b, in decimals with the mark after it: within its group, and at its end."""
    return pa.array([f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for i in range(n) for mark in marks], pa.large_string())


def _group_digests(a_ids: np.ndarray, b_ids: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, sizes: np.ndarray, marked: pa.Array,
                   b_first: int) -> list[str]:
    """SHA-256 of ``a1,a2|b1;a3|b2,b3`` for texts of ``sizes`` tokens; ``a_last`` and ``b_last`` mark
    the last token of a group, and ids of b begin at ``b_first`` in ``marked``."""
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    # A group's b tokens follow all its a tokens, which follow the b tokens of the groups before.
    b_before, a_through = np.append(0, np.flatnonzero(b_last) + 1), np.flatnonzero(a_last) + 1
    codes[np.arange(len(a_ids)) + b_before[a_group]] = a_ids * np.int64(2) + a_last
    codes[np.arange(len(b_ids)) + a_through[b_group]] = (b_ids + np.int64(b_first)) * 2 + b_last
    text = marked.take(pa.array(codes))
    ends, stream = np.frombuffer(text.buffers()[1], np.int64), memoryview(text.buffers()[2] or b"")
    stops = ends[np.append(0, np.cumsum(sizes))].tolist()
    return [hashlib.sha256(stream[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(stops, stops[1:])]


def _counts(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys and how often each occurs, or the sum of ``n`` over it."""
    at, found = pd.factorize(keys)
    return found, np.bincount(at, n, len(found)).astype(np.int64)


def encode_both(docs: DataFrame, byte_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, id, a, b)``: a number for every row, its id, and its ids by either tokenizer as bytes."""
    shared = docs.sparkSession.sparkContext.broadcast({"files": (byte_json, piece_model)})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if "encoder" not in shared.value:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            shared.value["encoder"] = PairEncoder(*shared.value["files"])
        kinds = [id_kind(len(side)) for side in shared.value["encoder"].spellings]
        for frame in batches:
            for at in range(0, len(frame), 512):
                part = frame.iloc[at:at + 512]
                a, b = shared.value["encoder"].encode(part["text"].tolist())
                yield pd.DataFrame({"row": part["row"], "id": part["id"], "a": a.packed(kinds[0]), "b": b.packed(kinds[1])})

    # Ids travel as text: pandas would turn those of a batch with a null into floating point.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").cast("string").alias("id"),
                           F.col(text_col).alias("text"))
    return numbered.mapInPandas(encode, "row long, id string, a binary, b binary")


def count_pairs(encoded: DataFrame, spellings: tuple[list[bytes], list[bytes]]) -> DataFrame:
    """``(pair, n, best)``: how often the tokens of two ids overlap, and whether no other pair
    with the same id of the second tokenizer does so more often."""
    shared = encoded.sparkSession.sparkContext.broadcast(spellings)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, keys, counts = Aligner(shared.value), [], []
        for frame in batches:
            for at in range(0, len(frame), 512):
                for pairs in aligner.pairs(frame["a"].iloc[at:at + 512], frame["b"].iloc[at:at + 512]):
                    found, n = _counts(pairs)
                    keys, counts = [*keys, found], [*counts, n]
                    if sum(map(len, keys[1:])) > max(BLOCK, len(keys[0])):
                        keys, counts = ([x] for x in _counts(np.concatenate(keys), np.concatenate(counts)))
                    if len(keys[0]) > 4 * BLOCK:
                        yield pd.DataFrame({"pair": keys.pop(0), "n": counts.pop(0)})
        if keys:
            yield pd.DataFrame(dict(zip(("pair", "n"), _counts(np.concatenate(keys), np.concatenate(counts)))))

    totals = written(encoded.select("a", "b").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    piece = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # One row for each id of the second tokenizer: never more than its vocabulary.
    most = totals.groupBy(piece.alias("_piece")).agg(F.max("n").alias("_most"))
    return totals.join(F.broadcast(most), piece == F.col("_piece")).select("pair", "n", (F.col("n") == F.col("_most")).alias("best"))


def _frequent(pairs: DataFrame, most_rows: int) -> tuple[pd.DataFrame, int]:
    """The pairs counted at least ``least`` times, for the smallest power of two that leaves no
    more than ``most_rows`` of them, and ``least``."""
    by_size = dict(pairs.groupBy(F.floor(F.log2("n")).alias("size")).count().collect())
    rows, least = 0, 1 << 62
    for size in sorted(by_size, reverse=True):
        rows += by_size[size]
        if rows > most_rows:
            break
        least = 1 << size
    return pairs.where(F.col("n") >= least).toPandas().sort_values("pair"), least


def align_tokens(docs: DataFrame, byte_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every text.

    ``byte_json`` is the content of a byte-level ``tokenizers`` file (a), ``piece_model`` that of a
    ``sentencepiece`` model (b).  Returns the id as a long, the number of tokens of either, of
    groups between common ends, of links (overlapping tokens), of links whose pair of ids is the
    most frequent in all texts for its id in b, the sum of all links' pair counts, and the SHA-256
    of the groups as ``a1,a2|b1;a3|b2,b3``.

    The pairs that overlap most often, ``frequent_pairs`` at most, go to every task; links of
    rarer pairs, which are few, are joined to their counts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    spellings = byte_spellings(Tokenizer.from_str(byte_json)), piece_spellings(SentencePieceProcessor(model_proto=piece_model))
    encoded = written(encode_both(docs, byte_json, piece_model, id_col, text_col))
    pairs = written(count_pairs(encoded, spellings))
    frequent, least = _frequent(pairs, frequent_pairs)
    shared = spark.sparkContext.broadcast((spellings, [frequent[c].to_numpy() for c in ("pair", "n", "best")]))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spellings, (known, known_n, known_best) = shared.value
        aligner = Aligner(spellings)
        marked, frequent = marked_ids(*map(len, spellings)), (pd.Index(known), np.append(known_n, 0), np.append(known_best, False))
        for frame in batches:
            for at in range(0, len(frame), 512):
                yield _aligned(frame.iloc[at:at + 512], aligner, marked, *frequent)

    aligned = written(encoded.mapInPandas(align, "row long, id string, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                                 "count_sum long, groups_sha256 string, rare array<long>"))
    rare = (aligned.select("row", F.explode("rare").alias("pair")).join(pairs.where(F.col("n") < least), "pair")
            .groupBy(F.col("row").alias("_row")).agg(F.sum("n").alias("_sum"), F.sum(F.col("best").cast("long")).alias("_best")))
    joined = aligned.join(rare, F.col("row") == F.col("_row"), "left")
    return joined.select(
        F.col("id").cast("long").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def _aligned(frame: pd.DataFrame, aligner: Aligner, marked: pa.Array, known: pd.Index, known_n: np.ndarray,
             known_best: np.ndarray) -> pd.DataFrame:
    """The result of some texts, with the links whose pairs are not in ``known`` left open."""
    a_ids, b_ids, a_ends, b_ends = aligner.tokens(frame["a"], frame["b"])
    n_a, n_b = (np.array([len(x) for x in frame[c]], np.int64) // np.dtype(k).itemsize for c, k in zip("ab", aligner.kinds))
    a_last, b_last = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
    text_of, rows = np.repeat(np.arange(len(frame)), n_a), len(frame)
    n_links, n_best, sums, rare = np.zeros(rows, np.int64), np.zeros(rows, np.int64), np.zeros(rows, np.int64), []
    for i, j, common in merge_path(a_ends, b_ends):
        a_last[i[common]] = b_last[j[common]] = True
        pairs = a_ids[i].astype(np.int64) << 32 | b_ids[j]
        # Pairs not among the known ones get -1, the place of the 0 at the end.
        at = known.get_indexer(pairs)
        # Texts lie in a row: running totals in whole numbers give exact sums.
        cuts = np.searchsorted(i, np.searchsorted(text_of, np.arange(rows + 1)))
        n_links += np.diff(cuts)
        for total, values in ((n_best, known_best), (sums, known_n)):
            total += np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[cuts])
        if (at < 0).any():
            rare.append((text_of[i[at < 0]], pairs[at < 0]))
    texts, links = (np.concatenate(x) for x in zip(*rare)) if rare else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    rare_at = np.searchsorted(texts, np.arange(rows + 1))
    return pd.DataFrame({
        "row": frame["row"].to_numpy(), "id": frame["id"].to_numpy(), "n_a": n_a, "n_b": n_b,
        "n_groups": np.diff(np.append(0, np.cumsum(a_last))[np.append(0, np.cumsum(n_a))]), "n_links": n_links, "n_best": n_best, "count_sum": sums,
        "groups_sha256": _group_digests(a_ids, b_ids, a_last, b_last, n_a + n_b, marked, len(aligner.sizes[0])),
        "rare": [links[s:e] for s, e in zip(rare_at, rare_at[1:])]})

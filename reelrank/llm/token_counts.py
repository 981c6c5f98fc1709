"""Word-piece counts of texts, without making the pieces.

A word, with a space in front, is cut greedily into the longest pieces of a vocabulary.  The
vocabulary is a trie over bytes whose nodes also say where matching goes on when no child
fits, and how many pieces are then complete; so every byte of a word is read once.  A byte
that is no piece by itself counts as one.

Null and empty texts have no pieces; words have no length limit."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.shipping import ship_by_value
from reelrank.llm.common import as_bytes, byte_characters

ship_by_value(__name__)

#: Counts of words up to this many bytes are remembered, this many at a time in a worker.
_REMEMBERED_BYTES, _REMEMBERED_WORDS = 40, 400_000


def byte_vocabulary(tokenizer_json: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file."""
    byte_of = {character: byte for byte, character in enumerate(byte_characters())}
    with open(tokenizer_json, encoding="utf-8") as file:
        return [bytes(map(byte_of.__getitem__, piece)) for piece in json.load(file)["model"]["vocab"]]


class PieceCounter(dict):
    """Maps a word to its number of pieces; remembers short words."""

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.child: dict[int, int] = {}
        whole = [True]
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(whole)
                    whole.append(False)
                node = self.child[key]
            whole[node] = True
        self._link(whole)

    def _link(self, whole: list[bool]) -> None:
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.child.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        self.fail, self.done, self.at_end = [0] * len(whole), [0] * len(whole), [0] * len(whole)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children.get(parent, ()):
                if whole[node]:
                    self.done[node] = 1
                else:
                    back, done = self.fail[parent], self.done[parent]
                    while back << 8 | byte not in self.child:
                        done, back = done + self.done[back], self.fail[back]
                    self.fail[node], self.done[node] = self.child[back << 8 | byte], done
                self.at_end[node] = self.done[node] + self.at_end[self.fail[node]]
                queue.append(node)

    def count(self, word: bytes) -> int:
        child, node, total = self.child, 0, 0
        for byte in b" " + word:
            while (after := child.get(node << 8 | byte)) is None:
                total, node = total + self.done[node], self.fail[node]
            node = after
        return total + self.at_end[node]

    def __missing__(self, word: bytes) -> int:
        n = self.count(word)
        if len(word) <= _REMEMBERED_BYTES:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n


def piece_counts(spark: SparkSession, text: Column, pieces: list[bytes]) -> Column:
    """A struct ``(n_words, n_pieces)`` for each text.  The vocabulary is broadcast; a worker
    builds the automaton once and keeps it with the broadcast value."""
    shared = spark.sparkContext.broadcast({"pieces": pieces})
    kind = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_pieces", T.LongType())])

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if "counter" not in shared.value:
            shared.value["counter"] = PieceCounter(shared.value["pieces"])
        count = shared.value["counter"].__getitem__
        for texts in batches:
            words = [t.split() for t in texts]
            yield pd.DataFrame({"n_words": list(map(len, words)), "n_pieces": [sum(map(count, w)) for w in words]}, dtype="int64")

    return F.pandas_udf(counts, kind, F.PandasUDFType.SCALAR_ITER)(as_bytes(text))


def count_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_pieces)`` of every document."""
    column = piece_counts(docs.sparkSession, F.col(text_col), byte_vocabulary(tokenizer_json))
    return docs.select(F.col(id_col), column.alias("_c")).select(id_col, "_c.*")

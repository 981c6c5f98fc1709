"""Token ids in Arrow files of equal-length sequences.

A file is an Arrow IPC file with two fixed-size-list columns: ``ids`` and ``mask`` (false for
the padding at a file's end).  All batches but the last hold the same number of sequences, so
the place of any id follows from its number, and a reader maps the file and copies nothing.
Beside it lies a small Arrow file that lists the documents in it and where each begins.

Documents are dealt to files by ranges of their ids.  Files are written under names that no
other attempt uses, and only those that a finished task reported are read, so a lost executor
leaves no trace in the result."""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value
from reelrank.llm.common import byte_characters

ship_by_value(__name__)

SEQUENCE, BATCH_SEQUENCES = 2048, 128
#: Words up to this length are remembered with their ids: those met since this many were new, and
#: as many from before.
_REMEMBERED_CHARS, _REMEMBERED_WORDS = 32, 400_000


def has_single_spaces(text: str) -> bool:
    """Whether all white space is single spaces and line ends; false too if the text has
    characters that do not print."""
    flat = text.replace("\n", " ")
    return flat.isprintable() and "  " not in flat


class Encoder:
    """Encodes texts with a byte-level ``tokenizers`` tokenizer, each different word once.

    Such a tokenizer never joins characters across a single space or line end, nor a letter
    with the stop or comma after it, so a text's ids are those of its words in a row.  A text
    with any other white space is encoded as a whole."""

    def __init__(self, tokenizer_json: str, dtype: type):
        from tokenizers import Tokenizer

        self.tokenizer, self.kind, self.known, self.before = Tokenizer.from_str(tokenizer_json), np.dtype(dtype).char, {}, {}
        self.model, self.characters = self.tokenizer.model, dict(enumerate(byte_characters()))
        self.marks = dict(zip(".,", self._run([".", ","])))
        self.line_end = len(self._run(["\n"])[0])

    def _run(self, texts: list[str]) -> list[bytes]:
        return [array(self.kind, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words; one at the start of a line begins with the line end, the others
        follow a space."""
        # Frequent words come back from the older half and stay.
        ids = {w: self.before[w] for w in words if w in self.before}
        words = words - ids.keys()
        # Letters after a space are one unit to the tokenizer: its model can take them directly.
        stems = {w: w[:-1] for w in words if w[-1:] in self.marks and w[-2:-1].isalpha()}
        new = [w for w in {stems.get(w, w) for w in words} if w not in self.known and w not in ids]
        others = [w for w in new if not w.isalpha()]
        ids |= zip(others, self._run([w if w[:1] == "\n" else " " + w for w in others]))
        for word in new:
            if word.isalpha():
                spelled = f" {word}".encode().decode("latin-1").translate(self.characters)
                ids[word] = array(self.kind, [piece.id for piece in self.model.tokenize(spelled)]).tobytes()
        for word, stem in stems.items():
            ids[word] = (self.known.get(stem) or ids[stem]) + self.marks[word[-1]]
        if len(self.known) > _REMEMBERED_WORDS:
            self.before, self.known = self.known, {}
        self.known.update((w, i) for w, i in ids.items() if len(w) <= _REMEMBERED_CHARS)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of an array."""
        plain = list(map(has_single_spaces, texts))
        words = [f"\n{t}".replace("\n", " \n")[1:].split(" ") if p else [] for t, p in zip(texts, plain)]
        found = [list(map(self.known.get, row)) for row in words]
        new = self._learn({w for row, ids in zip(words, found) if None in ids for w, i in zip(row, ids) if i is None})
        whole = iter(self._run([t for t, p in zip(texts, plain) if not p]))
        return [b"".join([new[w] if i is None else i for w, i in zip(row, ids)] if None in ids else ids)[self.line_end:] if p
                else next(whole) for row, ids, p in zip(words, found, plain)]


class SequenceWriter:
    """Writes a stream of ids as batches of equal-length sequences; the last is padded."""

    def __init__(self, sink, dtype: np.dtype, length: int = SEQUENCE, batch: int = BATCH_SEQUENCES):
        self.length, self.step, self.dtype, self.held, self.n_held = length, length * batch, dtype, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)

    def write(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= self.step:
            stream = np.concatenate(self.held)
            whole = len(stream) // self.step * self.step
            for at in range(0, whole, self.step):
                self._batch(stream[at:at + self.step], self.step)
            self.held, self.n_held = [stream[whole:]], len(stream) - whole

    def _batch(self, ids: np.ndarray, size: int) -> None:
        padded = np.zeros(size, self.dtype)
        padded[:len(ids)] = ids
        columns = pa.array(padded), pa.array(np.arange(size) < len(ids))
        self.writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], self.schema))

    def close(self) -> None:
        if self.n_held:
            self._batch(np.concatenate(self.held), -(-self.n_held // self.length) * self.length)
        self.writer.close()


class SequenceFile:
    """Random access to a token file; a local one is mapped, not read."""

    def __init__(self, uri: str):
        fs, path = pafs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self._batches: dict[int, pa.RecordBatch] = {}
        self.length = self.file.schema.field("ids").type.list_size
        self.step = self.batch(0).num_rows * self.length if self.file.num_record_batches else 1

    def batch(self, k: int) -> pa.RecordBatch:
        if k not in self._batches:
            self._batches = {k: self.file.get_batch(k)}
        return self._batches[k]

    def ids(self, start: int, n: int) -> np.ndarray:
        """Ids ``start`` to ``start + n``: a view if they lie in one batch."""
        parts = []
        while n > 0:
            k, at = divmod(start, self.step)
            values = self.batch(k).column("ids").flatten().to_numpy()[at:at + n]
            parts.append(values)
            start, n = start + len(values), n - len(values)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of sequence ``k``."""
        b, row = divmod(k, self.step // self.length)
        return tuple(self.batch(b).column(c)[row].values.to_numpy(zero_copy_only=c == "ids") for c in ("ids", "mask"))


def write_token_files(docs: DataFrame, out_uri: str, tokenizer_json: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2) -> list[tuple[str, int]]:
    """Write every document's ids and ``end_id``, in ascending id order; null texts are empty.

    Returns the files in order, each with the number of ids before it.  Null ids come first;
    rows with the same id are ordered by text."""
    from tokenizers import Tokenizer

    with open(tokenizer_json, encoding="utf-8") as file:
        source = file.read()
    dtype = np.uint16 if max(Tokenizer.from_str(source).get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
    shared = docs.sparkSession.sparkContext.broadcast({"json": source})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if "encoder" not in shared.value:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            shared.value["encoder"] = Encoder(shared.value["json"], dtype)
        encoder, writer, index, total = shared.value["encoder"], None, [], 0
        end, size = np.array([end_id], dtype).tobytes(), np.dtype(dtype).itemsize
        fs, folder = pafs.FileSystem.from_uri(out_uri)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        for frame in batches:
            for at in range(0, len(frame), 256):
                rows = frame.iloc[at:at + 256]
                ids = [i + end for i in encoder.encode(rows["text"].tolist())]
                if writer is None:
                    sink = fs.open_output_stream(f"{folder}/{name}.ids.arrow")
                    writer = SequenceWriter(sink, np.dtype(dtype))
                writer.write(np.frombuffer(b"".join(ids), dtype))
                n = np.array([len(i) // size for i in ids], np.int64)
                index.append(pa.record_batch({"id": pa.array(rows["id"], pa.int64(), from_pandas=True), "start": total + np.cumsum(n) - n, "n": n}))
                total += int(n.sum())
        if writer is not None:
            writer.close()
            sink.close()
            with fs.open_output_stream(f"{folder}/{name}.docs.arrow") as sink, pa.ipc.new_file(sink, index[0].schema) as listed:
                for batch in index:
                    listed.write_batch(batch)
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "name": [name], "n_ids": [total]})

    hadoop = docs.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(out_uri)
    hadoop.getFileSystem(docs.sparkSession.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop)
    written = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text")
               .mapInPandas(write, "part int, name string, n_ids long").collect())
    files, before = [], 0
    for row in sorted(written, key=lambda r: r["part"]):
        files.append((f"{out_uri}/{row['name']}", before))
        before += row["n_ids"]
    return files


def read_token_files(spark: SparkSession, files: list[tuple[str, int]], id_col: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document in the files, from the ids as they
    are stored."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for uri, before in zip(frame["uri"], frame["before"]):
                tokens = SequenceFile(f"{uri}.ids.arrow")
                fs, path = pafs.FileSystem.from_uri(f"{uri}.docs.arrow")
                with fs.open_input_file(path) as source:
                    listed = pa.ipc.open_file(source)
                    for k in range(listed.num_record_batches):
                        docs = listed.get_batch(k)
                        start, n = docs["start"].to_numpy(), docs["n"].to_numpy()
                        yield pd.DataFrame({
                            id_col: docs["id"].to_pandas(integer_object_nulls=True), "start": start + before, "n_tokens": n,
                            "ids_crc32": [zlib.crc32(tokens.ids(s, m).astype("<u4")) for s, m in zip(start.tolist(), n.tolist())]})

    listed = spark.createDataFrame(files, "uri string, before long").repartition(max(1, len(files)))
    return listed.mapInPandas(read, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")

"""Allow and block rules for web addresses, looked up in sorted arrays of 64-bit digests.

A rule such as ``example.net/en/`` covers a host with all its subdomains, and the paths that begin
with its own.  The index holds, in the order of their XXH64 digests, all rules in Arrow files,
each one a range of digests that one task wrote.  Readers map the files and search the digests for
a whole batch of addresses at a time; a hit counts only if the stored rule equals the text that
was looked up, so that colliding digests do no harm.

An address is looked up under its host and each parent domain, with the start of its path at each
length that a rule's path has.  The number of lookups depends on the address and on those
lengths, not on the number of rules."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value
from reelrank.llm.common import qualified
from reelrank.session import shared_dir

ship_by_value(__name__)

#: Rules in one file of the index, about.
RULES_PER_FILE = 20_000_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty for null and for addresses without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleFile:
    """One file of the index; a local one is mapped, not read."""

    def __init__(self, uri: str):
        fs, path = pafs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(path)
        rules = pa.ipc.open_file(source).get_batch(0)
        self.digests, self.rules, self.allowed = rules["digest"].to_numpy(), rules["rule"], rules["allow"]

    def find(self, texts: list[str], digests: np.ndarray) -> np.ndarray:
        """Place of each text among the rules, -1 for those that are none."""
        at, places = np.searchsorted(self.digests, digests), np.full(len(texts), -1)
        open_ = np.arange(len(texts))
        while len(open_):
            # Rules with one digest lie side by side: go on until the text itself or another digest.
            open_ = open_[at[open_] < len(self.digests)]
            open_ = open_[self.digests[at[open_]] == digests[open_]]
            same = np.array([self.rules[k].as_py() == texts[i] for k, i in zip(at[open_].tolist(), open_.tolist())], bool)
            places[open_[same]] = at[open_[same]]
            open_ = open_[~same]
            at[open_] += 1
        return places


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text)


def write_index(rules: DataFrame, folder: str, hash_text=digest) -> tuple[list[tuple[str, int]], list[int]]:
    """Write the index of ``rules(rule, allow)``: its files, each with its first digest, and the
    different lengths of the rules' paths.

    Repeated rules count once; one that is both allowed and blocked is blocked, and null rules and
    those without a ``/`` are left out."""
    spark = rules.sparkSession
    folder = qualified(spark, folder)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)

    @F.pandas_udf("long")
    def signed_digest(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([hash_text(t) for t in texts], np.uint64).view(np.int64))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if sum(map(len, batches)):
            table = pa.Table.from_batches(batches)
            # Unsigned, as the array is searched.
            digests = table["digest"].to_numpy().view(np.uint64)
            order = np.argsort(digests, kind="stable")
            table = pa.table({"digest": digests[order], "rule": table["rule"].cast(pa.large_string()).take(pa.array(order)),
                              "allow": table["allow"].take(pa.array(order))}).combine_chunks()
            fs, path = pafs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.rules.arrow")
            with fs.open_output_stream(path) as sink, pa.ipc.new_file(sink, table.schema) as file:
                file.write_batch(table.to_batches()[0])
            yield pa.record_batch([[f"{folder}/{path.rsplit('/', 1)[-1]}"], [str(table["digest"][0].as_py())]], ["uri", "first"])

    clean = rules.where(F.contains("rule", F.lit("/"))).groupBy("rule").agg(F.min("allow").alias("allow"))
    lengths = sorted(r[0] for r in clean.select(F.length("rule") - F.instr("rule", "/") + 1).distinct().collect())
    # With the sign bit turned over, signed order is that of the unsigned digests.
    order = F.col("digest").bitwiseXOR(F.lit(-1 << 63))
    files = (clean.select(signed_digest("rule").alias("digest"), "rule", "allow")
             .repartitionByRange(1 + clean.count() // RULES_PER_FILE, order)
             .mapInArrow(write, "uri string, first string").collect())
    return sorted(((f["uri"], int(f["first"])) for f in files), key=lambda f: f[1]), lengths


@lru_cache(maxsize=64)
def _opened(uri: str) -> RuleFile:
    return RuleFile(uri)


def lookups(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """Every rule that could cover an address, the longest first, then that of the longer host."""
    labels = host.split(".")
    domains = [".".join(labels[k:]) for k in range(len(labels))] if host else []
    found = [(len(d) + n, len(d), d + path[:n]) for d in domains for n in lengths if n <= len(path)]
    return (text for *_, text in sorted(found, reverse=True))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow",
               hash_text=digest) -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every address by the longest of ``rules(rule, allow)``
    that covers it (ties: that with the longer host); ``default`` where none does.

    Null addresses and those without ``://`` have an empty host and path and no rule.  Repeated
    rows are judged each, further columns ignored, and addresses may be of any length."""
    spark = pages.sparkSession
    files, lengths = write_index(rules, shared_dir(spark, "url-rules", uuid.uuid4().hex), hash_text)
    bounds = np.array([first for _, first in files[1:]], np.uint64)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [list(lookups(h, p, lengths)) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            wanted = list(dict.fromkeys(t for row in texts for t in row)) if files else []
            digests, verdicts = np.array([hash_text(t) for t in wanted], np.uint64), {}
            file_of = np.searchsorted(bounds, digests, "right")
            for k in np.unique(file_of).tolist():
                file, own = _opened(files[k][0]), np.flatnonzero(file_of == k)
                places = file.find([wanted[i] for i in own.tolist()], digests[own])
                verdicts |= {wanted[i]: file.allowed[p].as_py() for i, p in zip(own.tolist(), places.tolist()) if p >= 0}
            found = [next((t for t in row if t in verdicts), None) for row in texts]
            named = [default if t is None else "allow" if verdicts[t] else "block" for t in found]
            yield pa.record_batch([batch["id"], batch["host"], batch["path"], pa.array(found, pa.string()), pa.array(named, pa.string())],
                                  [id_col, "host", "path", "rule", "verdict"])

    split = pages.select(F.col(id_col).cast("long").alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    return split.mapInArrow(judge, f"`{id_col}` long, host string, path string, rule string, verdict string")

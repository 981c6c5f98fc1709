"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Fingerprints are split into eight blocks of eight bits.  Two that differ in at most two bits
agree on at least six blocks, so they meet under one of the 28 choices of six blocks.  What
meets there differs in 16 bits only, so a group holds at most 65,536 distinct fingerprints
whatever the input; each group reports a spanning forest of its links, never all pairs.

A null text counts as empty and has fingerprint zero, linked like any other.  Rows without an
id take part in the links; a group of such rows alone has a null component."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value
from reelrank.llm.common import as_bytes
from reelrank.llm.components import connected_components
from reelrank.session import cut_lineage

ship_by_value(__name__)

_BLOCKS, _BLOCK_BITS, _SEED = 8, 8, 42


def simhash(text: bytes, shingle: int) -> int:
    """64-bit fingerprint (as a signed long): a bit is set if it is set in over half of the
    XXH64 hashes of the lower-cased word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle else list(map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(shingles))
    # Sums in slices keep the unpacked bits of a very long text small.
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash_column(text: Column, shingle: int = 3) -> Column:
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(fingerprints, "long", F.PandasUDFType.SCALAR_ITER)(as_bytes(text))


def forest(prints: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that join whatever fingerprints can reach each other in steps of at most
    ``max_bits`` bits; one fewer than the members of each such set."""
    if len(prints) == 2:
        a, b = prints
        return [(a, b)] if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= max_bits else []
    rest, links = np.array(prints, dtype=np.int64).view(np.uint64), []
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found = rest[near]
                links += zip(repeat(int(at.view(np.int64))), found.view(np.int64).tolist())
                frontier += list(found)
                rest = rest[~near]
    return links


def close_links(prints: DataFrame, col: str, max_bits: int = 2) -> DataFrame:
    """``(src, dst)`` links among distinct fingerprints whose paths join all pairs within
    ``max_bits`` (0 to 2) bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("blocks are laid out for at most 2 differing bits")
    keys = []
    for k, pair in enumerate(combinations(range(_BLOCKS), 2)):
        mask = sum(((1 << _BLOCK_BITS) - 1) << (_BLOCK_BITS * b) for b in pair) ^ (2 ** 64 - 1)
        signed = mask - 2 ** 64 if mask >= 2 ** 63 else mask
        keys.append(F.struct(F.lit(k).alias("k"), F.col(col).bitwiseAND(F.lit(signed)).alias("rest")))
    groups = (prints.select(F.col(col).alias("_fp"), F.explode(F.array(*keys)).alias("_key"))
              .groupBy("_key.k", "_key.rest").agg(F.collect_list("_fp").alias("members"))
              .where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {pair for members in batch["members"] for pair in forest(sorted(map(int, members)), max_bits)}
            yield pd.DataFrame(list(found), columns=["src", "dst"], dtype="int64")

    return groups.mapInPandas(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` per document: the fingerprint in hex and the
    smallest id reachable over links."""
    printed = cut_lineage(docs.select(F.col(id_col), simhash_column(F.col(text_col), shingle).alias("_fp")))
    distinct = cut_lineage(printed.groupBy("_fp").agg(F.min(id_col).alias("_first")))
    roots = connected_components(close_links(distinct, "_fp", max_bits))
    rooted = distinct.join(roots, distinct["_fp"] == roots["node"], "left").select(
        "_fp", "_first", F.coalesce("root", "_fp").alias("_root"))
    smallest = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    component = rooted.join(smallest, "_root").select("_fp", "component_id")
    return printed.join(component, "_fp").select(
        id_col, F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near duplicates, columns as they
    were.  Rows that repeat that id stay together."""
    first = near_duplicates(docs, id_col, text_col).where(F.col(id_col).eqNullSafe(F.col("component_id")))
    ids = first.select(F.col(id_col).alias("_kept")).distinct()
    return docs.join(ids, docs[id_col].eqNullSafe(ids["_kept"]), "left_semi")

"""Pack documents into sequences of fixed capacity, best fit first, without conflicts.

No bin holds two copies of one duplicate cluster, nor more documents of one source than the
source has places in it.  A source has ``per_source`` places, or ``spread`` times as many as an
even spread of its documents over the bins would take, if that is more: a source with most
documents needs most of the room.  A bin carries a bitmap of the places taken and one of the
clusters it has.  Open bins are ordered by the room left.  A document goes to the tightest bin
that fits, has a free place for it and not its cluster: the search starts at its own length and
goes on to the next larger room until it finds one, or opens a new bin.

Documents longer than a bin are cut; full pieces fill bins of their own.  Documents are dealt
to groups of about ``group_docs`` by a hash, each packed by itself, so a hot source or cluster
is spread evenly and only the last bins of each group stay open.  Null texts, empty ones and those
of white space alone have length 0: they bring nothing into a bin, so they conflict with nothing
and share one.  A null source is a source like others; a text of any length is cut into pieces by
its word count alone; repeated rows are packed each by itself."""

from __future__ import annotations

from bisect import bisect_left, insort
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.shipping import ship_by_value
from reelrank.llm.common import word_count

ship_by_value(__name__)


class OpenBins:
    """Bins by the room left, with the bits of what they hold."""

    def __init__(self, capacity: int):
        self.capacity, self.by_room, self.rooms, self.count = capacity, {}, [], 0

    def _put(self, room: int, entry: tuple[int, int, int]) -> None:
        if room not in self.by_room:
            self.by_room[room] = {}
            insort(self.rooms, room)
        self.by_room[room][entry[0]] = entry

    def place(self, length: int, places: int, cluster: int) -> tuple[int, int]:
        """The bin for a document and where in it the document begins.  ``places`` has the bits of
        its source's places, none if the document may stand anywhere."""
        for k in range(bisect_left(self.rooms, length), len(self.rooms)):
            room = self.rooms[k]
            for number, taken, clusters in self.by_room[room].values():
                free = places & ~taken
                if (free or not places) and not clusters & cluster:
                    del self.by_room[room][number]
                    if not self.by_room[room]:
                        del self.by_room[room], self.rooms[k]
                    self._put(room - length, (number, taken | free & -free, clusters | cluster))
                    return number, self.capacity - room
        self.count += 1
        self._put(self.capacity - length, (self.count - 1, places & -places, cluster))
        return self.count - 1, 0


def source_places(items: pd.DataFrame, capacity: int, per_source: int, spread: float) -> dict[int, int]:
    """The bits of each source's places in a bin.  Pieces that fill a bin alone don't count, and a
    source with no more documents than places needs no bits."""
    shared = items[(items["length"] > 0) & (items["length"] < capacity)]
    n_bins = max(1, ceil(shared["length"].sum() / capacity))
    bits, used = {}, 0
    for source, n in shared["source"].value_counts(sort=False).items():
        n_places = max(per_source, ceil(spread * n / n_bins))
        if n > n_places:
            bits[source] = (1 << n_places) - 1 << used
            used += n_places
    return bits


def pack_group(items: pd.DataFrame, capacity: int, per_source: int, spread: float) -> pd.DataFrame:
    """Add ``bin`` and ``offset`` to items with ``length``, ``source`` and ``cluster``, the
    longest first.  Clusters of one item need no bit."""
    items = items.sort_values(["length", "cluster", "source"], ascending=[False, True, True], kind="stable")
    repeated = items["cluster"].duplicated(keep=False) & (items["length"] > 0)
    clusters = pd.factorize(items["cluster"].where(repeated))[0]
    places = source_places(items, capacity, per_source, spread)
    bins = OpenBins(capacity)
    found = [bins.place(n, places.get(s, 0) if n else 0, 1 << c if c >= 0 else 0)
             for n, s, c in zip(items["length"].tolist(), items["source"].tolist(), clusters.tolist())]
    return items.assign(bin=[b for b, _ in found], offset=[o for _, o in found])


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         length: Column | None = None, cluster: Column | None = None, capacity: int = 2048,
         per_source: int = 2, spread: float = 2.0, group_docs: int = 8192) -> DataFrame:
    """``(id, piece, from_word, length, bin_group, bin, offset)``: one row per piece of a document.

    ``length`` defaults to the number of words and ``cluster`` to equal texts."""
    length = word_count(F.col(text_col)) if length is None else length
    cluster = F.xxhash64(text_col) if cluster is None else cluster
    n_groups = max(1, -(-docs.count() // group_docs))
    # Copies of one document differ in nothing, so each row is dealt at random by its place.
    shuffled = F.xxhash64(F.col(id_col), F.monotonically_increasing_id())
    items = (docs.select(F.col(id_col).alias("id"), length.cast("long").alias("total"), cluster.cast("long").alias("cluster"),
                         F.xxhash64(source_col).alias("source"), shuffled.alias("deal"))
             .withColumn("bin_group", F.pmod("deal", F.lit(n_groups)).cast("int"))
             .withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("total") / capacity) - 1).cast("int"))))
             .withColumn("from_word", F.col("piece") * F.lit(capacity).cast("long"))
             .withColumn("length", F.least(F.lit(capacity), F.col("total") - F.col("from_word")).cast("int"))
             .select("id", "piece", "from_word", "length", "source", "cluster", "bin_group"))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        return pack_group(group, capacity, per_source, spread).drop(columns=["source", "cluster"])

    out = items.groupBy("bin_group").applyInPandas(
        packed, "id long, piece int, from_word long, length int, bin_group int, bin long, offset long")
    return out.withColumnRenamed("id", id_col)

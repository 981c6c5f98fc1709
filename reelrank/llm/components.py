"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.union(links.select("dst", "src"))
    least = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("_least"))
    return (both.where("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.col("_least").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = links.join(least, "src").where("dst > _least").select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(src, dst)``; root is the smallest node that
    can be reached.  Every round's links are checkpointed; the rounds grow as the logarithm
    of the longest path.  Only a count and a hash of the links reach the driver."""
    state = None
    links = links.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state or not now[0]:
            break
        state = now
    own = links.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("root")).union(own)

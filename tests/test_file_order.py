"""Rules on file order hold for tables of several files, wherever the folder lies."""

from __future__ import annotations

from reelrank.operators.ingest import resolve_links
from reelrank.sources.tables import read_table


def test_last_link_in_file_order_wins(spark, scratch):
    for folder in ("a", "moved/b", "c"):
        path = f"{scratch}/{folder}/links.parquet"
        for tmdb in (11, 12, 13):
            spark.createDataFrame([(1, "tt0000001", tmdb)], "movie_id long, imdb_id string, tmdb_id long") \
                .coalesce(1).write.parquet(f"{path}/part={tmdb}")
        links = resolve_links(read_table(spark, path, "links")).collect()
        assert [r["item_id"] for r in links] == [13]

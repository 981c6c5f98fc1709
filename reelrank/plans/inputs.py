"""Raw-table loading and the shared derived inputs (cleaned ratings, catalog, model rows)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import DATA, DataConfig
from reelrank.operators import catalog as cat
from reelrank.operators import ingest, interactions
from reelrank.session import cut_lineage
from reelrank.sources.tables import POS, read_optional_table, read_table, table_path

RAW_TABLES = ("ratings", "links", "movie_metadata", "keywords", "credits", "rec_requests", "title_queries")
_SHARED: dict = {}


def folder_fingerprint(spark: SparkSession, base: str, fmt: str = "parquet") -> tuple:
    """(path, size, modification time) of every file of the raw tables in ``base``.

    Listing is metadata only; any rewritten, added or removed file changes the result."""
    return tuple((name, *listed_files(spark, table_path(base, name, fmt))) for name in RAW_TABLES)


def listed_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file under ``path``; none if it isn't there."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs, found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), []
    files = fs.listFiles(jpath, True) if fs.exists(jpath) else None
    while files is not None and files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


@dataclass
class Inputs:
    """Lazily loaded raw tables of one folder, with memoised derived tables.

    Derived tables are built once per ``Inputs`` object.  The sparsity-filtered ratings and
    the parsed catalog are materialised by reliable checkpoint, so every later plan starts
    from them instead of re-filtering the log or re-parsing literal cells.  The catalog is
    bounded by the number of movies, not by the rating log."""

    spark: SparkSession
    base: str
    fmt: str = "parquet"
    data_cfg: DataConfig = DATA
    _memo: dict = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, base: str, fmt: str = "parquet", data_cfg: DataConfig = DATA) -> "Inputs":
        """The session's shared ``Inputs`` of folder ``base``.

        Jobs over the same folder in one session reuse its checkpointed derived tables
        (filtered ratings, catalog, text vectors) instead of rebuilding them; a change to
        any raw file (size or modification time) gives a fresh instance."""
        key = (spark.sparkContext.applicationId, base, fmt, data_cfg)
        fp = folder_fingerprint(spark, base, fmt)
        hit = _SHARED.get(key)
        if hit is None or hit[0] != fp:
            _SHARED[key] = (fp, cls(spark, base, fmt, data_cfg))
        return _SHARED[key][1]

    def raw(self, name: str) -> DataFrame:
        key = ("raw", name)
        if key not in self._memo:
            path = table_path(self.base, name, self.fmt)
            if name in ("keywords", "credits"):
                self._memo[key] = read_optional_table(self.spark, path, name, self.fmt)
            else:
                self._memo[key] = read_table(self.spark, path, name, self.fmt)
        return self._memo[key]

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def crosswalk(self) -> DataFrame:
        return self._get("crosswalk", lambda: ingest.resolve_links(self.raw("links")))

    def clean(self) -> DataFrame:
        """Valid, linked ratings with their scan position."""
        return self._get("clean", lambda: ingest.remap_ratings(
            self.raw("ratings").where(ingest.is_valid(self.data_cfg)), self.crosswalk(),
            ingest.RATING_COLUMNS + [POS]))

    def remapped_any(self) -> DataFrame:
        """Every linked rating row, whatever its rating value."""
        return self._get("remapped_any", lambda: ingest.remap_ratings(
            self.raw("ratings"), self.crosswalk(), ["user_id", "item_id", "rating"]))

    def catalog_all(self) -> DataFrame:
        """The enriched catalog of every catalog id."""
        return self._get("catalog_all", lambda: cut_lineage(cat.enrich_catalog(
            self.raw("movie_metadata"), self.raw("keywords"), self.raw("credits"))))

    def catalog(self) -> DataFrame:
        """The enriched catalog of rated movies (any rating value counts as rated)."""
        return self._get("catalog", lambda: cut_lineage(
            cat.rated_catalog(self.catalog_all(), self.remapped_any().select("item_id").distinct())))

    def serving(self) -> DataFrame:
        return self._get("serving", lambda: cat.serving_catalog(self.catalog_all()))

    def filtered(self, min_user: int | None = None, min_item: int | None = None) -> DataFrame:
        """Sparsity-filtered cleaned ratings (with scan position)."""
        mu = self.data_cfg.min_user_ratings if min_user is None else min_user
        mi = self.data_cfg.min_item_ratings if min_item is None else min_item
        return self._get(("filtered", mu, mi), lambda: interactions.filter_sparse(
            self.clean(), mu, mi, self.data_cfg.max_passes))

    def index(self) -> DataFrame:
        return self._get("index", lambda: interactions.index_ids(self.filtered()))

    def model_users(self) -> DataFrame:
        return self.filtered().select("user_id").distinct()

    def model_items(self) -> DataFrame:
        return self.filtered().select("item_id").distinct()

    def routed(self) -> DataFrame:
        return self._get("routed", lambda: interactions.route_users(
            self.raw("rec_requests"), self.model_users(), self.clean().select("user_id")))


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(POS)


__all__ = ["Inputs", "drop_position", "F"]

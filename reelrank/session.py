"""Session helpers: a local session for tests and tools, and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A local-mode session with the settings the library assumes (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("reelrank")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", memory)
    )
    for key, value in _LOCAL_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and durable job state.

    It is ``spark.checkpoint.dir`` as the session names it.  Only a local-mode session
    without that setting gets a fresh temporary folder (``spark.checkpoint.dir`` cannot be
    changed on a running session, so the folder is remembered per application); a cluster
    session must name a shared one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="reelrank-ckpt-")
    return _LOCAL_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the context's reliable checkpoint folder, setting it under
    :func:`checkpoint_root` when the context has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir() or checkpoint_root(spark)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so later plans start from it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for tables that must outlive one job,
    such as model epochs, run outputs and streaming progress."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "reelrank", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new path under the shared folder for what one run of job ``name`` writes."""
    return shared_dir(spark, name, uuid.uuid4().hex)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; callers only pass folders they created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)

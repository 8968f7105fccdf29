"""Session helpers: where the lake lives and where lineage is cut.

Nothing here creates a session for library code; jobs receive the session they run in.
``local_session`` exists for command-line use and tests on a single machine.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_CONF = "spark.autolake.lake.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A single-machine session with adaptive execution and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("autolake")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(root: str, *parts: str) -> str:
    return posixpath.join(root.rstrip("/"), *parts)


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake: ``spark.autolake.lake.dir`` or a folder in the warehouse.

    On a cluster both are shared storage, which is what every written table needs.
    """
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "autolake")


def lake_path(spark: SparkSession, *parts: str) -> str:
    return _join(lake_root(spark), *parts)


def new_run(spark: SparkSession) -> str:
    """A new folder for what one run of a job writes.

    Runs never write to each other's folders, so jobs may run side by side, and a DataFrame over an
    earlier run's output stays readable.
    """
    return lake_path(spark, "runs", uuid.uuid4().hex)


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make ``path`` the current version of ``name``, after everything in it is written."""
    entry = spark.createDataFrame([(time.time_ns(), path)], "at bigint, path string")
    entry.coalesce(1).write.parquet(lake_path(spark, "published", name, uuid.uuid4().hex))


def published(spark: SparkSession, name: str) -> str | None:
    """Folder of the version of ``name`` published last; None before the first."""
    try:
        entries = spark.read.schema("at bigint, path string").parquet(lake_path(spark, "published", name, "*"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = entries.orderBy("at", ascending=False).first()
    return latest.path if latest else None


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, set under the lake only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or lake_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for compute-heavy work on few rows (model fits and scoring): a few per core."""
    return max(2 * spark.sparkContext.defaultParallelism, 8)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``partitions`` (default: a few per core).

    Adaptive execution coalesces small shuffle outputs into one or two partitions, which is right
    for cheap rows but leaves model fits and tree-ensemble scoring on one or two cores.
    """
    return df.repartition(partitions or compute_partitions(df.sparkSession))


def cut_lineage(df: DataFrame, spread_rows: bool = False) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and continue from the saved copy.

    Used before iterative model fits and before results that several later steps share, so that
    a lost executor recomputes from the saved files, not from the whole upstream plan. With
    ``spread_rows`` the saved copy is evenly spread for compute-heavy readers.
    """
    checkpoint_dir(df.sparkSession)
    return (spread(df) if spread_rows else df).checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the lake and continue from the written table.

    For joined tables that several later steps read in part: columns stay apart and compressed, so each step reads
    only those it needs, and the join runs once.
    """
    path = _join(new_run(df.sparkSession), "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

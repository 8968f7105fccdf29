"""Input tables of the workload, read from a folder that holds one Parquet dataset per table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = (
    "catalogue",
    "co2_raw",
    "registrations",
    "client_docs",
    "prospects",
    "score_requests",
    "marketing_results",
)


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def tables_version(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> str:
    """A mark that changes whenever a file of the named tables is added, removed or rewritten."""
    marks = []
    for name in names:
        # The listing alone: no file is opened, however many rows it has.
        files = spark.read.format("binaryFile").load(table_path(tables_dir, name)).select("path", "length", "modificationTime")
        marks.append(str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]))
    return ".".join(marks)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; Parquet keeps column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))

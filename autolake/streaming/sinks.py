"""Replay-safe micro-batch sinks for ``foreachBatch``.

``foreachBatch`` is at-least-once: after a failure Spark re-runs the last batch with the same
input. Each batch therefore writes its own partition ``batch_id=N`` with a dynamic partition
overwrite, so a replay replaces what the failed attempt left instead of appending it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``batch_id=N`` of the Parquet folder at ``path`` with ``df``'s rows."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of all batches (or of the batches before ``before``); None when nothing is written.

    A batch without rows leaves an empty folder, which counts as nothing; any other failure is raised.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df

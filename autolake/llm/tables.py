"""Saved intermediate tables: shared by all executors, and a place where lineage ends."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from autolake.session import checkpoint_dir


#: Texts that are sent to a Python task at a time.
TEXTS_AT_ONCE = 1_000


def bound_text_batches(spark: SparkSession) -> None:
    """Let the session send at most ``TEXTS_AT_ONCE`` rows at a time to Python tasks, as whole texts may be long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_AT_ONCE:
        spark.conf.set(setting, str(TEXTS_AT_ONCE))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the checkpoint folder and read it back.

    Later steps start from the saved files, so a lost executor costs only its own tasks. Parquet
    takes a fraction of the space of checkpointed rows. The folder stays until the cluster's own
    clean-up of its checkpoint folder.
    """
    path = posixpath.join(checkpoint_dir(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

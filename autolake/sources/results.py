"""The relational result table: replace, append and partitioned scans, over JDBC or Parquet.

A JDBC target is written in batches per partition (``batchsize``) and read in parallel by ranges
of the numeric id; a Parquet folder is the default target in the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def result_replace(df: DataFrame, target: str, jdbc: dict | None = None) -> None:
    """Replace the result table with ``df``'s rows."""
    if jdbc:
        df.write.format("jdbc").options(**jdbc, dbtable=target, batchsize=str(jdbc.get("batchsize", 10000))) \
            .option("truncate", "true").mode("overwrite").save()
    else:
        df.write.mode("overwrite").parquet(target)


def result_append(df: DataFrame, target: str, jdbc: dict | None = None) -> None:
    """Append rows; earlier rows are never rewritten."""
    if jdbc:
        df.write.format("jdbc").options(**jdbc, dbtable=target).mode("append").save()
    else:
        df.write.mode("append").parquet(target)


def result_scan(spark: SparkSession, target: str, jdbc: dict | None = None, partitions: int = 8) -> DataFrame:
    """Read the result table; over JDBC the id range is split into ``partitions`` parallel reads."""
    if not jdbc:
        return spark.read.parquet(target)
    bounds = spark.read.format("jdbc").options(**jdbc, query=f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {target}").load().first()
    reader = spark.read.format("jdbc").options(**jdbc, dbtable=target)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return reader.options(partitionColumn="id", lowerBound=str(bounds["lo"]), upperBound=str(bounds["hi"]),
                          numPartitions=str(partitions)).load()


def next_ids_after(stored: DataFrame) -> DataFrame:
    """One row with ``max_id``, the largest stored id (NULL when the table is empty)."""
    return stored.agg(F.max("id").alias("max_id"))

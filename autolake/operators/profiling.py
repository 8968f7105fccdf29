"""Profiling aggregates: value counts, group sums, variances and modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_values(df: DataFrame, cols: Sequence[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One row per input row and column: (column name, value as text)."""
    pairs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in cols]
    return df.select(F.explode(F.array(*pairs)).alias("__kv")).select(f"__kv.{name_col}", f"__kv.{value_col}")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count of each non-NULL value per column, most frequent first within a column.

    The unpivot is a narrow projection; the count is a hash aggregate with map-side partial
    counts, so a hot value costs one partial row per task before the shuffle.
    """
    pairs = unpivot_values(df, cols).where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy("column_name", F.col("n").desc(), "value")


def group_sum_count(df: DataFrame, key: str, col: str, sum_name: str, count_name: str = "n") -> DataFrame:
    return df.groupBy(key).agg(F.sum(col).alias(sum_name), F.count(F.lit(1)).alias(count_name))


def conditional_counts(df: DataFrame, predicate, col: str, count_name: str = "n") -> DataFrame:
    return df.where(predicate).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def column_variance(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample variance and constancy of each column in one aggregate pass, one row per column."""
    aggs = []
    for c in cols:
        aggs += [F.var_samp(c).alias(f"{c}__var"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__var").cast("double").alias("variance"),
            F.coalesce(F.col(f"{c}__min") == F.col(f"{c}__max"), F.lit(True)).alias("constant"),
        )
        for c in cols
    ]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def group_mode(col: str):
    """Aggregate: most frequent non-NULL value, ties to the smallest value."""
    return F.mode(col, deterministic=True)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, the missing value included."""
    return df.select(col).distinct()

"""Joins, set operations, ordering and numbering on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolake.session import compute_partitions


def semi_join_on_key(left: DataFrame, left_key: Column, keys: DataFrame, key_col: str) -> DataFrame:
    """Keep the ``left`` rows whose ``left_key`` is among ``keys[key_col]``; each row once.

    The key side is made distinct first, so partial aggregation shrinks it on the map side and the
    join's shuffle reuses the aggregate's partitioning.
    """
    distinct_keys = keys.select(F.col(key_col).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    return left.join(distinct_keys, left_key == F.col("__key"), "left_semi")


def lookup_join(left: DataFrame, left_key: Column, lookup: DataFrame, lookup_key: str) -> DataFrame:
    """Left join ``left`` to ``lookup`` on ``left_key == lookup[lookup_key]``; every left row kept.

    No broadcast hint: adaptive execution measures the lookup side at run time and broadcasts it
    only when it is below the broadcast threshold, otherwise it shuffles both sides.
    """
    renamed = lookup.withColumnRenamed(lookup_key, "__lookup_key")
    return left.join(renamed, left_key == F.col("__lookup_key"), "left").drop("__lookup_key")


def global_stats_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Give every row the columns of a one-row aggregate.

    The right side is a global aggregate, one row by construction, so broadcasting it is bounded.
    """
    return df.crossJoin(F.broadcast(one_row))


def union_batches(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def prefix_columns(df: DataFrame, prefix: str, strip: bool = False) -> DataFrame:
    """Add ``prefix`` to every column name, or remove it where present when ``strip``."""
    if strip:
        names = [c[len(prefix):] if c.startswith(prefix) else c for c in df.columns]
    else:
        names = [prefix + c for c in df.columns]
    return df.toDF(*names)


def project_rename(df: DataFrame, drop: Sequence[str] = (), rename: dict[str, str] | None = None) -> DataFrame:
    """Drop and rename columns; names that are absent are ignored."""
    out = df.drop(*[c for c in drop if c in df.columns])
    mapping = {k: v for k, v in (rename or {}).items() if k in out.columns}
    return out.withColumnsRenamed(mapping) if mapping else out


def sequential_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str = "id",
    start: int = 1,
    bucket_expr: Column | None = None,
    bucket_width: int = 1 << 20,
    copies: str | None = None,
) -> DataFrame:
    """Number rows consecutively from ``start`` in the order of ``order_cols``.

    A global ``row_number`` would run in one task. Rows are instead grouped into buckets whose order
    follows the order key (``bucket_expr``, a non-decreasing function of the order; by default
    ``floor(first order column / bucket_width)``, which suits a numeric, unique key). Each bucket is numbered by a window partitioned on the bucket,
    and the offset of a bucket is the running total of the sizes of the buckets before it. The
    bucket-size table has one row per bucket, so the only single-task step sees only those counts.
    ``order_cols`` should identify a row; ties are numbered in an arbitrary order. Where a row stands for
    several, their number is in the column ``copies``, and the row gets the number of the last of them.
    """
    weight = F.lit(1) if copies is None else F.col(copies)
    if bucket_expr is None:
        bucket_expr = F.floor(F.col(order_cols[0]) / F.lit(bucket_width))
    tagged = df.withColumn("__bucket", bucket_expr)
    sizes = tagged.groupBy("__bucket").agg(F.sum(weight).alias("__size"))
    running = Window.orderBy(F.col("__bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__size").over(running), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    place = F.row_number().over(within) if copies is None else F.sum(weight).over(within.rowsBetween(Window.unboundedPreceding, 0))
    numbered = tagged.withColumn("__rn", place)
    return (
        numbered.join(offsets, numbered["__bucket"].eqNullSafe(offsets["__bucket"]))
        .select(*[numbered[c] for c in df.columns], (F.col("__offset") + F.col("__rn") + (start - 1)).cast("bigint").alias(id_col))
    )


def ordered_desc(df: DataFrame, col: str) -> DataFrame:
    """Every row, highest ``col`` first (a range-partitioned distributed sort)."""
    return df.orderBy(F.col(col).desc_nulls_last())


def preview(df: DataFrame, n: int = 20, order: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-k, planned as TakeOrderedAndProject."""
    return (df.orderBy(*order) if order else df).limit(n)


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 1 << 16, spread_chunks: bool = False) -> DataFrame:
    """Each row ``count_col`` times (NULL or less than 1 counts as once); ``count_col`` is dropped.

    Expanded in two levels, chunks then copies within a chunk, so no generated array holds more
    than ``chunk`` elements however large a count is. With ``spread_chunks`` the chunks are dealt
    over the cluster first, so that no task has to write all copies of a row.
    """
    n = F.greatest(F.coalesce(F.col(count_col), F.lit(1)), F.lit(1)).cast("bigint")
    chunks = df.withColumn("__n", n).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("__n") - 1) / chunk).cast("bigint")))
    )
    if spread_chunks:
        chunks = chunks.repartition(compute_partitions(df.sparkSession), F.xxhash64(*chunks.columns))
    in_chunk = F.least(F.lit(chunk).cast("bigint"), F.col("__n") - F.col("__chunk") * chunk)
    copies = chunks.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), in_chunk)))
    return copies.drop("__n", "__chunk", "__copy", count_col)

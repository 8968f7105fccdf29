"""Equi-joins whose most frequent keys are dealt over many tasks.

A shuffle sends all rows of a key to one task. For the few keys that are heavy, each side is cut into parts and every
part of one side meets every part of the other, so that the pairs of a key are spread and none is lost or repeated.
All other rows are joined as usual.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolake.session import stored

#: Rows of one key that a task takes before the key is split.
ROWS_PER_TASK = 100_000
#: Heavy keys, at most. Each holds more than one in so many rows, which bounds their number.
MAX_HEAVY = 1_000
#: Words of 64 bits, at most, in which keys leave their marks.
WORDS = 2**20


def possible_partners(df: DataFrame, key: str, other: DataFrame, other_key: str, words: int = WORDS) -> DataFrame:
    """The rows of ``df`` whose ``key`` may occur as ``other_key`` in ``other``: all that do, and a share of the rest.

    Every key sets one bit in a table of bounded size that all tasks get. A join after this shuffles little more than
    the rows it returns, where most rows of ``df`` have no partner.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(64 * words))
    keys = other.where(F.col(other_key).isNotNull()).select(place(other_key).alias("at"))
    marks = stored(keys.groupBy(F.shiftright("at", 6).alias("__word")).agg(F.bit_or(F.expr("shiftleft(1L, int(at & 63))")).alias("__bits")))
    placed = df.withColumn("__at", place(key))
    found = placed.join(F.broadcast(marks), F.shiftright("__at", 6) == F.col("__word"))
    return found.where("getbit(__bits, int(__at & 63)) = 1").select(*[F.col(f"`{c}`") for c in df.columns])


def heavy_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> dict:
    """Number of parts for every key with more than ``rows_per_task`` rows and one in ``MAX_HEAVY`` of all rows.

    Frequencies come from a sketch of bounded size, in one pass without a shuffle of the keys. They may be a little
    off, which changes how a key is split but not what a join returns.
    """
    found = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {MAX_HEAVY}, {10 * MAX_HEAVY})").alias("top"), F.count(F.lit(1)).alias("rows")
    ).first()
    least = max(rows_per_task, found["rows"] / MAX_HEAVY)
    return {item["item"]: math.ceil(item["count"] / least) for item in found["top"] or [] if item["count"] > least}


def split_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
               rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Join on ``left_key = right_key``, an ``inner`` or ``left`` join, with the columns of both sides.

    For a left join only the left side is cut, so that a row without a partner stays once. Equal rows go to the same
    part. No column name may stand on both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"expected an inner or left join, not {how}")
    cuts = heavy_keys(left, left_key, rows_per_task), heavy_keys(right, right_key, rows_per_task) if how == "inner" else {}
    if not any(cuts):
        return left.join(right, left[left_key] == right[right_key], how)
    columns = left.columns + right.columns
    own, other = (_parts(cut, key) for cut, key in zip(cuts, (left_key, right_key), strict=True))
    mirrored, theirs = _parts(cuts[1], left_key), _parts(cuts[0], right_key)
    dealt = [
        left.withColumn("__i", _any_part(left.columns, own)).withColumn("__j", _every_part(mirrored)),
        right.withColumn("__j", _any_part(right.columns, other)).withColumn("__i", _every_part(theirs)).withColumnsRenamed({"__i": "__k", "__j": "__l"}),
    ]
    same = (dealt[0][left_key] == dealt[1][right_key]) & (F.col("__i") == F.col("__k")) & (F.col("__j") == F.col("__l"))
    return dealt[0].join(dealt[1], same, how).select(*columns)


def _parts(cut: dict, key: str) -> Column:
    """Number of parts of a row's key; one for keys that are not heavy, and for missing ones."""
    if not cut:
        return F.lit(1)
    pairs = F.create_map(*[F.lit(value) for item in cut.items() for value in item])
    return F.coalesce(F.try_element_at(pairs, F.col(key)), F.lit(1))


def _any_part(columns: list[str], parts: Column) -> Column:
    # A hash of the row, so that a task that runs again deals its rows alike.
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in columns]), parts).cast("int")


def _every_part(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), parts - 1))

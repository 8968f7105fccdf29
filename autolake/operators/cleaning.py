"""Row filters and column checks used by the cleaning jobs.

Each rule is a boolean Column, so a chain of rules is one filter in one stage (no shuffle), and
the same rules also drive the funnel counts and the quarantine reasons.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from autolake.functions.recode import is_sentinel
from autolake.functions.text import blank_to_null, parse_decimal


def all_present(cols: Sequence[str]) -> Column:
    """True when no field is NULL or the empty string."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & blank_to_null(c).isNotNull()
    return cond


def all_non_negative_numbers(cols: Sequence[str]) -> Column:
    """True when every field is a decimal number >= 0; text that is not a number fails."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(parse_decimal(c) >= 0, F.lit(False))
    return cond


def no_sentinel(col: str, values: Sequence[str]) -> Column:
    """True unless the value is one of the sentinels; NULL passes, as a missing value is no sentinel."""
    return ~is_sentinel(col, values)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.where(all_present(cols or df.columns))


def filter_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.where(all_non_negative_numbers(cols))


def filter_sentinels(df: DataFrame, sentinels: Mapping[str, Sequence[str]]) -> DataFrame:
    cond = F.lit(True)
    for col, values in sentinels.items():
        cond = cond & no_sentinel(col, values)
    return df.where(cond)


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule a row fails, NULL when it passes them all."""
    expr = None
    for name, cond in rules:
        fail = ~F.coalesce(cond, F.lit(False))
        expr = F.when(fail, F.lit(name)) if expr is None else expr.when(fail, F.lit(name))
    return expr


def passes_all(rules: Sequence[tuple[str, Column]]) -> Column:
    cond = F.lit(True)
    for _, rule in rules:
        cond = cond & F.coalesce(rule, F.lit(False))
    return cond


def select_numeric(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns whose type is numeric."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    return df.select(*[c for c in names if c in numeric])


def drop_constant_columns(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Drop the columns among ``cols`` whose non-NULL values are all equal (one aggregate pass).

    Returns the frame and the names dropped. Only ``2 * len(cols)`` scalars reach the driver.
    """
    stats = df.agg(*[(F.min(c) == F.max(c)).alias(c) for c in cols]).first()
    constant = [c for c in cols if stats[c] is None or stats[c]]
    return df.drop(*constant), constant


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Keep rows where ``col op value`` is true; a NULL comparison drops the row."""
    c = F.col(col)
    cond = {"==": c == value, "!=": c != value, "<": c < value, "<=": c <= value, ">": c > value, ">=": c >= value}[op]
    return df.where(cond)

"""Exact half-up rounding of means.

``round(avg(x), 2)`` rounds a floating-point mean, so a mean that sits exactly on a half cent may
round either way. The mean is instead kept as an exact ratio of a decimal sum and a count, and the
rounding is done with integer division: half-up means half away from zero.

Sums are taken in integer units of 10^-SUM_SCALE, so partial sums can be added again exactly:
per-group sums and counts roll up into an overall mean without another pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fraction digits kept when an amount enters the exact sum.
SUM_SCALE = 12


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def scaled_sum(name: str) -> Column:
    """Aggregate: exact sum of column ``name`` in units of 10^-SUM_SCALE, as DECIMAL(38,0)."""
    c = _quoted(name)
    return F.expr(f"SUM(CAST(ROUND(CAST({c} AS DECIMAL(38,{SUM_SCALE})) * {10**SUM_SCALE}, 0) AS DECIMAL(38,0)))")


def half_up_ratio(sum_name: str, count_name: str, decimals: int = 2) -> Column:
    """Scalar: ``sum / count`` (sum in scaled units) rounded half away from zero, as double;
    NULL when the count is zero or NULL.

    ``sign(s) * floor((2|s|*10^d + n*u) / (2*n*u))`` is exact integer arithmetic.
    """
    s, n = _quoted(sum_name), f"CAST({_quoted(count_name)} AS DECIMAL(38,0))"
    unit = 10**SUM_SCALE
    mag = f"((ABS({s}) * {2 * 10**decimals} + {n} * {unit}) div ({n} * {2 * unit}))"
    return F.expr(
        f"CASE WHEN {_quoted(count_name)} > 0 THEN "
        f"CAST(CASE WHEN {s} < 0 THEN -{mag} ELSE {mag} END AS DOUBLE) / {float(10**decimals)} END"
    )


def mean_half_up(name: str, decimals: int = 2) -> Column:
    """Aggregate over column ``name``: mean of non-NULL values, half-up to ``decimals``; NULL if none."""
    c = _quoted(name)
    unit = 10**SUM_SCALE
    scaled = f"CAST(ROUND(CAST({c} AS DECIMAL(38,{SUM_SCALE})) * {unit}, 0) AS DECIMAL(38,0))"
    s = f"SUM({scaled})"
    n = f"CAST(COUNT({c}) AS DECIMAL(38,0))"
    mag = f"((ABS({s}) * {2 * 10**decimals} + {n} * {unit}) div ({n} * {2 * unit}))"
    return F.expr(
        f"CASE WHEN COUNT({c}) > 0 THEN "
        f"CAST(CASE WHEN {s} < 0 THEN -{mag} ELSE {mag} END AS DOUBLE) / {float(10**decimals)} END"
    )

"""Declarative constraint checks, counted in one aggregate pass per rule family."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named check: ``kind`` is ``not_null``, ``zero_one``, ``max_length`` or ``unique``."""

    name: str
    kind: str
    column: str
    limit: int | None = None


def violation(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "zero_one":
        return c.isNotNull() & ~c.isin(0, 1)
    if rule.kind == "max_length":
        return F.coalesce(F.char_length(c) > rule.limit, F.lit(False))
    raise ValueError(f"rule kind {rule.kind!r} is not a row predicate")


def check_constraints(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Violations per rule, zero counts included; rule order is kept.

    Row rules are ``count_if`` in one aggregate. A unique-key rule counts every row whose key
    occurs more than once, from a per-key count (a hash aggregate, map-side combined).
    """
    row_rules = [r for r in rules if r.kind != "unique"]
    parts = []
    if row_rules:
        counts = df.agg(*[F.count_if(violation(r)).alias(r.name) for r in row_rules])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.col(r.name).cast("bigint").alias("violations")) for r in row_rules
        ])).alias("r")).select("r.*"))
    for r in (r for r in rules if r.kind == "unique"):
        per_key = df.where(F.col(r.column).isNotNull()).groupBy(r.column).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit(r.name).alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def passing_rows(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass every row rule and rows that fail, with the first failure."""
    row_rules = [r for r in rules if r.kind != "unique"]
    reason = None
    for r in row_rules:
        reason = F.when(violation(r), F.lit(r.name)) if reason is None else reason.when(violation(r), F.lit(r.name))
    tagged = df.withColumn("__reason", reason if reason is not None else F.lit(None).cast("string"))
    good = tagged.where(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return good, bad

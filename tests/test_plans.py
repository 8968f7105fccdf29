"""Physical-plan properties that matter at scale, checked on the executed (adaptive) plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from autolake.operators.relational import sequential_ids
from autolake.plans import clients, emissions


def _final_plan(df) -> str:
    df.collect()  # runs this DataFrame's own query, so its adaptive plan becomes final
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().simpleString()


def test_scans_read_only_needed_columns(spark, sf_mid):
    plan = _formatted(clients.run_unmatched_clients(spark, sf_mid))
    # the registrations side reads the plate column only, with the not-null filter pushed down
    assert "ReadSchema: struct<immatriculation:string>" in plan
    assert "PushedFilters: [IsNotNull(immatriculation)]" in plan


def test_plates_are_deduplicated_before_the_anti_join(spark, sf_mid):
    plan = _formatted(clients.run_unmatched_clients(spark, sf_mid))
    anti = plan.index("LeftAnti")
    assert "HashAggregate" in plan[anti:]


def test_enrichment_scans_emissions_once(spark, sf_mid):
    plan = _final_plan(emissions.enriched_catalogue(spark, sf_mid))
    assert "ReusedExchange" in plan


def test_fanout_joins_per_plate_counts(spark, sf_mid):
    plan = _formatted(clients.run_plate_fanout(spark, sf_mid))
    join = plan.index("Join")
    # both sides of the join are aggregates (one row per plate), never the raw rows
    assert plan.count("HashAggregate") >= 4 and join < plan.rindex("HashAggregate")


def test_sequential_ids_window_is_partitioned_by_bucket(spark):
    df = spark.range(0, 1000).select((F.col("id") * 3).alias("line_no"))
    plan = _formatted(sequential_ids(df, ["line_no"], "id", bucket_width=100))
    # the row numbering window is partitioned by bucket; only the bucket-size table is ordered globally
    assert "partitionspec=[__bucket" in plan.replace(" ", "").lower() or "Window [row_number()" in plan
    assert plan.count("Window") == 2

"""Joined tables that several steps read are made once."""

from __future__ import annotations

from pyspark.sql import functions as F

from autolake.plans import training
from autolake.session import stored


def test_stored_rows_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(value):
        seen.add(1)
        return value

    table = stored(spark.range(10).select(counted("id").alias("id")))
    assert table.agg(F.sum("id")).first()[0] == 45 and table.count() == 10
    assert seen.value == 10


def test_owners_are_joined_once_for_all_steps(spark, sf_small):
    data = training.category_data(spark, sf_small)
    for table in (data.view, data.labelled):
        assert "Join" not in table._jdf.queryExecution().optimizedPlan().toString()

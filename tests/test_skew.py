"""Keys that hold most rows: joined in parts and split in pieces, with the rows that the plain way gives."""

import pytest
from pyspark.sql import functions as F

from autolake.operators.relational import repeat_rows
from autolake.operators.skew import heavy_keys, possible_partners, split_join
from autolake.plans import training


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 97 == 0, None).otherwise((F.col("id") % 500).cast("string")).alias("a"))
    right = spark.range(900).select(F.col("id").alias("other"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 0, None).otherwise(F.col("id").cast("string")).alias("b"))
    return left, right


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_a_plain_join(sides, how):
    left, right = sides
    plain = left.join(right, left["a"] == right["b"], how)
    split = split_join(left, right, "a", "b", how, rows_per_task=100)
    assert split.columns == plain.columns and split.count() == plain.count()
    assert split.exceptAll(plain).count() == 0
    assert split_join(left, right, "a", "b", how).exceptAll(plain).count() == 0


def test_only_heavy_keys_are_split(sides):
    left, right = sides
    assert heavy_keys(left, "a", 100) == {"hot": 20}
    assert heavy_keys(right, "b", 1000) == heavy_keys(left.limit(0), "a", 1) == {}


def test_clients_of_a_heavy_key_meet_in_several_tasks(spark, sides):
    left, right = sides
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = split_join(left, right, "a", "b", rows_per_task=100).where("a = 'hot'")
        assert joined.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_one_client_with_very_many_rows_is_split_exactly(spark):
    features = {c: F.lit(1) for c in training.features.CLIENT_FEATURES}
    rows = spark.createDataFrame([("a", 700_000), ("b", 3), ("c", 300_000)], "doc_id string, n long").withColumns(
        {"immatriculation": F.lit("p"), "vehicle_category": F.lit("c"), **features})
    split = training.split_rows(repeat_rows(rows, "n"))
    counts = {(row.doc_id, row.split): row["count"] for row in split.groupBy("doc_id", "split").count().collect()}
    assert sum(n for (_, part), n in counts.items() if part == "train") == 700_002
    assert [sum(n for (doc, _), n in counts.items() if doc == name) for name in "abc"] == [700_000, 3, 300_000]
    assert split.select(F.spark_partition_id()).distinct().count() > 1


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    plates = spark.range(20_000).select(F.when(F.col("id") % 100 > 0, F.concat(F.lit("p"), "id")).alias("plate"), "id")
    owned = spark.range(0, 20_000, 10).select(F.concat(F.lit("p"), "id").alias("owner_plate"))
    found = possible_partners(plates, "plate", owned, "owner_plate")
    assert found.columns == plates.columns
    assert found.join(owned, found.plate == owned.owner_plate).count() == 1_800
    assert found.count() < 2_000

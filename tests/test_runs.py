"""Jobs that write: side by side, after a change of their tables, and with awkward values."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from autolake.functions.requests import parse_fields
from autolake.plans import lake, training
from autolake.plans.scoring import category_mix
from autolake.session import new_run, published
from autolake.sources.tables import tables_version


def test_writing_jobs_run_side_by_side_and_leave_earlier_results(spark, sf_small):
    first = lake.run_raw_zone_load(spark, sf_small)
    jobs = [lambda: lake.run_raw_zone_load(spark, sf_small).collect(), lambda: lake.run_raw_zone_load(spark, sf_small).collect()]
    one, two = lake.run_concurrently(jobs)
    assert sorted(one) == sorted(two) == sorted(first.collect())


def test_later_runs_find_the_copy_that_landed_last(spark):
    small, large = spark.range(3).toDF("n"), spark.range(5).toDF("n")
    lake.raw_zone_load(spark, {"numbers": small}, new_run(spark))
    earlier = lake.raw_copy(spark, "numbers")
    lake.raw_zone_load(spark, {"numbers": large}, new_run(spark))
    assert lake.raw_copy(spark, "numbers").count() == 5
    assert earlier.count() == 3
    assert lake.raw_copy(spark, "letters") is None


def test_tables_version_follows_the_files(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="autolake-version-")
    shutil.copytree(f"{sf_small}/prospects.parquet", f"{folder}/prospects.parquet") if os.path.isdir(f"{sf_small}/prospects.parquet") else shutil.copy(
        f"{sf_small}/prospects.parquet", folder)
    before = tables_version(spark, folder, ("prospects",))
    assert before == tables_version(spark, folder, ("prospects",))
    rows = spark.read.parquet(f"{sf_small}/prospects.parquet").limit(5)
    other = tempfile.mkdtemp(prefix="autolake-version-")
    rows.write.parquet(f"{other}/prospects.parquet")
    assert before != tables_version(spark, other, ("prospects",))


def test_nothing_is_published_at_first(spark):
    assert published(spark, "no such thing") is None


def test_request_bodies_hold_exactly_one_object(spark):
    # Deliberately broken bodies, made up for the test.
    bodies = {
        '{"age":1}': False, ' \n{"age":1}\n ': False, "{}": False, '{"age":1} {"age":2}': True, '{"age":1} x}': True,
        '{"age":1': True, "[1]": True, '"a"': True, "": True, '{"age":1},"x"': True, '{"age":1,"age":2}': True,
    }
    rows = parse_fields(spark.createDataFrame([(b,) for b in bodies], "body string"), keep=("body",)).collect()
    assert {r.body: r.malformed for r in rows} == bodies


def test_split_takes_seven_tenths_exactly(spark):
    features = {c: F.lit(1) for c in training.features.CLIENT_FEATURES}
    rows = spark.range(90).select(
        F.col("id").cast("string").alias("doc_id"), F.lit("p").alias("immatriculation"), F.lit("c").alias("vehicle_category")
    ).withColumns(features)
    assert training.split_rows(rows).where("split = 'train'").count() == 63


def test_category_mix_counts_nulls_apart(spark):
    rows = [("En Couple", "F", "Familiale"), ("En Couple", "F", "Citadine"), ("En Couple", "F", "Familiale"), (None, "F", None), (None, None, None)]
    scored = spark.createDataFrame(rows, "situationfamiliale string, sexe string, categorie string")
    got = {tuple(r) for r in category_mix(scored).collect()}
    assert got == {("En Couple", "F", 2, 1, 0, 0, 3), (None, "F", 0, 0, 0, 1, 1), (None, None, 0, 0, 0, 1, 1)}

"""Lake, prospect and stored-result jobs against their reference SQL."""

from __future__ import annotations

import json

import pytest

from autolake.plans import lake, prospects, results
from tests.oracle import assert_same_rows, duck

CASES = [
    (lake.owner_view_from_tables, lake.BUILD_LAKE_SQL),
    (prospects.run_prospect_validation, prospects.PROSPECT_VALIDATION_SQL),
    (prospects.run_prospect_load, prospects.PROSPECT_LOAD_SQL),
    (prospects.run_prospect_conform, prospects.PROSPECT_CONFORM_SQL),
    (results.run_result_history, results.RESULT_HISTORY_SQL),
    (results.run_result_constraint_check, results.RESULT_CONSTRAINT_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_json_feed_matches_as_parsed_json(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = sorted((r.id, json.dumps(json.loads(r.payload), sort_keys=True)) for r in results.run_result_json_feed(spark, tables_dir).collect())
    exp = duck(tables_dir, results.RESULT_JSON_FEED_SQL)
    want = sorted((int(i), json.dumps(json.loads(p), sort_keys=True)) for i, p in zip(exp["id"], exp["payload"]))
    assert got == want


def test_history_is_newest_first(spark, sf_mid):
    ids = [r.id for r in results.run_result_history(spark, sf_mid).collect()]
    assert ids == sorted(ids, reverse=True)


def test_build_lake_declares_tables_and_is_repeatable(spark, sf_small):
    first = lake.run_build_lake(spark, sf_small)
    n1 = first.count()
    assert n1 == lake.owner_view_from_tables(spark, sf_small).count()
    second = lake.run_build_lake(spark, sf_small)
    assert second.count() == n1
    assert spark.table("clients_int").columns == list(lake.client_plan.FIELDS)
    assert spark.table("clients_int").count() == lake.client_plan.clean_clients_from_tables(spark, sf_small).count()
    assert spark.table("catalogue_ext").count() == spark.read.parquet(f"{sf_small}/catalogue.parquet").count()


def test_daily_refresh_counts_and_rerun(spark, sf_small):
    first = {r.table_name: r.row_count for r in lake.daily_refresh(spark, sf_small).collect()}
    expected = {r.table_name: r.row_count for r in duck(sf_small, lake.DAILY_REFRESH_SQL).itertuples()}
    assert first == expected
    again = {r.table_name: r.row_count for r in lake.daily_refresh(spark, sf_small).collect()}
    assert again == first


def test_raw_zone_load_counts(spark, sf_small):
    got = {r.dataset: r.row_count for r in lake.run_raw_zone_load(spark, sf_small).collect()}
    exp = {r.dataset: r.row_count for r in duck(sf_small, lake.RAW_ZONE_LOAD_SQL).itertuples()}
    assert got == exp


def test_retry_runs_a_failed_task_once_more_then_stops():
    calls = []

    def flaky():
        calls.append("flaky")
        if len(calls) == 1:
            raise RuntimeError("transient")
        return "ok"

    def broken():
        calls.append("broken")
        raise RuntimeError("permanent")

    def never():
        calls.append("never")

    assert lake.run_with_retry([("flaky", flaky)]) == {"flaky": "ok"}
    calls.clear()
    with pytest.raises(lake.LoadFailed) as err:
        lake.run_with_retry([("broken", broken), ("never", never)])
    assert calls == ["broken", "broken"]
    assert err.value.step == "broken"


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_written_catalogue_reads_back_unchanged(spark, request, which):
    from autolake.plans import emissions

    tables_dir = request.getfixturevalue(which)
    assert_same_rows(emissions.run_enrich_catalogue(spark, tables_dir), duck(tables_dir, emissions.ENRICH_CATALOGUE_SQL))


def test_raw_zone_load_stops_at_the_first_failed_copy(spark, scratch):
    import os

    from pyspark.sql import functions as F

    root = os.path.join(scratch, "raw-stop")
    good = spark.range(3).toDF("x")
    failing = spark.range(1).select(F.raise_error(F.lit("copy failed")).alias("x"))
    with pytest.raises(lake.LoadFailed) as err:
        lake.raw_zone_load(spark, {"catalogue": good, "co2": failing, "registrations": good}, root)
    assert err.value.step == "co2" and err.value.completed == ["catalogue"]
    assert spark.read.parquet(os.path.join(root, "catalogue")).count() == 3
    assert not os.path.exists(os.path.join(root, "registrations"))

"""Jobs that relate owner segments and predicted categories to cars, plates, days and each other."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from autolake.plans import categories, clients, scoring, training
from autolake.streaming import requests as stream_jobs

CAR = "marque string, nom string, puissance int, longueur string, nbplaces int, nbportes int"


def test_cars_take_the_category_of_most_owners(spark):
    catalogue = spark.createDataFrame(
        [("Audi", "A2", 75, "courte", 5, 5), ("AUDI", "A2", 75, "courte", 5, 5), ("Audi", "A2", 75, None, 5, 5), ("Saab", "9.3", 150, "longue", 5, 5)], CAR
    )
    owned = [("audi", "A2", 75, "courte", 5, 5, c) for c in ("Familiale", "Citadine", "Familiale", "Citadine")]
    owned.append(("Audi", "A2", 75, None, 5, 5, "Familiale"))
    owners = spark.createDataFrame(owned, CAR + ", vehicle_category string")
    owners = owners.withColumnsRenamed({c: f"immatriculation_{c}" for c in categories.CAR_KEYS})
    got = categories.catalogue_categories(catalogue, owners).orderBy("marque", "longueur").collect()
    # Owners are tied; the first category in code-point order wins.
    assert [(r.marque, r.owner_rows, r.vehicle_category) for r in got] == [
        ("AUDI", 4, "Citadine"), ("Audi", 0, None), ("Audi", 4, "Citadine"), ("Saab", 0, None),
    ]


def test_leakage_keeps_both_kinds_of_rows(spark):
    tested = spark.createDataFrame(
        [("a", "P1", "Citadine", "Citadine"), ("b", "P1", "Citadine", "Familiale"), ("b", "P1", "Citadine", "Familiale")],
        "doc_id string, immatriculation string, vehicle_category string, predicted string",
    )
    train = spark.createDataFrame([("P1",), ("P1",), ("P2",)], "immatriculation string")
    assert {tuple(r) for r in categories.leakage(tested, train).collect()} == {(True, 3, 1, 1 / 3), (False, 0, 0, None)}


def test_plates_agree_without_case_and_separators(spark):
    unmatched = spark.createDataFrame([("1", "ab-123-cd"), ("2", "AB 123 CD"), ("3", "--"), ("4", "ZZ-1")], "doc_id string, immatriculation string")
    registrations = spark.createDataFrame([("AB-123-CD",), ("AB-123-CD",), ("AB/123/CD",), ("-",), (None,)], "immatriculation string")
    got = sorted(tuple(r) for r in clients.plate_repair(unmatched, registrations).collect())
    assert got == [(d, p, r) for d, p in (("1", "ab-123-cd"), ("2", "AB 123 CD")) for r in ("AB-123-CD", "AB/123/CD")]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_drift_counts_each_request_on_its_utc_day(spark, zone):
    results = spark.createDataFrame([(1, "Citadine"), (2, "Familiale"), (3, None), (4, "Citadine")], "request_id long, categorie string")
    requests = spark.createDataFrame(
        [(1, "2024-01-01T23:59:59Z"), (1, "2024-01-02T08:00:00Z"), (2, "2024-01-01T00:00:00Z"), (3, "2024-01-01T12:00:00Z"), (4, "2024-01-02T00:00:00Z"), (5, "2024-01-03T00:00:00Z")],
        "request_id long, received_at string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {(str(r.day), r.categorie): (r.results, r.day_results, r.share) for r in stream_jobs.category_drift(results, requests).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {
        ("2024-01-01", "Citadine"): (1, 3, 1 / 3), ("2024-01-01", "Familiale"): (1, 3, 1 / 3), ("2024-01-01", "Berline de Luxe"): (0, 3, 0.0),
        ("2024-01-02", "Citadine"): (1, 1, 1.0), ("2024-01-02", "Familiale"): (0, 1, 0.0), ("2024-01-02", "Berline de Luxe"): (0, 1, 0.0),
    }


def test_segment_names_follow_the_list(spark, sf_small):
    profile = {r.cluster: r.vehicle_category for r in training.run_segment_profile(spark, sf_small).collect()}
    got = categories.run_segment_mapping(spark, sf_small)
    for r in got.select("cluster", "vehicle_category", "fits").distinct().collect():
        assert r.vehicle_category == categories.SEGMENT_NAMES[r.cluster]
        assert r.fits == (profile[r.cluster] == r.vehicle_category)
    assert got.drop("vehicle_category", "fits").exceptAll(training.run_kmeans_segments(spark, sf_small)).isEmpty()


def test_second_clustering_covers_the_same_rows(spark, sf_small):
    rows = categories.run_segment_assignment_stability(spark, sf_small).collect()
    sizes = {r.cluster: r.rows for r in training.run_segment_profile(spark, sf_small).collect()}
    assert len(rows) == 16
    assert {k: sum(r.rows for r in rows if r.first_cluster == k) for k in range(4)} == sizes
    alike = sum(r.rows for r in rows if r.first_category == r.second_category)
    assert {r.agreement for r in rows} == {alike / sum(sizes.values())}


def test_scoring_needs_only_the_saved_model(spark, sf_small, tmp_path):
    for name in ("client_docs", "registrations", "prospects", "score_requests"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), tmp_path)
    tables = str(tmp_path)
    before = {tuple(r) for r in scoring.run_score_prospects(spark, tables).collect()}
    for name in ("client_docs", "registrations"):
        os.rename(tmp_path / f"{name}.parquet", tmp_path / f"{name}.gone")
    training._LOADED.clear()
    rows = stream_jobs.run_shared_result_table(spark, tables).collect()
    batch = [r for r in rows if r.request_id is None]
    scored = [r for r in rows if r.request_id is not None]
    assert {tuple(v for k, v in r.asDict().items() if k != "request_id") for r in batch} == before
    assert [r.id for r in rows] == sorted({r.id for r in rows}, reverse=True)
    assert len({r.request_id for r in scored}) == len(scored) > 0
    assert min(r.id for r in scored) > len(batch)

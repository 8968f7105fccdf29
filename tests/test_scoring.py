"""Batch scoring, the keyed prospect load, and the scoring stream."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from autolake.plans import prospects, requests, results, scoring, training
from autolake.streaming import requests as stream_jobs


def test_keyed_load_refuses_and_keeps_previous_table(spark):
    folder = tempfile.mkdtemp(prefix="autolake-keyed-")
    path = os.path.join(folder, "prospects_keyed")
    good = spark.createDataFrame(
        [(2, "19", "M", "249", "Célibataire", "0", "false"), (3, "29", "F", "150", "En Couple", "1", "TRUE")],
        "line_no long, age string, sexe string, taux string, situationfamiliale string, nbenfantsacharge string, deuxiemevoiture string",
    )
    loaded = prospects.load_keyed(spark, good, path)
    assert [(r.id, r.age, r.deuxiemevoiture) for r in loaded.orderBy("id").collect()] == [(1, 19, False), (2, 29, True)]
    # one line with a letter O in place of a zero, one with a decimal
    bad = good.unionByName(spark.createDataFrame(
        [(4, "4O", "F", "300", "Seul(e)", "0", "yes"), (5, "35.0", "F", "300", "Seul(e)", "0", "")], good.schema))
    assert prospects.load_keyed(spark, bad, path) is None
    assert spark.read.parquet(path).count() == 2
    report = sorted((r.line_no, r.field, r.value) for r in prospects.validation(bad).collect())
    assert report == [(4, "age", "4O"), (5, "age", "35.0")]
    parsed = prospects.parsed(bad).orderBy("id").collect()
    assert [r.id for r in parsed] == [1, 2]


def test_score_prospects_laws(spark, sf_small):
    out = scoring.run_score_prospects(spark, sf_small)
    rows = out.collect()
    assert [r.id for r in sorted(rows, key=lambda r: r.id)] == list(range(1, len(rows) + 1))
    for r in rows:
        missing = r.sexe is None or r.situationfamiliale is None
        assert (r.categorie is None) == missing
        assert r.categorie in (None, "Familiale", "Citadine", "Berline de Luxe")
        assert r.deuxiemevoiture in (0, 1)
    again = {r.id: r.categorie for r in scoring.run_score_prospects(spark, sf_small).collect()}
    assert again == {r.id: r.categorie for r in rows}


def test_stream_scoring_restart_and_disjoint_rejects(spark, sf_small):
    work = tempfile.mkdtemp(prefix="autolake-score-stream-")
    inbox = os.path.join(work, "inbox")
    staged = os.path.join(work, "staged")
    df = spark.read.parquet(os.path.join(sf_small, "score_requests.parquet"))
    half = df.where(F.col("request_id") % 2 == 0)
    rest = df.where(F.col("request_id") % 2 == 1)
    half.coalesce(1).write.parquet(os.path.join(staged, "a"))
    rest.coalesce(1).write.parquet(os.path.join(staged, "b"))
    os.makedirs(inbox)
    model, vocab = training.scoring_model(spark, sf_small)
    start = spark.read.parquet(os.path.join(sf_small, "marketing_results.parquet")).agg(F.max("id").alias("max_id"))
    paths = {k: os.path.join(work, k) for k in ("results", "rejects", "ledger", "checkpoint")}

    def deliver(sub, prefix):
        folder = os.path.join(staged, sub)
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(inbox, f"{prefix}-{name}"))

    def run():
        return stream_jobs.score_requests_stream(spark, inbox, model, vocab, start, paths["results"], paths["rejects"],
                                                 paths["ledger"], paths["checkpoint"], max_files_per_trigger=1)

    deliver("a", "1")
    run()
    deliver("b", "2")
    deliver("a", "3")  # redelivery
    out = run()
    ids = [r.id for r in out.select("id").collect()]
    max_stored = start.first().max_id
    assert len(ids) == len(set(ids)) and min(ids) > max_stored
    accepted = {r.request_id for r in out.select("request_id").collect()}
    rejected = {r.request_id for r in spark.read.parquet(paths["rejects"]).select("request_id").collect()}
    every = {r.request_id for r in df.select("request_id").distinct().collect()}
    assert accepted.isdisjoint(rejected) and accepted | rejected == every
    batch_rejects = {r.request_id for r in requests.run_request_rejects(spark, sf_small).collect()}
    assert rejected == batch_rejects
    for r in out.collect():
        feats = (r.age, r.sexe, r.taux, r.situationfamiliale, r.nbenfantsacharge, r.deuxiemevoiture)
        assert (r.categorie is None) == any(v is None for v in feats)


def test_result_table_is_replaced_and_extended(spark, sf_small):
    first = scoring.run_score_prospects(spark, sf_small)
    table = stream_jobs.run_shared_result_table(spark, sf_small)
    current = results.current_results(spark)
    assert current.exceptAll(table).count() == 0 and current.count() == table.count() > first.count()
    stream_jobs.extend_current_results(spark, sf_small)
    assert results.current_results(spark).count() == current.count()
    again = scoring.run_score_prospects(spark, sf_small)
    assert results.current_results(spark).where("request_id is null").count() == results.current_results(spark).count() == again.count()
    assert table.count() == current.count() and first.count() == again.count()


def test_stored_results_are_repaired_and_scored_again(spark, sf_small):
    stored = spark.read.parquet(os.path.join(sf_small, "marketing_results.parquet"))
    rows = scoring.run_rescore_results(spark, sf_small).collect()
    assert len(rows) == stored.where("deuxiemevoiture in (0, 1)").count()
    assert {row.old_categorie for row in rows} <= {None, "Familiale", "Citadine", "Berline de Luxe"}
    by_features = {}
    for row in rows:
        client = row.age, row.sexe, row.taux, row.situationfamiliale, row.nbenfantsacharge, row.deuxiemevoiture
        assert (row.categorie is None) == (None in client)
        assert by_features.setdefault(client, row.categorie) == row.categorie

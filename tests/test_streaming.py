"""The request stream lands exactly the batch result, across several batches and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from autolake.plans import requests as request_plan
from autolake.streaming import requests as stream_jobs
from tests.oracle import rows_of


def _split_into_files(spark, tables_dir, folder, parts):
    """Write score_requests into several files in arrival order, late copies included."""
    df = spark.read.parquet(os.path.join(tables_dir, "score_requests.parquet"))
    ordered = df.withColumn("__part", (F.col("request_id") % parts)).repartition(1)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        ordered.where(F.col("__part") == i).drop("__part").write.parquet(path)
        paths.append(path)
    return paths


def test_stream_equals_batch_across_restarts(spark, sf_small):
    work = tempfile.mkdtemp(prefix="autolake-stream-")
    staged = os.path.join(work, "staged")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    parts = _split_into_files(spark, sf_small, staged, 3)
    target, checkpoint = os.path.join(work, "parsed"), os.path.join(work, "checkpoint")
    for i, part in enumerate(parts):
        # deliver one more file, then restart the stream
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(inbox, f"{i}-{name}"))
        landed = stream_jobs.land_parsed_requests(spark, inbox, target, checkpoint, max_files_per_trigger=1)
    # a redelivery of the first file adds nothing
    for name in os.listdir(parts[0]):
        if name.endswith(".parquet"):
            os.link(os.path.join(parts[0], name), os.path.join(inbox, f"again-{name}"))
    landed = stream_jobs.land_parsed_requests(spark, inbox, target, checkpoint, max_files_per_trigger=1)
    batch = request_plan.run_parse_score_requests(spark, sf_small)
    assert landed.count() == landed.select("request_id").distinct().count()
    key = lambda r: r[0]
    assert sorted(rows_of(landed.toPandas()), key=key) == sorted(rows_of(batch.toPandas()), key=key)

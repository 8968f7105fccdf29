"""Streaming jobs over scoring requests as they arrive.

The stream reads request files as they land (a file stream source). A request id counts once:
``dropDuplicates`` on ``request_id`` keeps the ids already seen in the stream's checkpointed
state, with no watermark, because a request may arrive any time after it was sent and no
row may be dropped for lateness. Each micro-batch then writes its own partition, so replays after
a failure overwrite rather than duplicate, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from autolake.plans import requests as request_plan
from autolake.session import lake_path
from autolake.streaming.sinks import read_batches, write_batch_partition

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Files per micro-batch for the scheduled stream jobs: bounds a batch when a large backlog is waiting.
FILES_PER_TRIGGER = 1000


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep the deduplication state in RocksDB (off-heap, spills to disk) unless the session
    already chose a provider: the set of seen request ids grows with the stream."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the request files under ``source`` (a folder); a single file is watched through its
    folder with a file-name filter, since a file stream source lists folders."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, source):
        folder, name = posixpath.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Each request id once across the whole stream (state kept in the checkpoint)."""
    return stream.dropDuplicates(["request_id"])


def land_parsed_requests(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the parsing stream until the available input is processed; return the landed rows."""
    use_rocksdb_state(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(request_plan.parse(batch), target, batch_id)

    query = (
        first_arrivals(request_stream(spark, source, max_files_per_trigger))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    landed = read_batches(spark, target)
    if landed is None:
        return spark.createDataFrame([], request_plan.parse(spark.createDataFrame([], REQUEST_SCHEMA)).schema)
    return landed.select(*request_plan.PARSED_COLUMNS)


# Bumped whenever a stream's output definition changes, so a new definition starts a new stream.
STREAM_VERSION = "v2"


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """A lake folder for one stream job over one source: restarts over the same source resume."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return lake_path(spark, "streams", STREAM_VERSION, job, tag)


def run_stream_request_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land parsed requests from the request stream, once per request id, restartable."""
    from autolake.sources.tables import table_path

    source = table_path(tables_dir, "score_requests")
    base = stream_folder(spark, "request_parse", source)
    return land_parsed_requests(spark, source, f"{base}/parsed", f"{base}/checkpoint", FILES_PER_TRIGGER)


# --- scoring stream ---------------------------------------------------------------------------


SCORED_SCHEMA = (
    "request_id bigint, id bigint, age int, sexe string, taux int, situationfamiliale string, nbenfantsacharge int, "
    "deuxiemevoiture int, categorie string"
)


def score_accepted(model, vocab, accepted: DataFrame) -> DataFrame:
    """Accepted requests -> result rows without ids: conformed, numbers rounded half away from
    zero, category predicted (NULL when a feature is NULL)."""
    from pyspark.sql import functions as F

    from autolake.plans import scoring

    rounded = accepted.withColumns({c: F.round(F.col(c), 0).try_cast("int") for c in ("age", "taux", "nbenfantsacharge")})
    conformed = scoring.conform(rounded).withColumn("__flag", F.col("deuxiemevoiture") == "true")
    scored = scoring.predict_category(model, vocab, conformed)
    return scored.withColumn("deuxiemevoiture", F.col("__flag").cast("int")).select(
        "request_id", "age", "sexe", "taux", "situationfamiliale", "nbenfantsacharge", "deuxiemevoiture", "categorie"
    )


def score_requests_stream(spark: SparkSession, source: str, model, vocab, start_id: DataFrame, results: str,
                          rejects: str, ledger: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score requests as they arrive; append accepted results and write rejects with a reason.

    ``start_id`` is a one-row frame with ``max_id``, the largest id already stored. Ids continue
    after the largest id stored or given to earlier batches. A small ledger keeps each batch's range, so
    a replayed batch gets the same ids and overwrites its own partition.
    """
    from pyspark.sql import functions as F

    from autolake.operators.relational import sequential_ids

    use_rocksdb_state(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = request_plan.parse(batch).persist()
        write_batch_partition(request_plan.rejects(parsed), rejects, batch_id)
        seen = read_batches(spark, ledger)
        own = seen.where(F.col("batch_id") == batch_id).first() if seen is not None else None
        if own is None:
            before = seen.agg(F.max("last_id")).first()[0] if seen is not None else None
            first = max(before or 0, start_id.first()["max_id"] or 0)
            # Recorded before any row is written, with room for every request, so that a replay numbers alike.
            own = (first, first + parsed.count())
            start_row = spark.createDataFrame([own], "first_id bigint, last_id bigint")
            write_batch_partition(start_row, ledger, batch_id)
        base = spark.createDataFrame([(own[0],)], "base bigint")
        scored = score_accepted(model, vocab, request_plan.accepted(parsed))
        numbered = sequential_ids(scored, ["request_id"], "__n")
        with_ids = numbered.crossJoin(F.broadcast(base)).withColumn("id", F.col("base") + F.col("__n")).drop("base", "__n")
        write_batch_partition(with_ids, results, batch_id)
        parsed.unpersist()

    query = (
        first_arrivals(request_stream(spark, source, max_files_per_trigger))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    landed = read_batches(spark, results)
    if landed is None:  # no request was accepted yet
        landed = spark.createDataFrame([], SCORED_SCHEMA)
    return landed.select("request_id", "id", "age", "sexe", "taux", "situationfamiliale", "nbenfantsacharge",
                         "deuxiemevoiture", "categorie")


def run_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score requests as they arrive and append accepted results; restartable without duplicates."""
    from autolake.sources.tables import read_table, table_path

    base = stream_folder(spark, "scoring", table_path(tables_dir, "score_requests"))
    return append_scored_requests(spark, tables_dir, read_table(spark, tables_dir, "marketing_results"), base)


def append_scored_requests(spark: SparkSession, tables_dir: str, stored: DataFrame, folder: str) -> DataFrame:
    """Score the requests not yet in ``folder`` and append them there, with ids above those in ``stored``."""
    from pyspark.sql import functions as F

    from autolake.plans import training
    from autolake.sources.tables import table_path

    model, vocab = training.scoring_model(spark, tables_dir)
    return score_requests_stream(
        spark, table_path(tables_dir, "score_requests"), model, vocab, stored.agg(F.max("id").alias("max_id")),
        f"{folder}/results", f"{folder}/rejects", f"{folder}/ledger", f"{folder}/checkpoint", FILES_PER_TRIGGER,
    )


def run_shared_result_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result table, newest first: the prospect batch replaces it, scored requests extend it.

    Requests are appended beside the batch rows, which stay as written. The table's folder also holds
    the stream's checkpoint, so calling ``extend_current_results`` later adds only new requests.
    """
    from autolake.operators.relational import ordered_desc
    from autolake.plans import results, scoring
    from autolake.session import new_run

    table = new_run(spark)
    scoring.score_prospects_into(spark, tables_dir, table)
    extend_results(spark, tables_dir, table)
    return ordered_desc(results.stored_results(spark, table), "id")


def extend_results(spark: SparkSession, tables_dir: str, table: str) -> None:
    """Append the scored requests that the result table in the folder ``table`` doesn't hold yet."""
    from autolake.plans import results

    batch = spark.read.parquet(f"{table}/{results.BATCH}")
    append_scored_requests(spark, tables_dir, batch, f"{table}/{results.REQUESTS}")


def extend_current_results(spark: SparkSession, tables_dir: str) -> None:
    """As ``extend_results``, for the table that the last prospect batch left."""
    from autolake.plans import results
    from autolake.session import published

    table = published(spark, results.CURRENT)
    if table is None:
        raise RuntimeError("no prospects are scored yet, so there is no result table to extend")
    extend_results(spark, tables_dir, table)


def category_drift(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Share of each category among the results of each UTC day on which their requests were received.

    A request that arrives again counts on the day of its first arrival.
    """
    from pyspark.sql import functions as F

    from autolake.functions.recode import CATEGORIES

    day = F.date_from_unix_date(F.floor(F.unix_micros(F.min("received_at")) / 86_400_000_000).cast("int"))
    received = requests.groupBy("request_id").agg(day.alias("day"))
    per_day = results.select("request_id", "categorie").join(received, "request_id").groupBy("day").agg(
        F.count(F.lit(1)).alias("day_results"), *[F.count_if(F.col("categorie") == c).alias(c) for c in CATEGORIES]
    )
    counts = F.array(*[F.struct(F.lit(c).alias("categorie"), F.col(c).alias("results")) for c in CATEGORIES])
    return per_day.select("day", F.explode(counts).alias("of"), "day_results").select(
        "day", "of.categorie", "of.results", "day_results", (F.col("of.results") / F.col("day_results")).alias("share")
    )


def run_category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each predicted category among scored requests per day received."""
    from autolake.sources.tables import read_table

    return category_drift(run_stream_scoring(spark, tables_dir), read_table(spark, tables_dir, "score_requests"))

"""Intake of delivered client files: each file once, whatever columns it has, with its broken lines kept.

Files become documents of a collection, one per line and one JSON object each. A first delivery starts the
collection anew, later ones extend it. What is loaded is remembered next to the documents by file name and
content, so a file that arrives again adds nothing, while a corrected file of the same name does. A load counts
only once its entry there is written; what a failed load left behind is never read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autolake.plans.clients import FIELDS
from autolake.session import new_run, publish, published
from autolake.sources.files import CSV_MARKS, all_text_schema, document_load, document_scan

#: Column that holds lines with more or fewer fields than the header.
BROKEN = "broken_line"
COLLECTION = "client_documents"
DOCUMENT_FIELDS = ("source_file", "doc_id", "origine", *FIELDS, BROKEN)
_LOADED = "file string, lines bigint, digest decimal(38,0), load string"


def scan_with_broken_lines(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read CSV with every field as text and the names of its header; empty fields become NULL.

    A line with too many or too few fields keeps only ``broken_line``, the line as written. Without
    ``line_breaks`` inside quoted fields, large files are read in parts.
    """
    options = {**CSV_MARKS, "header": "true", "multiLine": str(line_breaks).lower()}
    names = spark.read.options(**options).csv(path).columns
    schema = T.StructType([*all_text_schema(names).fields, T.StructField(BROKEN, T.StringType())])
    rows = spark.read.options(**options, mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN).schema(schema).csv(path)
    return rows.select(*[F.when(F.col(BROKEN).isNull(), F.nullif(F.col(f"`{name}`"), F.lit(""))).alias(name) for name in names], BROKEN)


def _content(spark: SparkSession, path: str) -> tuple[int, object, bool]:
    """Number of lines, a digest that doesn't depend on how the file is split, and whether quoted fields hold line breaks."""
    open_quote = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return tuple(spark.read.text(path).agg(
        F.count("*"), F.coalesce(F.sum(F.xxhash64("value").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")),
        F.coalesce(F.bool_or(open_quote % 2 == 1), F.lit(False)),
    ).first())


def _loads(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_LOADED).parquet(f"{folder}/loaded/*")


def load_files(spark: SparkSession, files: dict[str, str], replace: bool = False, collection: str = COLLECTION) -> list[str]:
    """Load the ``files`` (name and path) that the collection doesn't hold yet, and return their names.

    A path may be a file, or a folder of parts with a header each. With ``replace``, or before anything is loaded, a new
    collection is started; it takes the place of the earlier one when all files are in.
    """
    current = published(spark, collection)
    folder = new_run(spark) if replace or current is None else current
    known = set() if folder != current else {(row.file, row.lines, row.digest) for row in _loads(spark, folder).collect()}
    entries, parts = [], []
    load = uuid.uuid4().hex
    for name, path in files.items():
        lines, digest, line_breaks = _content(spark, path)
        if (name, lines, digest) in known:
            continue
        known.add((name, lines, digest))
        entries.append((name, lines, digest, load))
        parts.append(scan_with_broken_lines(spark, path, line_breaks).withColumn("source_file", F.lit(name)))
    if parts:
        document_load(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), f"{folder}/documents/{load}")
    if parts or folder != current:
        spark.createDataFrame(entries, _LOADED).coalesce(1).write.parquet(f"{folder}/loaded/{load}")
    if folder != current:
        publish(spark, collection, folder)
    return [entry[0] for entry in entries]


def documents(spark: SparkSession, fields=DOCUMENT_FIELDS, collection: str = COLLECTION) -> DataFrame:
    """All documents of the collection with the given fields, NULL where a document lacks one."""
    folder = published(spark, collection)
    loads = [] if folder is None else [row.load for row in _loads(spark, folder).select("load").distinct().collect()]
    if not loads:
        return spark.createDataFrame([], all_text_schema(fields))
    return reduce(DataFrame.unionByName, [document_scan(spark, f"{folder}/documents/{load}", fields) for load in loads])

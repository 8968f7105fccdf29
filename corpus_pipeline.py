"""From raw documents to token ids: filters, deduplicates, cleans and encodes a training corpus.

Each stage takes the session, the documents that are left and the folder of tables, and returns the
documents for the next one. ``run`` saves what a stage returns before the next one starts. Null and
empty texts pass all stages, except that repeated rows are left once; an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.llm.contamination import benchmark_overlaps
from autolake.llm.credentials import redacted, secret_spans
from autolake.llm.near_duplicates import near_duplicate_classes
from autolake.llm.tables import bound_text_batches, saved
from autolake.llm.tokenization import WORD_VOCABULARY, tokenizer_functions
from autolake.llm.toxicity import THRESHOLD, fit_toxicity, is_held_out, toxicity
from autolake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; all of them if the labels are all of one kind."""
    bound_text_batches(spark)
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~is_held_out()))
    return docs.where(toxicity("text", model) < THRESHOLD) if model.trees else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the lowest id."""
    bound_text_batches(spark)
    kept = near_duplicate_classes(docs).where("kept").select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    bound_text_batches(spark)
    return docs.where(F.size(benchmark_overlaps("text", read_table(spark, tables_dir, "benchmark"))) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and ``n_chars`` brought up to date."""
    bound_text_batches(spark)
    found = docs.select(F.struct("*").alias("doc"), secret_spans("text").alias("secrets"))
    cleaned = found.select("doc", redacted("doc.text", "secrets.found").alias("cleaned"))
    doc = F.col("doc").withField("text", F.col("cleaned"))
    if "n_chars" in docs.columns:
        length = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField("n_chars", F.when(F.col("cleaned") == F.col("doc.text"), F.col("doc.n_chars")).otherwise(length))
    return cleaned.select(doc.alias("doc")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, under the vocabulary in the folder that TOKENIZER_DIR names."""
    bound_text_batches(spark)
    ids, _ = tokenizer_functions(spark, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    return docs.select("doc_id", ids("text").alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

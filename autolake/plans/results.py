"""Stored scoring results: serving them newest first, rendering them for the results page,
and auditing them against the result table's declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autolake.operators.constraints import Rule, check_constraints
from autolake.operators.relational import ordered_desc
from autolake.session import published
from autolake.sources.tables import read_table
from autolake.streaming.sinks import read_batches

RESULT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sexe", T.StringType()),
    T.StructField("taux", T.IntegerType()),
    T.StructField("situationfamiliale", T.StringType()),
    T.StructField("nbenfantsacharge", T.IntegerType()),
    T.StructField("deuxiemevoiture", T.IntegerType()),
    T.StructField("categorie", T.StringType()),
])

# Declared constraints of the result table: key, 0/1 flag and text widths.
RESULT_RULES = [
    Rule("id_not_null", "not_null", "id"),
    Rule("id_unique", "unique", "id"),
    Rule("deuxiemevoiture_not_null", "not_null", "deuxiemevoiture"),
    Rule("deuxiemevoiture_0_1", "zero_one", "deuxiemevoiture"),
    Rule("sexe_max_5", "max_length", "sexe", 5),
    Rule("situationfamiliale_max_50", "max_length", "situationfamiliale", 50),
    Rule("categorie_max_50", "max_length", "categorie", 50),
]

#: Name of the current result table, and what its folder holds: the scored prospects, and the requests added since.
CURRENT = "marketing_result"
BATCH = "prospects"
REQUESTS = "requests"

TEXT_COLUMNS = ("sexe", "situationfamiliale", "categorie")


def stored_results(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the result table in ``folder``; ``request_id`` is NULL for prospects."""
    batch = spark.read.parquet(f"{folder}/{BATCH}").withColumn("request_id", F.lit(None).cast("bigint"))
    requests = read_batches(spark, f"{folder}/{REQUESTS}/results")
    rows = batch if requests is None else batch.unionByName(requests.drop("batch_id"))
    return rows.select("id", "request_id", *RESULT_SCHEMA.fieldNames()[1:])


def current_results(spark: SparkSession) -> DataFrame | None:
    """The result table that the last prospect batch left, with the requests added since; None before the first."""
    folder = published(spark, CURRENT)
    return None if folder is None else stored_results(spark, folder)


def history(results: DataFrame) -> DataFrame:
    """Every stored row exactly as stored, highest id first."""
    return ordered_desc(results.select(*RESULT_SCHEMA.fieldNames()), "id")


def _clean_text(c: str):
    trimmed = F.trim(F.col(c))
    return F.when(trimmed != "NA", trimmed)


def json_feed(results: DataFrame) -> DataFrame:
    """Each row as a JSON record: trimmed text ('NA' as null), the flag as Oui or Non."""
    flag = F.when(F.col("deuxiemevoiture") == 1, F.lit("Oui")).when(F.col("deuxiemevoiture") == 0, F.lit("Non"))
    record = F.struct(
        F.col("id"), F.col("age"), _clean_text("sexe").alias("sexe"), F.col("taux"),
        _clean_text("situationfamiliale").alias("situationfamiliale"), F.col("nbenfantsacharge"),
        flag.alias("deuxiemevoiture"), _clean_text("categorie").alias("categorie"),
    )
    return results.select("id", F.to_json(record, {"ignoreNullFields": "false"}).alias("payload"))


def constraint_check(results: DataFrame) -> DataFrame:
    return check_constraints(results, RESULT_RULES)


def run_result_history(spark, tables_dir):
    """Every stored scoring result, highest id first."""
    return history(read_table(spark, tables_dir, "marketing_results"))


def run_result_json_feed(spark, tables_dir):
    """Each stored result as a JSON record for the results page."""
    return json_feed(read_table(spark, tables_dir, "marketing_results"))


def run_result_constraint_check(spark, tables_dir):
    """Violations of each declared constraint of the stored result table."""
    return constraint_check(read_table(spark, tables_dir, "marketing_results"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

RESULT_HISTORY_SQL = """
SELECT id, age, sexe, taux, situationfamiliale, nbenfantsacharge, deuxiemevoiture, categorie
FROM marketing_results ORDER BY id DESC
"""

RESULT_CONSTRAINT_CHECK_SQL = """
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'id_not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM marketing_results
  UNION ALL SELECT 'id_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT id, count(*) AS n FROM marketing_results WHERE id IS NOT NULL GROUP BY id)
  UNION ALL SELECT 'deuxiemevoiture_not_null', count(*) FILTER (WHERE deuxiemevoiture IS NULL) FROM marketing_results
  UNION ALL SELECT 'deuxiemevoiture_0_1', count(*) FILTER (WHERE deuxiemevoiture NOT IN (0, 1)) FROM marketing_results
  UNION ALL SELECT 'sexe_max_5', count(*) FILTER (WHERE length(sexe) > 5) FROM marketing_results
  UNION ALL SELECT 'situationfamiliale_max_50', count(*) FILTER (WHERE length(situationfamiliale) > 50) FROM marketing_results
  UNION ALL SELECT 'categorie_max_50', count(*) FILTER (WHERE length(categorie) > 50) FROM marketing_results
)
"""

RESULT_JSON_FEED_SQL = """
SELECT id, CAST(json_object(
  'id', id, 'age', age,
  'sexe', CASE WHEN trim(sexe) <> 'NA' THEN trim(sexe) END,
  'taux', taux,
  'situationfamiliale', CASE WHEN trim(situationfamiliale) <> 'NA' THEN trim(situationfamiliale) END,
  'nbenfantsacharge', nbenfantsacharge,
  'deuxiemevoiture', CASE deuxiemevoiture WHEN 1 THEN 'Oui' WHEN 0 THEN 'Non' END,
  'categorie', CASE WHEN trim(categorie) <> 'NA' THEN trim(categorie) END) AS VARCHAR) AS payload
FROM marketing_results
"""

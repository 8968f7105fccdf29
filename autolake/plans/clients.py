"""Client cleaning: raw client documents -> the typed seven-column client table.

Rules, in the order they apply:

1. ``complete``: an empty string counts as missing; a document with any missing field is dropped.
2. ``non_negative_numbers``: age, rate and children must be decimal numbers >= 0.
3. ``sex_sentinels``: sex ``N/D`` or ``?`` is dropped; other spellings are recoded (F or H),
   and an unknown spelling becomes NULL while the row stays.
4. ``status_sentinels``: family status ``N/D`` or ``?`` is dropped; the rest is recoded to the
   four canonical statuses, unknown spellings becoming NULL.
5. ``second_car_sentinel``: second-car flag ``?`` is dropped.

Every rule is a Column predicate, so the whole cleaning is one narrow stage; the funnel, the
quarantine and the profiles reuse the same predicates and never re-implement them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.functions.recode import (
    FAMILY_STATUS_CLEANING,
    SECOND_CAR_SENTINELS,
    SEX_CLEANING,
    SEX_SENTINELS,
    STATUS_SENTINELS,
    recode,
)
from autolake.functions.text import parse_decimal
from autolake.operators.cleaning import all_non_negative_numbers, all_present, first_failure, no_sentinel, passes_all
from autolake.operators.profiling import value_counts
from autolake.sources.tables import read_table

FIELDS = ("age", "sexe", "taux", "situationfamiliale", "nbenfantsacharge", "deuxiemevoiture", "immatriculation")
NUMBER_FIELDS = ("age", "taux", "nbenfantsacharge")

# Stage names of the cleaning, in order, with the quarantine reason each stage's failure gives.
STAGES = (
    (1, "complete", "missing_field"),
    (2, "non_negative_numbers", "bad_number"),
    (3, "sex_sentinels", "sex_sentinel"),
    (4, "status_sentinels", "status_sentinel"),
    (5, "second_car_sentinel", "second_car_sentinel"),
)


def rules():
    """The cleaning rules as (stage name, predicate), in order."""
    predicates = (
        all_present(FIELDS),
        all_non_negative_numbers(NUMBER_FIELDS),
        no_sentinel("sexe", SEX_SENTINELS),
        no_sentinel("situationfamiliale", STATUS_SENTINELS),
        no_sentinel("deuxiemevoiture", SECOND_CAR_SENTINELS),
    )
    return [(name, pred) for (_, name, _), pred in zip(STAGES, predicates)]


def quarantine_rules():
    return [(reason, pred) for (_, _, reason), (_, pred) in zip(STAGES, rules())]


def clean(docs: DataFrame) -> DataFrame:
    """Kept documents, typed: age and children truncated to int, rate as double, codes recoded."""
    kept = docs.where(passes_all(rules()))
    return kept.select(
        "doc_id",
        parse_decimal("age").try_cast("int").alias("age"),
        recode("sexe", SEX_CLEANING).alias("sexe"),
        parse_decimal("taux").alias("taux"),
        recode("situationfamiliale", FAMILY_STATUS_CLEANING).alias("situationfamiliale"),
        parse_decimal("nbenfantsacharge").try_cast("int").alias("nbenfantsacharge"),
        "deuxiemevoiture",
        "immatriculation",
    )


def funnel(docs: DataFrame) -> DataFrame:
    """Documents left after each stage, from one aggregate pass over the documents."""
    cumulative = F.lit(True)
    counts = [F.count(F.lit(1)).alias("s0")]
    for (stage_no, _, _), (_, pred) in zip(STAGES, rules()):
        cumulative = cumulative & F.coalesce(pred, F.lit(False))
        counts.append(F.count_if(cumulative).alias(f"s{stage_no}"))
    totals = docs.agg(*counts)
    names = [(0, "documents")] + [(no, name) for no, name, _ in STAGES]
    rows = [
        F.struct(F.lit(no).cast("int").alias("stage_no"), F.lit(name).alias("stage"), F.col(f"s{no}").cast("bigint").alias("rows"))
        for no, name in names
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def quarantine(docs: DataFrame) -> DataFrame:
    """Every dropped document with the first rule it fails."""
    reason = first_failure(quarantine_rules())
    return docs.select("doc_id", "source_file", reason.alias("reason")).where(F.col("reason").isNotNull())


def recoding(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        recode("sexe", SEX_CLEANING).alias("sexe"),
        recode("situationfamiliale", FAMILY_STATUS_CLEANING).alias("situationfamiliale"),
    )


def numeric_coercion(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", *[parse_decimal(c).alias(c) for c in NUMBER_FIELDS])


def profiled_rows(docs: DataFrame) -> DataFrame:
    """Documents that pass the rules up to the status sentinels, before status recoding."""
    return docs.where(passes_all(rules()[:4]))


def children_by_family_status(docs: DataFrame) -> DataFrame:
    rows = profiled_rows(docs)
    return rows.groupBy("situationfamiliale").agg(
        F.sum(parse_decimal("nbenfantsacharge")).alias("sum_nbenfantsacharge"),
        F.count(F.lit(1)).alias("n"),
    )


def children_when_single(docs: DataFrame, status: str = "Seule") -> DataFrame:
    rows = profiled_rows(docs).where(F.col("situationfamiliale") == status)
    return rows.groupBy(parse_decimal("nbenfantsacharge").alias("nbenfantsacharge")).agg(F.count(F.lit(1)).alias("n"))


def client_value_counts(docs: DataFrame) -> DataFrame:
    return value_counts(docs, ["sexe", "situationfamiliale", "deuxiemevoiture"])


def registration_plates(registrations: DataFrame) -> DataFrame:
    """Distinct plates of the registrations (partial aggregation collapses repeats map-side)."""
    return registrations.select("immatriculation").where(F.col("immatriculation").isNotNull()).distinct()


def unmatched_clients(clients: DataFrame, registrations: DataFrame) -> DataFrame:
    """Cleaned clients whose plate matches no registration exactly."""
    return clients.join(registration_plates(registrations), "immatriculation", "left_anti").select("doc_id", "immatriculation")


def plate_repair(unmatched: DataFrame, registrations: DataFrame) -> DataFrame:
    """Registered plates that an unmatched client's plate equals but for letter case and separators."""
    bare = lambda c: F.nullif(F.upper(F.regexp_replace(c, "[^A-Za-z0-9]", "")), F.lit(""))
    registered = registration_plates(registrations).select(
        F.col("immatriculation").alias("registered_immatriculation"), bare("immatriculation").alias("bare")
    )
    return unmatched.withColumn("bare", bare("immatriculation")).join(registered, "bare").select(
        "doc_id", "immatriculation", "registered_immatriculation"
    )


def plate_fanout(clients: DataFrame, registrations: DataFrame) -> DataFrame:
    """Plates shared by several clients or registrations, from per-plate counts on each side.

    Both sides are reduced to one row per plate before they meet, so a hot plate costs one row
    in the join, not c * r.
    """
    c = clients.groupBy("immatriculation").agg(F.count(F.lit(1)).alias("clients"))
    r = registrations.where(F.col("immatriculation").isNotNull()).groupBy("immatriculation").agg(
        F.count(F.lit(1)).alias("registrations")
    )
    both = c.join(r, "immatriculation").where((F.col("clients") > 1) | (F.col("registrations") > 1))
    return both.select(
        "immatriculation",
        "clients",
        "registrations",
        (F.col("clients") * F.col("registrations")).alias("view_rows"),
        (F.col("clients") * F.col("clients") * F.col("registrations")).alias("labelled_rows"),
    )


# --- jobs over the input tables -----------------------------------------------------------


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "client_docs")


def clean_clients_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(_docs(spark, tables_dir))


def run_client_value_counts(spark, tables_dir):
    """Raw spellings of sex, family status and second-car flag with their counts, most frequent first."""
    return client_value_counts(_docs(spark, tables_dir))


def run_cleaning_funnel(spark, tables_dir):
    """Documents left after each cleaning rule, in rule order (one aggregate pass)."""
    return funnel(_docs(spark, tables_dir))


def run_client_quarantine(spark, tables_dir):
    """Every document the cleaning drops, with the first rule it fails; written to a new folder in the lake."""
    from autolake.session import new_run

    path = f"{new_run(spark)}/clients_quarantine"
    quarantine(_docs(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def run_client_recoding(spark, tables_dir):
    """Sex and family-status spellings of every document mapped to canonical codes (unmapped -> NULL)."""
    return recoding(_docs(spark, tables_dir))


def run_numeric_coercion(spark, tables_dir):
    """Age, rate and children texts of every document as numbers (unparseable -> NULL)."""
    return numeric_coercion(_docs(spark, tables_dir))


def run_children_by_family_status(spark, tables_dir):
    """Total children and client count per raw family-status spelling, before status recoding."""
    return children_by_family_status(_docs(spark, tables_dir))


def run_children_when_single(spark, tables_dir):
    """Distribution of children among clients whose raw family status is 'Seule'."""
    return children_when_single(_docs(spark, tables_dir))


def run_unmatched_clients(spark, tables_dir):
    """Cleaned clients whose plate matches no registration, so they get no vehicle category."""
    return unmatched_clients(clean_clients_from_tables(spark, tables_dir), read_table(spark, tables_dir, "registrations"))


def run_plate_repair(spark, tables_dir):
    """Unmatched clients whose plate differs from a registered one only in letter case or separators."""
    return plate_repair(run_unmatched_clients(spark, tables_dir), read_table(spark, tables_dir, "registrations"))


def run_plate_fanout(spark, tables_dir):
    """Plates shared by several clients or registrations, with the owner-view and labelled rows they produce."""
    return plate_fanout(clean_clients_from_tables(spark, tables_dir), read_table(spark, tables_dir, "registrations"))


# --- reference SQL (DuckDB) over the input tables ------------------------------------------

_DEC = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DEC}) THEN TRY_CAST({c} AS DOUBLE) END"


_RULES_SQL = f"""
WITH d AS (
  SELECT *,
    (nullif(age,'') IS NOT NULL AND nullif(sexe,'') IS NOT NULL AND nullif(taux,'') IS NOT NULL
     AND nullif(situationfamiliale,'') IS NOT NULL AND nullif(nbenfantsacharge,'') IS NOT NULL
     AND nullif(deuxiemevoiture,'') IS NOT NULL AND nullif(immatriculation,'') IS NOT NULL) AS r1,
    coalesce({_num('age')} >= 0 AND {_num('taux')} >= 0 AND {_num('nbenfantsacharge')} >= 0, false) AS r2,
    NOT coalesce(sexe IN ('N/D', '?'), false) AS r3,
    NOT coalesce(situationfamiliale IN ('N/D', '?'), false) AS r4,
    NOT coalesce(deuxiemevoiture IN ('?'), false) AS r5
  FROM client_docs
)
"""

_SEX_SQL = """CASE sexe WHEN 'F' THEN 'F' WHEN 'Femme' THEN 'F' WHEN 'Féminin' THEN 'F'
  WHEN 'M' THEN 'H' WHEN 'Homme' THEN 'H' WHEN 'Masculin' THEN 'H' END"""
_STATUS_SQL = """CASE situationfamiliale WHEN 'En Couple' THEN 'En Couple' WHEN 'Marié(e)' THEN 'En Couple'
  WHEN 'Seul' THEN 'Seul(e)' WHEN 'Seule' THEN 'Seul(e)' WHEN 'Divorcée' THEN 'Divorcé(e)'
  WHEN 'Célibataire' THEN 'Célibataire' END"""

CLEAN_CLIENTS_SQL = _RULES_SQL + f"""
SELECT doc_id, CAST(trunc({_num('age')}) AS INTEGER) AS age, {_SEX_SQL} AS sexe, {_num('taux')} AS taux,
       {_STATUS_SQL} AS situationfamiliale, CAST(trunc({_num('nbenfantsacharge')}) AS INTEGER) AS nbenfantsacharge,
       deuxiemevoiture, immatriculation
FROM d WHERE r1 AND r2 AND r3 AND r4 AND r5
"""

CLEANING_FUNNEL_SQL = _RULES_SQL + """
SELECT * FROM (
  SELECT 0 AS stage_no, 'documents' AS stage, CAST(count(*) AS BIGINT) AS rows FROM d
  UNION ALL SELECT 1, 'complete', CAST(count(*) FILTER (WHERE r1) AS BIGINT) FROM d
  UNION ALL SELECT 2, 'non_negative_numbers', CAST(count(*) FILTER (WHERE r1 AND r2) AS BIGINT) FROM d
  UNION ALL SELECT 3, 'sex_sentinels', CAST(count(*) FILTER (WHERE r1 AND r2 AND r3) AS BIGINT) FROM d
  UNION ALL SELECT 4, 'status_sentinels', CAST(count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4) AS BIGINT) FROM d
  UNION ALL SELECT 5, 'second_car_sentinel', CAST(count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5) AS BIGINT) FROM d
)
"""

CLIENT_QUARANTINE_SQL = _RULES_SQL + """
SELECT doc_id, source_file,
  CASE WHEN NOT r1 THEN 'missing_field' WHEN NOT r2 THEN 'bad_number' WHEN NOT r3 THEN 'sex_sentinel'
       WHEN NOT r4 THEN 'status_sentinel' ELSE 'second_car_sentinel' END AS reason
FROM d WHERE NOT (r1 AND r2 AND r3 AND r4 AND r5)
"""

CLIENT_RECODING_SQL = f"SELECT doc_id, {_SEX_SQL} AS sexe, {_STATUS_SQL} AS situationfamiliale FROM client_docs"

NUMERIC_COERCION_SQL = f"""
SELECT doc_id, {_num('age')} AS age, {_num('taux')} AS taux, {_num('nbenfantsacharge')} AS nbenfantsacharge FROM client_docs
"""

CHILDREN_BY_FAMILY_STATUS_SQL = _RULES_SQL + f"""
SELECT situationfamiliale, sum({_num('nbenfantsacharge')}) AS sum_nbenfantsacharge, CAST(count(*) AS BIGINT) AS n
FROM d WHERE r1 AND r2 AND r3 AND r4 GROUP BY situationfamiliale
"""

CHILDREN_WHEN_SINGLE_SQL = _RULES_SQL + f"""
SELECT {_num('nbenfantsacharge')} AS nbenfantsacharge, CAST(count(*) AS BIGINT) AS n
FROM d WHERE r1 AND r2 AND r3 AND r4 AND situationfamiliale = 'Seule' GROUP BY 1
"""

CLIENT_VALUE_COUNTS_SQL = """
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT 'sexe' AS column_name, sexe AS value FROM client_docs
  UNION ALL SELECT 'situationfamiliale', situationfamiliale FROM client_docs
  UNION ALL SELECT 'deuxiemevoiture', deuxiemevoiture FROM client_docs
) WHERE value IS NOT NULL GROUP BY ALL ORDER BY column_name, n DESC, value
"""

UNMATCHED_CLIENTS_SQL = "WITH c AS (" + CLEAN_CLIENTS_SQL + """)
SELECT doc_id, immatriculation FROM c
WHERE NOT EXISTS (SELECT 1 FROM registrations r WHERE r.immatriculation = c.immatriculation)
"""

PLATE_REPAIR_SQL = "WITH u AS (" + UNMATCHED_CLIENTS_SQL + """),
r AS (SELECT DISTINCT immatriculation FROM registrations)
SELECT u.doc_id, u.immatriculation, r.immatriculation AS registered_immatriculation
FROM u JOIN r ON upper(regexp_replace(u.immatriculation, '[^A-Za-z0-9]', '', 'g')) = upper(regexp_replace(r.immatriculation, '[^A-Za-z0-9]', '', 'g'))
WHERE regexp_matches(u.immatriculation, '[A-Za-z0-9]')
"""

PLATE_FANOUT_SQL = "WITH c AS (" + CLEAN_CLIENTS_SQL + """),
cc AS (SELECT immatriculation, count(*) AS clients FROM c GROUP BY 1),
rr AS (SELECT immatriculation, count(*) AS registrations FROM registrations WHERE immatriculation IS NOT NULL GROUP BY 1)
SELECT immatriculation, CAST(clients AS BIGINT) AS clients, CAST(registrations AS BIGINT) AS registrations,
       CAST(clients * registrations AS BIGINT) AS view_rows, CAST(clients * clients * registrations AS BIGINT) AS labelled_rows
FROM cc JOIN rr USING (immatriculation) WHERE clients > 1 OR registrations > 1
"""


# --- lake outputs ---------------------------------------------------------------------------

CLIENTS_INT_COLUMNS = FIELDS


def write_clean_clients(spark: SparkSession, docs: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean table (with document ids) and the quarantine next to it, then replace the
    managed seven-column table ``clients_int`` from the written copy. Returns the clean table."""
    from autolake.sources.catalog import managed_table_load

    clean(docs).write.mode("overwrite").parquet(clean_path)
    quarantine(docs).write.mode("overwrite").parquet(quarantine_path)
    written = spark.read.parquet(clean_path)
    managed_table_load(written.select(*CLIENTS_INT_COLUMNS), "clients_int")
    return written


def run_clean_clients(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The typed client table, written with the quarantine to the folder ``run`` (default: a new one);
    also replaces ``clients_int``."""
    from autolake.session import new_run

    run = run or new_run(spark)
    return write_clean_clients(spark, _docs(spark, tables_dir), f"{run}/clients_clean", f"{run}/clients_quarantine")

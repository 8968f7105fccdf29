"""Catalogue enrichment: per-brand emissions rebate or tax, CO2 and energy cost.

The emissions list is published as text. Each line's rebate-or-tax is cut after its first euro
sign; lines whose rebate is then ``-`` or missing carry no figure and are dropped. The brand is the
first space-separated token of the make-and-model text, matched case-sensitively against the
upper-cased catalogue brands; only lines of brands the catalogue sells enter the averages. Means
are taken per brand and over all kept lines; a catalogue row gets its brand's means or, column by
column, the overall means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autolake.functions.rounding import half_up_ratio, scaled_sum
from autolake.functions.text import (
    EURO,
    NBSP,
    parse_amount,
    parse_strict_int,
    split_token,
    truncate_after_marker,
)
from autolake.operators.relational import global_stats_join, lookup_join, semi_join_on_key
from autolake.sources.files import CSV_MARKS, csv_sink
from autolake.sources.tables import read_table
from autolake.session import new_run

# Declared schema of the emissions list.
CO2_SCHEMA = T.StructType([
    T.StructField("noligne", T.LongType()),
    T.StructField("marque_modele", T.StringType()),
    T.StructField("bonus_malus", T.StringType()),
    T.StructField("rejets_co2", T.IntegerType()),
    T.StructField("cout_energie", T.StringType()),
])

MEASURES = ("bonus_malus", "rejets_co2", "cout_energie")
CATALOGUE_COLUMNS = ("marque", "nom", "puissance", "longueur", "nbplaces", "nbportes", "couleur", "occasion", "prix")


def typed_scan(co2_text: DataFrame) -> DataFrame:
    """Apply the declared schema to the all-text emissions list: CO2 becomes an int or NULL."""
    return co2_text.select(
        F.col("noligne").cast("bigint").alias("noligne"),
        "marque_modele",
        "bonus_malus",
        parse_strict_int("rejets_co2").alias("rejets_co2"),
        "cout_energie",
    )


def cut_bonus(c="bonus_malus"):
    return truncate_after_marker(c, EURO)


def bonus_amount(c="bonus_malus"):
    return parse_amount(cut_bonus(c), EURO + "+" + NBSP)


def cost_amount(c="cout_energie"):
    return parse_amount(c, EURO + NBSP)


def amounts(co2: DataFrame) -> DataFrame:
    """Rebate-or-tax and energy cost of every line as doubles."""
    return co2.select("noligne", bonus_amount().alias("bonus_malus"), cost_amount().alias("cout_energie"))


def brand_model(co2: DataFrame) -> DataFrame:
    """Brand and model tokens: first and second piece of the text split on single spaces."""
    return co2.select(
        "noligne",
        split_token("marque_modele", 0).alias("marque"),
        split_token("marque_modele", 1).alias("modele"),
    )


def _has_bonus():
    cut = cut_bonus()
    return cut.isNotNull() & (cut != "-")


def catalogue_brand_keys(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(F.upper("marque").alias("brand_key"))


def known_brand_emissions(co2: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Priced lines of brands sold in the catalogue, each once, with parsed measures."""
    lines = co2.where(_has_bonus()).select(
        "noligne",
        split_token("marque_modele", 0).alias("marque"),
        split_token("marque_modele", 1).alias("modele"),
        bonus_amount().alias("bonus_malus"),
        parse_strict_int("rejets_co2").alias("rejets_co2"),
        cost_amount().alias("cout_energie"),
    )
    return semi_join_on_key(lines, F.col("marque"), catalogue_brand_keys(catalogue), "brand_key")


def exclusions(co2: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Lines left out of the averages: ``no_bonus`` or ``unknown_brand``."""
    kept = known_brand_emissions(co2, catalogue).select("noligne")
    dropped = co2.join(kept, "noligne", "left_anti")
    return dropped.select(
        "noligne",
        "marque_modele",
        F.when(~_has_bonus(), F.lit("no_bonus")).otherwise(F.lit("unknown_brand")).alias("reason"),
    )


def brand_means(known: DataFrame) -> DataFrame:
    """Half-up rounded means of the three measures per brand token."""
    return brand_and_global_means(known)[0]


def global_means(known: DataFrame) -> DataFrame:
    """Half-up rounded means of the three measures over all kept lines (one row)."""
    return brand_and_global_means(known)[1]


def fallback_brands(catalogue: DataFrame, means: DataFrame) -> DataFrame:
    """Catalogue brand spellings without brand figures, with their catalogue row counts."""
    counts = catalogue.groupBy("marque").agg(F.count(F.lit(1)).alias("catalogue_rows"))
    keys = means.select(F.col("marque").alias("__brand"))
    return counts.join(keys, F.upper(counts["marque"]) == keys["__brand"], "left_anti")


def brand_and_global_means(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-brand and overall means from one aggregation over the kept lines.

    Each brand keeps exact scaled sums and counts; the overall means add those brand rows up
    (exact, since the sums are integers), so the emissions are scanned and shuffled once and the
    second aggregate reads only one row per brand.
    """
    sums = known.groupBy("marque").agg(
        *[x for m in MEASURES for x in (scaled_sum(m).alias(f"__s_{m}"), F.count(m).alias(f"__n_{m}"))]
    )
    per_brand = sums.select("marque", *[half_up_ratio(f"__s_{m}", f"__n_{m}").alias(m) for m in MEASURES])
    totals = sums.agg(*[x for m in MEASURES for x in (F.sum(f"__s_{m}").alias(f"__s_{m}"), F.sum(f"__n_{m}").alias(f"__n_{m}"))])
    overall = totals.select(*[half_up_ratio(f"__s_{m}", f"__n_{m}").alias(m) for m in MEASURES])
    return per_brand, overall


def enrich(catalogue: DataFrame, co2: DataFrame) -> DataFrame:
    """Every catalogue row with its brand's means, falling back to the overall means per column."""
    per_brand, overall = brand_and_global_means(known_brand_emissions(co2, catalogue))
    per_brand = per_brand.select(F.col("marque").alias("__brand"), *[F.col(m).alias(f"__brand_{m}") for m in MEASURES])
    overall = overall.select(*[F.col(m).alias(f"__all_{m}") for m in MEASURES])
    joined = lookup_join(catalogue.select(*CATALOGUE_COLUMNS), F.upper("marque"), per_brand, "__brand")
    joined = global_stats_join(joined, overall)
    return joined.select(
        *CATALOGUE_COLUMNS,
        *[F.coalesce(F.col(f"__brand_{m}"), F.col(f"__all_{m}")).cast("double").alias(m) for m in MEASURES],
    )


ENRICHED_SCHEMA = T.StructType([
    T.StructField("marque", T.StringType()),
    T.StructField("nom", T.StringType()),
    T.StructField("puissance", T.IntegerType()),
    T.StructField("longueur", T.StringType()),
    T.StructField("nbplaces", T.IntegerType()),
    T.StructField("nbportes", T.IntegerType()),
    T.StructField("couleur", T.StringType()),
    T.StructField("occasion", T.StringType()),
    T.StructField("prix", T.IntegerType()),
    T.StructField("bonus_malus", T.DoubleType()),
    T.StructField("rejets_co2", T.DoubleType()),
    T.StructField("cout_energie", T.DoubleType()),
])


def write_enriched(spark: SparkSession, enriched: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write the enriched catalogue as CSV with a header, replacing the folder; read it back typed."""
    csv_sink(enriched, path, single_file=single_file)
    return spark.read.options(**CSV_MARKS).csv(path, header=True, schema=ENRICHED_SCHEMA, enforceSchema=False, multiLine=True)


# --- jobs over the input tables -----------------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "co2_raw"), read_table(spark, tables_dir, "catalogue")


def run_co2_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The emissions list under its declared schema; malformed CO2 figures become NULL."""
    return typed_scan(read_table(spark, tables_dir, "co2_raw"))


def run_emission_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebate-or-tax and energy cost of every emissions line as numbers."""
    return amounts(read_table(spark, tables_dir, "co2_raw"))


def run_emission_brand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand and model tokens of every emissions line."""
    return brand_model(read_table(spark, tables_dir, "co2_raw"))


def run_known_brand_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced emissions lines of brands sold in the catalogue, with parsed measures."""
    return known_brand_emissions(*_inputs(spark, tables_dir))


def run_emission_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions lines left out of the averages, with the reason."""
    return exclusions(*_inputs(spark, tables_dir))


def run_brand_emission_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-up rounded means of the three measures per catalogue brand."""
    return brand_means(known_brand_emissions(*_inputs(spark, tables_dir)))


def run_global_emission_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-up rounded means over all kept lines: the fallback for brands without figures."""
    return global_means(known_brand_emissions(*_inputs(spark, tables_dir)))


def run_fallback_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue brand spellings without brand figures, with their catalogue row counts."""
    co2, catalogue = _inputs(spark, tables_dir)
    return fallback_brands(catalogue, brand_means(known_brand_emissions(co2, catalogue)))


def enriched_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    co2, catalogue = _inputs(spark, tables_dir)
    return enrich(catalogue, co2)


def run_enrich_catalogue(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Enrich the catalogue and write it to the folder ``run`` (default: a new one): as Parquet, which
    keeps all values as they are, and as a CSV export. Returns the Parquet table."""
    run = run or new_run(spark)
    enriched_catalogue(spark, tables_dir).write.parquet(f"{run}/catalogue")
    table = spark.read.parquet(f"{run}/catalogue")
    write_enriched(spark, table, f"{run}/catalogue_enriched")
    return table


# --- reference SQL (DuckDB) over the input tables ------------------------------------------

# Shared pieces: cut bonus, brand token and parsed measures of every emissions line.
_PARSED_LINES_SQL = r"""
WITH lines AS (
  SELECT noligne, marque_modele, rejets_co2 AS co2_text, cout_energie AS cost_text,
         CASE WHEN strpos(bonus_malus, '€') > 0 THEN substr(bonus_malus, 1, strpos(bonus_malus, '€'))
              ELSE bonus_malus END AS bonus_cut,
         CASE WHEN marque_modele = '' THEN '' ELSE string_split(marque_modele, ' ')[1] END AS marque,
         CASE WHEN marque_modele = '' THEN NULL ELSE string_split(marque_modele, ' ')[2] END AS modele
  FROM co2_raw
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(replace(replace(replace(bonus_cut, '€', ''), '+', ''), chr(160), ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(replace(replace(bonus_cut, '€', ''), '+', ''), chr(160), '') AS DOUBLE) END AS bonus_value,
         CASE WHEN regexp_full_match(replace(replace(cost_text, '€', ''), chr(160), ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(replace(cost_text, '€', ''), chr(160), '') AS DOUBLE) END AS cost_value,
         CASE WHEN regexp_full_match(co2_text, '[+-]?[0-9]+') THEN TRY_CAST(co2_text AS INTEGER) END AS co2_value
  FROM lines
), known AS (
  SELECT * FROM parsed
  WHERE bonus_cut IS NOT NULL AND bonus_cut <> '-'
    AND marque IN (SELECT upper(marque) FROM catalogue WHERE marque IS NOT NULL)
)
"""

# Half-up rounded mean over non-NULL values, exact from integer sums.
def _mean_sql(col: str) -> str:
    s = f"SUM(CAST(round({col} * 1000000) AS HUGEINT))"
    n = f"COUNT({col})"
    mag = f"((abs({s}) * 200 + {n} * 1000000) // ({n} * 2000000))"
    return f"CASE WHEN {n} > 0 THEN CAST(CASE WHEN {s} < 0 THEN -{mag} ELSE {mag} END AS DOUBLE) / 100.0 END"


CO2_TYPED_SCAN_SQL = r"""
SELECT noligne, marque_modele, bonus_malus,
       CASE WHEN regexp_full_match(rejets_co2, '[+-]?[0-9]+') THEN TRY_CAST(rejets_co2 AS INTEGER) END AS rejets_co2,
       cout_energie
FROM co2_raw
"""

EMISSION_AMOUNTS_SQL = _PARSED_LINES_SQL + "SELECT noligne, bonus_value AS bonus_malus, cost_value AS cout_energie FROM parsed"

EMISSION_BRAND_MODEL_SQL = _PARSED_LINES_SQL + "SELECT noligne, marque, modele FROM lines"

KNOWN_BRAND_EMISSIONS_SQL = _PARSED_LINES_SQL + """
SELECT noligne, marque, modele, bonus_value AS bonus_malus, co2_value AS rejets_co2, cost_value AS cout_energie FROM known
"""

EMISSION_EXCLUSIONS_SQL = _PARSED_LINES_SQL + """
SELECT noligne, marque_modele,
       CASE WHEN bonus_cut IS NULL OR bonus_cut = '-' THEN 'no_bonus' ELSE 'unknown_brand' END AS reason
FROM parsed WHERE noligne NOT IN (SELECT noligne FROM known)
"""

BRAND_EMISSION_MEANS_SQL = _PARSED_LINES_SQL + f"""
SELECT marque, {_mean_sql('bonus_value')} AS bonus_malus, {_mean_sql('co2_value')} AS rejets_co2,
       {_mean_sql('cost_value')} AS cout_energie
FROM known GROUP BY marque
"""

GLOBAL_EMISSION_MEANS_SQL = _PARSED_LINES_SQL + f"""
SELECT {_mean_sql('bonus_value')} AS bonus_malus, {_mean_sql('co2_value')} AS rejets_co2,
       {_mean_sql('cost_value')} AS cout_energie
FROM known
"""

FALLBACK_BRANDS_SQL = _PARSED_LINES_SQL + """
SELECT marque, CAST(COUNT(*) AS BIGINT) AS catalogue_rows FROM catalogue c
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.marque = upper(c.marque))
GROUP BY marque
"""

ENRICH_CATALOGUE_SQL = _PARSED_LINES_SQL + f""",
brand AS (
  SELECT marque AS brand, {_mean_sql('bonus_value')} AS b, {_mean_sql('co2_value')} AS r, {_mean_sql('cost_value')} AS e
  FROM known GROUP BY marque
), overall AS (
  SELECT {_mean_sql('bonus_value')} AS b, {_mean_sql('co2_value')} AS r, {_mean_sql('cost_value')} AS e FROM known
)
SELECT c.marque, c.nom, c.puissance, c.longueur, c.nbplaces, c.nbportes, c.couleur, c.occasion, c.prix,
       coalesce(brand.b, overall.b) AS bonus_malus, coalesce(brand.r, overall.r) AS rejets_co2,
       coalesce(brand.e, overall.e) AS cout_energie
FROM catalogue c LEFT JOIN brand ON brand.brand = upper(c.marque) CROSS JOIN overall
"""

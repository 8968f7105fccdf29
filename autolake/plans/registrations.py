"""The vehicle registration file, cleaned, and what the registered fleet emits.

Equal lines are folded into one. Header lines, lines without a plate and plates whose lines disagree are set aside with a
reason; the rest are the clean registrations, with one row per plate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autolake.operators.skew import heavy_keys
from autolake.plans import emissions
from autolake.plans.lake import REGISTRATION_SCHEMA
from autolake.session import new_run, publish, stored
from autolake.sources.tables import read_table

COLUMNS = REGISTRATION_SCHEMA.fieldNames()
TEXT_COLUMNS = [field.name for field in REGISTRATION_SCHEMA.fields if field.dataType.simpleString() == "string"]
CLEAN = "registrations_clean"


def sorted_out(registrations: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Distinct registration lines with their number of ``copies`` and the ``reason`` they are set aside; NULL for clean ones.

    Lines are shuffled once, to the task of their plate, where equal ones are folded and disagreeing ones meet. Lines without a
    plate meet no others and are dealt evenly. Those and the lines of very frequent plates are folded beforehand. A caller that
    needs only some ``columns`` names them. Lines that differ elsewhere still count as different, but only a hash of the other
    columns is shuffled.
    """
    header = F.coalesce(F.greatest(*[F.coalesce(F.col(c) == c, F.lit(False)) for c in TEXT_COLUMNS]), F.lit(False))
    missing = F.coalesce(F.col("immatriculation"), F.lit("")) == ""
    others = [c for c in COLUMNS if c not in columns and c != "immatriculation"]
    # A hash passes over NULLs, so it also gets to know where they stand.
    rest = [F.xxhash64(*others, *[F.isnull(c) for c in others]).alias("__rest")] if others else []
    told = registrations.select(
        "immatriculation", *[c for c in columns if c != "immatriculation"], *rest, header.alias("__header"),
        F.when(header | missing, F.xxhash64(*COLUMNS)).alias("__home"))
    counted = told.withColumn("copies", F.lit(1).cast("bigint"))
    frequent = F.isnull("immatriculation") | F.col("immatriculation").isin(list(heavy_keys(registrations, "immatriculation")))
    folded = counted.where(frequent).groupBy(*told.columns).agg(F.sum("copies").alias("copies"))
    dealt = counted.where(~frequent).unionByName(folded).repartition("__home", "immatriculation")
    lines = dealt.groupBy(*told.columns).agg(F.sum("copies").alias("copies"))
    on_plate = F.count(F.lit(1)).over(Window.partitionBy("immatriculation", "__home"))
    reason = F.when(F.col("__header"), "header_line").when(missing, "missing_plate").when(F.col("__on_plate") > 1, "conflicting_plate")
    return lines.withColumn("__on_plate", on_plate).select(*columns, "copies", reason.alias("reason"))


def run_clean_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct registration line with its copies and reason; clean and set-aside lines are also written apart."""
    folder = new_run(spark)
    sorted_out(read_table(spark, tables_dir, "registrations")).write.parquet(f"{folder}/registration_lines")
    lines = spark.read.parquet(f"{folder}/registration_lines")
    lines.where("reason is null").select(*COLUMNS).write.parquet(f"{folder}/{CLEAN}")
    lines.where("reason is not null").write.parquet(f"{folder}/registrations_set_aside")
    publish(spark, CLEAN, f"{folder}/{CLEAN}")
    return lines


def fleet(vehicles: DataFrame, catalogue: DataFrame, co2: DataFrame) -> DataFrame:
    """Vehicles per upper-cased brand with the brand's mean emissions figures, or the overall ones, and its share of all CO2."""
    brands, overall = emissions.brand_and_global_means(emissions.known_brand_emissions(co2, catalogue))
    brands = brands.select(F.col("marque").alias("brand"), *[F.col(c).alias(f"brand_{c}") for c in emissions.MEASURES])
    overall = overall.select(*[F.col(c).alias(f"all_{c}") for c in emissions.MEASURES])
    # The brands and their total both start from these few rows, and all vehicles are behind them.
    counted = stored(vehicles.groupBy(F.upper("marque").alias("marque")).agg(F.count(F.lit(1)).alias("vehicles"), F.avg("prix").alias("mean_prix")))
    filled = counted.join(brands, counted["marque"] == brands["brand"], "left").crossJoin(F.broadcast(overall)).select(
        "marque", "vehicles", "mean_prix", *[F.coalesce(f"brand_{c}", f"all_{c}").alias(c) for c in emissions.MEASURES])
    emitted = F.col("vehicles") * F.col("rejets_co2")
    total = filled.agg(F.sum(emitted).alias("total"))
    return filled.crossJoin(F.broadcast(total)).withColumn("co2_share", F.when(F.col("total") != 0, emitted / F.col("total"))).drop("total")


def run_fleet_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered vehicles, mean price and emissions figures of each brand, and its share of the fleet's CO2."""
    vehicles = sorted_out(read_table(spark, tables_dir, "registrations"), ["marque", "prix"]).where("reason is null")
    return fleet(vehicles, read_table(spark, tables_dir, "catalogue"), read_table(spark, tables_dir, "co2_raw"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_LINES_SQL = "SELECT " + ", ".join(COLUMNS) + ", CAST(count(*) AS BIGINT) AS copies, coalesce(" + " OR ".join(
    f"coalesce({c} = '{c}', false)" for c in TEXT_COLUMNS) + ", false) AS header FROM registrations GROUP BY ALL"

CLEAN_REGISTRATIONS_SQL = "WITH lines AS (" + _LINES_SQL + """)
SELECT * EXCLUDE (header), CASE
  WHEN header THEN 'header_line'
  WHEN coalesce(immatriculation, '') = '' THEN 'missing_plate'
  WHEN count(*) FILTER (NOT header) OVER (PARTITION BY immatriculation) > 1 THEN 'conflicting_plate' END AS reason
FROM lines
"""

FLEET_EMISSIONS_SQL = "WITH brand AS (" + emissions.BRAND_EMISSION_MEANS_SQL + "), overall AS (" + emissions.GLOBAL_EMISSION_MEANS_SQL + """
), vehicles AS (
  SELECT upper(marque) AS marque, CAST(count(*) AS BIGINT) AS vehicles, avg(prix) AS mean_prix FROM (""" + CLEAN_REGISTRATIONS_SQL + """)
  WHERE reason IS NULL GROUP BY 1
), filled AS (
  SELECT v.*, coalesce(b.bonus_malus, o.bonus_malus) AS bonus_malus, coalesce(b.rejets_co2, o.rejets_co2) AS rejets_co2,
         coalesce(b.cout_energie, o.cout_energie) AS cout_energie
  FROM vehicles v LEFT JOIN brand b USING (marque) CROSS JOIN overall o
)
SELECT *, vehicles * rejets_co2 / nullif(sum(vehicles * rejets_co2) OVER (), 0) AS co2_share FROM filled
"""

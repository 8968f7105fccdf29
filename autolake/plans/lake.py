"""The data lake: raw-zone copies, declared tables, and the owner view joining vehicles to clients.

Every run writes to a new folder ``runs/<id>`` under the lake root, which holds::

    raw/catalogue, raw/co2, raw/registrations   landed input copies (Parquet)
    catalogue, catalogue_enriched               enriched catalogue (Parquet, and CSV with header)
    clients_clean, clients_quarantine           cleaned clients and dropped documents
    clients_int                                 seven-column client table
    prospects_keyed                             keyed prospect table, published once it is complete

The owner view ``v_clients`` pairs every registration row with every cleaned client holding the
same plate (exact match), with registration columns prefixed ``immatriculation_`` and client
columns prefixed ``clients_``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autolake.operators.relational import prefix_columns
from autolake.operators.skew import possible_partners, split_join
from autolake.plans import clients as client_plan
from autolake.plans import emissions as emission_plan
from autolake.plans import prospects as prospect_plan
from autolake.session import new_run, publish, published, stored
from autolake.sources.catalog import external_text_table, parquet_table, view_replace
from autolake.sources.tables import read_table

REGISTRATION_SCHEMA = T.StructType([
    T.StructField("immatriculation", T.StringType()),
    T.StructField("marque", T.StringType()),
    T.StructField("nom", T.StringType()),
    T.StructField("puissance", T.IntegerType()),
    T.StructField("longueur", T.StringType()),
    T.StructField("nbplaces", T.IntegerType()),
    T.StructField("nbportes", T.IntegerType()),
    T.StructField("couleur", T.StringType()),
    T.StructField("occasion", T.StringType()),
    T.StructField("prix", T.IntegerType()),
])

CLIENT_COLUMNS = ("doc_id",) + client_plan.FIELDS


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Name and type the columns of ``df`` by their position, as a text table declaration does."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {len(df.columns)}")
    return df.toDF(*schema.fieldNames()).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def owner_view(registrations: DataFrame, clean_clients: DataFrame) -> DataFrame:
    """Every (registration row, client row) pair with equal plates; c clients x r registrations
    on one plate give c*r rows. The rows of plates with very many clients or registrations are dealt
    over several tasks. Most registrations have no client, and those are left out before rows are shuffled."""
    reg = prefix_columns(registrations.select(*REGISTRATION_SCHEMA.fieldNames()), "immatriculation_")
    cli = prefix_columns(clean_clients.select(*CLIENT_COLUMNS), "clients_")
    owned = possible_partners(reg, "immatriculation_immatriculation", cli, "clients_immatriculation")
    return split_join(owned, cli, "immatriculation_immatriculation", "clients_immatriculation")


def owner_view_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Finding owned registrations and frequent plates reads the clients too, so they are cleaned once.
    return owner_view(read_table(spark, tables_dir, "registrations"), stored(client_plan.clean_clients_from_tables(spark, tables_dir)))


V_CLIENTS_SQL = (
    "SELECT "
    + ", ".join(f"r.{c} AS immatriculation_{c}" for c in REGISTRATION_SCHEMA.fieldNames())
    + ", "
    + ", ".join(f"c.{c} AS clients_{c}" for c in CLIENT_COLUMNS)
    + " FROM registrations r JOIN clients_clean c ON r.immatriculation = c.immatriculation"
)


def declare_lake(spark: SparkSession, raw_registrations: str, enriched_catalogue: str, keyed_prospects: str,
                 clean_clients: str) -> DataFrame:
    """Declare the lake's tables over their folders and (re)create the owner view ``v_clients``."""
    registrations = parquet_table(spark, "registrations_raw", raw_registrations)
    bind_by_position(registrations, REGISTRATION_SCHEMA)  # fails early when the files have another width
    spark.sql("DROP VIEW IF EXISTS registrations")
    spark.sql(
        "CREATE VIEW registrations AS SELECT "
        + ", ".join(
            f"CAST(`{src}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for src, f in zip(registrations.columns, REGISTRATION_SCHEMA.fields)
        )
        + " FROM registrations_raw"
    )
    external_text_table(spark, "catalogue_ext", emission_plan.ENRICHED_SCHEMA, enriched_catalogue, skip_header=True)
    parquet_table(spark, "marketing_ext", keyed_prospects, prospect_plan.KEYED_SCHEMA)
    parquet_table(spark, "clients_clean", clean_clients)
    return view_replace(spark, "v_clients", V_CLIENTS_SQL)


def current_prospects(spark: SparkSession, run: str) -> str:
    """Folder of the current keyed prospects; before any was published, an empty one in ``run``."""
    path = published(spark, prospect_plan.KEYED)
    if path is None:
        path = f"{run}/no_prospects"
        spark.createDataFrame([], prospect_plan.KEYED_SCHEMA).write.parquet(path)
    return path


def run_concurrently(tasks: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark jobs from separate threads so their stages share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def run_build_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land registrations, write the enriched catalogue, keyed prospects and clean clients (four
    independent jobs, run concurrently), then declare the tables and the owner view. Returns the
    owner view."""
    run = new_run(spark)
    raw = f"{run}/raw/registrations"
    run_concurrently([
        lambda: read_table(spark, tables_dir, "registrations").write.parquet(raw),
        lambda: emission_plan.run_enrich_catalogue(spark, tables_dir, run),
        lambda: prospect_plan.publish_keyed(spark, read_table(spark, tables_dir, "prospects"), run),
        lambda: client_plan.run_clean_clients(spark, tables_dir, run),
    ])
    return declare_lake(spark, raw, f"{run}/catalogue_enriched", current_prospects(spark, run), f"{run}/clients_clean")


# --- raw zone and the daily refresh ----------------------------------------------------------

RAW = "raw"
RAW_DATASETS = (("catalogue", "catalogue"), ("co2", "co2_raw"), ("registrations", "registrations"))


class LoadFailed(RuntimeError):
    """A copy or task failed; ``completed`` names what finished before it."""

    def __init__(self, step: str, completed: list[str], cause: BaseException):
        super().__init__(f"{step} failed after {completed}: {cause}")
        self.step, self.completed, self.cause = step, completed, cause


def raw_zone_load(spark: SparkSession, sources: dict[str, DataFrame], raw_root: str) -> DataFrame:
    """Copy each dataset unchanged into its own raw-zone folder, replacing earlier copies.

    Each copy becomes the current one once it is complete (see ``raw_copy``). Stops at the first failed
    copy (copies already made stay). Returns (dataset, row_count), the counts read from the landed copies.
    """
    landed: list[str] = []
    for name, df in sources.items():
        try:
            df.write.mode("overwrite").parquet(f"{raw_root.rstrip('/')}/{name}")
            publish(spark, f"{RAW}/{name}", f"{raw_root.rstrip('/')}/{name}")
        except Exception as exc:  # report which copy failed, keep the ones made
            raise LoadFailed(name, landed, exc) from exc
        landed.append(name)
    return landed_counts(spark, {name: f"{raw_root.rstrip('/')}/{name}" for name in landed}, "dataset")


def raw_copy(spark: SparkSession, name: str) -> DataFrame | None:
    """The copy of a dataset that landed last; None before the first."""
    path = published(spark, f"{RAW}/{name}")
    return None if path is None else spark.read.parquet(path)


def landed_counts(spark: SparkSession, tables: dict[str, str | DataFrame], name_col: str) -> DataFrame:
    """Row count of each landed table, counted by Spark from the landed data."""
    parts = []
    for name, src in tables.items():
        df = spark.read.parquet(src) if isinstance(src, str) else src
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias(name_col), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_raw_zone_load(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Land catalogue, emissions and registrations unchanged in the raw zone of the folder ``run``
    (default: a new one); rows landed per dataset."""
    sources = {name: read_table(spark, tables_dir, table) for name, table in RAW_DATASETS}
    return raw_zone_load(spark, sources, f"{run or new_run(spark)}/raw")


def run_with_retry(tasks: list[tuple[str, Callable[[], object]]], retries: int = 1) -> dict[str, object]:
    """Run tasks in order; a failed task is retried ``retries`` times, then the chain stops."""
    done: dict[str, object] = {}
    for name, task in tasks:
        for attempt in range(retries + 1):
            try:
                done[name] = task()
                break
            except Exception as exc:
                if attempt == retries:
                    raise LoadFailed(name, list(done), exc) from exc
    return done


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imports first, then enrichment from the landed copies, then clients and the lake.

    Every step replaces its outputs, so a rerun on the same inputs leaves the same tables.
    """
    run = new_run(spark)
    raw_root = f"{run}/raw"

    def imports():
        return run_raw_zone_load(spark, tables_dir, run).collect()

    def enrichment():
        catalogue = spark.read.parquet(f"{raw_root}/catalogue")
        co2 = spark.read.parquet(f"{raw_root}/co2")
        return emission_plan.write_enriched(spark, emission_plan.enrich(catalogue, co2), f"{run}/catalogue_enriched")

    def lake():
        run_concurrently([
            lambda: prospect_plan.publish_keyed(spark, read_table(spark, tables_dir, "prospects"), run),
            lambda: client_plan.run_clean_clients(spark, tables_dir, run),
        ])
        return declare_lake(spark, f"{raw_root}/registrations", f"{run}/catalogue_enriched", current_prospects(spark, run),
                            f"{run}/clients_clean")

    run_with_retry([("imports", imports), ("enrichment", enrichment), ("lake", lake)])
    return landed_counts(
        spark,
        {
            "raw_catalogue": f"{raw_root}/catalogue",
            "raw_co2": f"{raw_root}/co2",
            "raw_registrations": f"{raw_root}/registrations",
            "catalogue_enriched": spark.table("catalogue_ext"),
            "clients_int": spark.table("clients_int"),
            "v_clients": spark.table("v_clients"),
        },
        "table_name",
    )


# --- reference SQL (DuckDB) ----------------------------------------------------------------

BUILD_LAKE_SQL = "WITH clients_clean AS (" + client_plan.CLEAN_CLIENTS_SQL + ") " + V_CLIENTS_SQL

RAW_ZONE_LOAD_SQL = """
SELECT 'catalogue' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM catalogue
UNION ALL SELECT 'co2', CAST(count(*) AS BIGINT) FROM co2_raw
UNION ALL SELECT 'registrations', CAST(count(*) AS BIGINT) FROM registrations
"""

DAILY_REFRESH_SQL = "WITH clients_clean AS (" + client_plan.CLEAN_CLIENTS_SQL + """)
SELECT 'raw_catalogue' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM catalogue
UNION ALL SELECT 'raw_co2', CAST(count(*) AS BIGINT) FROM co2_raw
UNION ALL SELECT 'raw_registrations', CAST(count(*) AS BIGINT) FROM registrations
UNION ALL SELECT 'catalogue_enriched', CAST(count(*) AS BIGINT) FROM catalogue
UNION ALL SELECT 'clients_int', CAST(count(*) AS BIGINT) FROM clients_clean
UNION ALL SELECT 'v_clients', CAST(count(*) AS BIGINT) FROM registrations r JOIN clients_clean c ON r.immatriculation = c.immatriculation
"""

"""Prospects: strict parsing of the prospect file, the keyed prospect table, and conforming
prospects to the domains the category model accepts.

The keyed load is all or nothing. Every line is validated first; if any integer field fails,
the previous keyed table stays and the failing lines are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autolake.functions.recode import FAMILY_STATUSES, SEX_SCORING, keep_in_domain, recode
from autolake.functions.text import is_strict_int, parse_strict_int, strict_flag
from autolake.operators.relational import sequential_ids
from autolake.sources.tables import read_table

INT_FIELDS = ("age", "taux", "nbenfantsacharge")

KEYED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sexe", T.StringType()),
    T.StructField("taux", T.IntegerType()),
    T.StructField("situationfamiliale", T.StringType()),
    T.StructField("nbenfantsacharge", T.IntegerType()),
    T.StructField("deuxiemevoiture", T.BooleanType()),
])


class ProspectLoadRefused(RuntimeError):
    """Raised by ``load_keyed`` when lines fail strict parsing; carries their report."""

    def __init__(self, failures: DataFrame, n: int):
        super().__init__(f"{n} prospect fields fail strict parsing; the keyed table was left unchanged")
        self.failures = failures


def validation(prospects: DataFrame) -> DataFrame:
    """One row per (line, integer field) whose text is not an optional sign and digits in range."""
    pairs = prospects.select(
        "line_no",
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in INT_FIELDS])).alias("kv"),
    ).select("line_no", "kv.field", "kv.value")
    return pairs.where(~is_strict_int("value"))


def parsed(prospects: DataFrame) -> DataFrame:
    """Lines numbered by line order from 1 (over all lines), with strictly parsed fields; lines
    whose integers do not all parse are left out."""
    numbered = sequential_ids(prospects, ["line_no"], "id")
    ok = is_strict_int("age") & is_strict_int("taux") & is_strict_int("nbenfantsacharge")
    return numbered.where(ok).select(
        "id",
        parse_strict_int("age").alias("age"),
        "sexe",
        parse_strict_int("taux").alias("taux"),
        "situationfamiliale",
        parse_strict_int("nbenfantsacharge").alias("nbenfantsacharge"),
        strict_flag("deuxiemevoiture").alias("deuxiemevoiture"),
    )


KEYED = "prospects_keyed"


def load_keyed(spark: SparkSession, prospects: DataFrame, path: str) -> DataFrame | None:
    """Replace the keyed prospect table at ``path`` only when every line is valid.

    Returns the loaded table, or None when the load was refused (the previous table stays).
    The key is unique by construction (consecutive ids); it is checked before the write anyway.
    """
    failures = validation(prospects)
    if failures.limit(1).count() > 0:
        return None
    rows = parsed(prospects)
    duplicate_ids = rows.groupBy("id").count().where(F.col("count") > 1).limit(1).count()
    if duplicate_ids:
        raise RuntimeError("prospect ids are not unique")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_keyed(spark: SparkSession, prospects: DataFrame, run: str) -> DataFrame | None:
    """Load the keyed table into the folder ``run`` and make it the current one; None when it was refused."""
    from autolake.session import publish

    loaded = load_keyed(spark, prospects, f"{run}/{KEYED}")
    if loaded is not None:
        publish(spark, KEYED, f"{run}/{KEYED}")
    return loaded


def load_keyed_or_raise(spark: SparkSession, prospects: DataFrame, path: str) -> DataFrame:
    loaded = load_keyed(spark, prospects, path)
    if loaded is None:
        failures = validation(prospects)
        raise ProspectLoadRefused(failures, failures.count())
    return loaded


def conform(prospects: DataFrame) -> DataFrame:
    """Sex F/H (M and H both male), canonical statuses only, second car true only for 'true'."""
    return prospects.select(
        "line_no",
        recode("sexe", SEX_SCORING).alias("sexe"),
        keep_in_domain("situationfamiliale", FAMILY_STATUSES).alias("situationfamiliale"),
        strict_flag("deuxiemevoiture").alias("deuxiemevoiture"),
    )


def run_prospect_validation(spark, tables_dir):
    """Prospect lines and integer fields that fail strict parsing (why a keyed load is refused)."""
    return validation(read_table(spark, tables_dir, "prospects"))


def run_prospect_load(spark, tables_dir):
    """Parsed prospect rows. A new keyed table is published only when every line is valid; otherwise
    the previous one stays and the failing lines are written to ``prospects_refused``."""
    from autolake.session import new_run

    prospects = read_table(spark, tables_dir, "prospects")
    run = new_run(spark)
    if publish_keyed(spark, prospects, run) is None:
        validation(prospects).write.parquet(f"{run}/prospects_refused")
    return parsed(prospects)


def run_prospect_conform(spark, tables_dir):
    """Prospect sex, family status and second-car flag brought to the model's domains."""
    return conform(read_table(spark, tables_dir, "prospects"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------


def _strict(c: str) -> str:
    return f"(regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL)"


PROSPECT_VALIDATION_SQL = f"""
SELECT line_no, field, value FROM (
  SELECT line_no, 'age' AS field, age AS value FROM prospects
  UNION ALL SELECT line_no, 'taux', taux FROM prospects
  UNION ALL SELECT line_no, 'nbenfantsacharge', nbenfantsacharge FROM prospects
) WHERE NOT coalesce({_strict('value')}, false)
"""

PROSPECT_LOAD_SQL = f"""
SELECT id, CAST(age AS INTEGER) AS age, sexe, CAST(taux AS INTEGER) AS taux, situationfamiliale,
       CAST(nbenfantsacharge AS INTEGER) AS nbenfantsacharge, coalesce(lower(deuxiemevoiture) = 'true', false) AS deuxiemevoiture
FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS id FROM prospects)
WHERE coalesce({_strict('age')} AND {_strict('taux')} AND {_strict('nbenfantsacharge')}, false)
"""

PROSPECT_CONFORM_SQL = """
SELECT line_no, CASE sexe WHEN 'F' THEN 'F' WHEN 'M' THEN 'H' WHEN 'H' THEN 'H' END AS sexe,
       CASE WHEN situationfamiliale IN ('En Couple', 'Célibataire', 'Seul(e)', 'Divorcé(e)') THEN situationfamiliale END AS situationfamiliale,
       coalesce(lower(deuxiemevoiture) = 'true', false) AS deuxiemevoiture
FROM prospects
"""

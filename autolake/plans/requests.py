"""Scoring requests: parsing each distinct request and deciding which ones can be stored.

Copies of a request share its ``request_id`` and are identical, so a request counts once. A
request is refused when its body is not a JSON object (``malformed``) or when its second-car flag
is not exactly ``true`` or ``false`` (the stored flag may not be NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.functions.requests import parse_fields
from autolake.sources.tables import read_table

PARSED_COLUMNS = ("request_id", "received_at", "age", "sexe", "taux", "situationfamiliale",
                  "nbenfantsacharge", "deuxiemevoiture", "malformed")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id, before any parsing; copies collapse in map-side partial aggregation."""
    return requests.dropDuplicates(["request_id"])


def parse(requests: DataFrame) -> DataFrame:
    """Parsed fields of each row (no deduplication)."""
    return parse_fields(requests, "body", ("request_id", "received_at"))


def rejection_reason():
    flag_ok = F.coalesce(F.col("deuxiemevoiture").isin("true", "false"), F.lit(False))
    return F.when(F.col("malformed"), F.lit("malformed")).when(~flag_ok, F.lit("second_car"))


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.select("request_id", rejection_reason().alias("reason")).where(F.col("reason").isNotNull())


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(rejection_reason().isNull())


def run_parse_score_requests(spark, tables_dir):
    """Each distinct request parsed into six typed fields, flagging bodies that are not a JSON object."""
    return parse(distinct_requests(read_table(spark, tables_dir, "score_requests")))


def run_request_rejects(spark, tables_dir):
    """Requests the scoring stream refuses to store: malformed bodies or a second-car flag other than true/false."""
    return rejects(run_parse_score_requests(spark, tables_dir))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_NUM_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _num(key: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{key}') IN {_NUM_TYPES} THEN CAST(json_extract(j, '$.{key}') AS DOUBLE) "
        f"WHEN json_type(j, '$.{key}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.{key}'), '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST(json_extract_string(j, '$.{key}') AS DOUBLE) END"
    )


PARSE_SCORE_REQUESTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM score_requests),
o AS (SELECT request_id, received_at,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM d)
SELECT request_id, received_at, {_num('age')} AS age, json_extract_string(j, '$.sexe') AS sexe,
       {_num('taux')} AS taux,
       coalesce(json_extract_string(j, '$.situationfamiliale'), json_extract_string(j, '$.situationfam')) AS situationfamiliale,
       {_num('nbenfantsacharge')} AS nbenfantsacharge,
       coalesce(json_extract_string(j, '$.deuxiemevoiture'), json_extract_string(j, '$.deuxiemevo')) AS deuxiemevoiture,
       j IS NULL AS malformed
FROM o
"""

REQUEST_REJECTS_SQL = "WITH p AS (" + PARSE_SCORE_REQUESTS_SQL + """)
SELECT request_id, CASE WHEN malformed THEN 'malformed' ELSE 'second_car' END AS reason FROM p
WHERE malformed OR deuxiemevoiture IS NULL OR deuxiemevoiture NOT IN ('true', 'false')
"""

"""Parsing of scoring-request bodies (JSON objects sent by the web form).

Bodies are parsed once into Spark's VARIANT type, which keeps each value's JSON type: a JSON
number gives a number directly, while a number written as a string must be a plain decimal.
Everything runs as built-in expressions, with no Python per row.

Parsing is staged in three projections (parse, look up fields, type them) so that the parsed body
and each looked-up value are computed once per row and reused, not re-derived per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolake.functions.text import DECIMAL_PLAIN

TEXT_FIELDS = {
    "sexe": ("sexe",),
    "situationfamiliale": ("situationfamiliale", "situationfam"),
    "deuxiemevoiture": ("deuxiemevoiture", "deuxiemevo"),
}
NUMBER_FIELDS = ("age", "taux", "nbenfantsacharge")
FIELD_ORDER = ("age", "sexe", "taux", "situationfamiliale", "nbenfantsacharge", "deuxiemevoiture")

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def parsed_body(body: Column | str) -> Column:
    """The body as a VARIANT; NULL unless it is exactly one valid JSON value.

    The parser stops after the first value, so the body is read as the first element of an array
    whose second is the body's own hash: text after the value would push the hash out of place.
    An object that repeats a key is not valid.
    """
    body = F.col(body) if isinstance(body, str) else body
    mark = F.md5(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def is_object(parsed: Column) -> Column:
    """Whether the body is a JSON object."""
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def _number(value: Column) -> Column:
    """A JSON number as double, or a string holding a plain decimal number; else NULL."""
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    numeric = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    return (
        F.when(numeric, F.try_variant_get(value, "$", "double"))
        .when((kind == "STRING") & as_text.rlike(DECIMAL_PLAIN), as_text.try_cast("double"))
    )


def parse_fields(df: DataFrame, body: str = "body", keep: tuple = ()) -> DataFrame:
    """``keep`` columns, the six typed fields and ``malformed``."""
    staged = df.select(*keep, parsed_body(body).alias("__v"))
    staged = staged.select(
        *keep,
        is_object(F.col("__v")).alias("__ok"),
        *[F.try_variant_get("__v", _path(k), "variant").alias(f"__n_{k}") for k in NUMBER_FIELDS],
        *[F.coalesce(*[F.try_variant_get("__v", _path(k), "string") for k in keys]).alias(f"__t_{name}")
          for name, keys in TEXT_FIELDS.items()],
    )
    out = []
    for name in FIELD_ORDER:
        value = _number(F.col(f"__n_{name}")) if name in NUMBER_FIELDS else F.col(f"__t_{name}")
        out.append(F.when(F.col("__ok"), value).alias(name))
    return staged.select(*keep, *out, (~F.col("__ok")).alias("malformed"))

"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from autolake.functions.recode import FAMILY_STATUS_CLEANING, SEX_CLEANING, recode
from autolake.functions.rounding import mean_half_up
from autolake.functions.text import (
    EURO,
    NBSP,
    is_strict_int,
    parse_amount,
    parse_decimal,
    split_token,
    strict_flag,
    truncate_after_marker,
)
from autolake.operators.relational import sequential_ids


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_amounts(spark):
    # "\u00a0" is the no-break space used as a thousands separator; "+1 200€" has a plain space
    texts = ["-6\u00a0000€ 2", "+650€", "0€", "+1 200€", "-", None, "1\u00a0126\u00a0€", "n/a", "842€", "-€"]
    df = _one_col(spark, texts)
    rows = df.select(
        parse_amount(truncate_after_marker("x", EURO), EURO + "+" + NBSP).alias("bonus"),
        parse_amount("x", EURO + NBSP).alias("cost"),
    ).collect()
    bonus = [r.bonus for r in rows]
    assert bonus == [-6000.0, 650.0, 0.0, None, None, None, 1126.0, None, 842.0, None]
    assert rows[6].cost == 1126.0 and rows[4].cost is None


def test_decimal_pattern(spark):
    texts = ["34.0", "46.5", "-1", "NaN", "?", "", None, " 3", "1e3", "1.5E-2", "+7", "3."]
    got = [r.v for r in _one_col(spark, texts).select(parse_decimal("x").alias("v")).collect()]
    assert got == [34.0, 46.5, -1.0, None, None, None, None, None, 1000.0, 0.015, 7.0, None]
    plain = [r.v for r in _one_col(spark, ["1e3", "12.5"]).select(parse_decimal("x", allow_exponent=False).alias("v")).collect()]
    assert plain == [None, 12.5]


def test_strict_int_and_flag(spark):
    texts = ["4O", " 35", "35.0", "1 200", "", None, "35", "-2", "99999999999", "+0"]
    got = [r.v for r in _one_col(spark, texts).select(is_strict_int("x").alias("v")).collect()]
    assert got == [False, False, False, False, False, False, True, True, False, True]
    flags = ["true", "TRUE", "True", "FALSE", "yes", "1", "", None]
    assert [r.v for r in _one_col(spark, flags).select(strict_flag("x").alias("v")).collect()] == [
        True, True, True, False, False, False, False, False]


def test_brand_model_split(spark):
    texts = ["NORVEA Brisa GT", " VOLTANE Tessa", "SARRENT", "", None, "A  B", "MONT CARO Zetra"]
    rows = _one_col(spark, texts).select(split_token("x", 0).alias("b"), split_token("x", 1).alias("m")).collect()
    assert [(r.b, r.m) for r in rows] == [
        ("NORVEA", "Brisa"), ("", "VOLTANE"), ("SARRENT", None), ("", None), (None, None), ("A", ""), ("MONT", "CARO"),
    ]


def test_recoding_is_exact(spark):
    # decomposed accent: e followed by a combining acute accent
    sexes = ["F", "Femme", "F\u00e9minin", "Fe\u0301minin", "M", "Homme", "Masculin", "H", "f", " ", "N/D", None]
    got = [r.v for r in _one_col(spark, sexes).select(recode("x", SEX_CLEANING).alias("v")).collect()]
    assert got == ["F", "F", "F", None, "H", "H", "H", None, None, None, None, None]
    statuses = ["En Couple", "Marié(e)", "Seul", "Seule", "Divorcée", "Célibataire", "Seul(e)", "Divorcé(e)", "en couple", "Veuf"]
    got = [r.v for r in _one_col(spark, statuses).select(recode("x", FAMILY_STATUS_CLEANING).alias("v")).collect()]
    assert got == ["En Couple", "En Couple", "Seul(e)", "Seul(e)", "Divorcé(e)", "Célibataire", None, None, None, None]


def test_half_up_means(spark):
    rows = [("a", 1.005), ("a", 1.005), ("b", -0.005), ("c", None), ("d", 0.125), ("d", 0.135), ("e", 2.0), ("e", 1.0), ("e", 1.0)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.m for r in df.groupBy("k").agg(mean_half_up("x").alias("m")).collect()}
    assert got == {"a": 1.01, "b": -0.01, "c": None, "d": 0.13, "e": 1.33}


def test_sequential_ids_are_consecutive_across_buckets(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("line_no")).repartition(7)
    numbered = sequential_ids(df, ["line_no"], "id", bucket_width=64)
    rows = sorted((r.line_no, r.id) for r in numbered.collect())
    assert [i for _, i in rows] == list(range(1, 5001))


def test_repeat_rows_counts_and_chunks(spark):
    from autolake.operators.relational import repeat_rows

    df = spark.createDataFrame([("a", 3), ("b", None), ("c", 0), ("d", 10)], "k string, n long")
    got = sorted(r.k for r in repeat_rows(df, "n", chunk=4).collect())
    assert got == ["a"] * 3 + ["b", "c"] + ["d"] * 10

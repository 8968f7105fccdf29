"""Property tests: parsers agree with a plain-Python statement of the same rules, and consecutive
ids have no gaps whatever the partitioning."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from autolake.functions.text import is_strict_int, parse_decimal
from autolake.operators.relational import sequential_ids

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
INT = re.compile(r"[+-]?[0-9]+")

number_like = st.one_of(
    st.from_regex(DECIMAL, fullmatch=True),
    st.text(alphabet="0123456789+-.eE aN?", max_size=8),
)


def _expected_decimal(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    return float(text)


def _expected_int(text):
    return text is not None and bool(INT.fullmatch(text)) and -(2**31) <= int(text) < 2**31


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), number_like), min_size=1, max_size=40))
def test_number_parsers_match_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    rows = df.select("i", parse_decimal("x").alias("d"), is_strict_int("x").alias("s")).orderBy("i").collect()
    for r, text in zip(rows, texts):
        want = _expected_decimal(text)
        if want is None:
            assert r.d is None, text
        else:
            assert r.d == want or (math.isinf(want) and math.isinf(r.d)), text
        assert r.s == _expected_int(text), text


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.integers(min_value=0, max_value=10**9), min_size=1, max_size=300), st.integers(1, 9))
def test_sequential_ids_have_no_gaps(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "line_no long").repartition(parts)
    numbered = sequential_ids(df, ["line_no"], "id", bucket_width=1 << 24)
    got = [r.id for r in numbered.orderBy("line_no").collect()]
    assert got == list(range(1, len(keys) + 1))
    assert numbered.where(F.col("id").isNull()).count() == 0

"""Hard negatives against brute force, with odd vectors. All vectors are made up for the test."""

import math

import numpy as np
import pytest

from autolake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score double"


def _usable(vector, label):
    return label is not None and vector and all(v is not None and math.isfinite(v) for v in vector)


def _brute_force(rows, anchors, positives, negatives):
    vectors = {i: [math.floor(256 * v) for v in vector] for i, vector, label, *_ in rows if _usable(vector, label)}
    labels = {i: label for i, _, label, *_ in rows}
    found = set()
    for a in anchors & set(vectors):
        scores = {i: sum(x * y for x, y in zip(vectors[a], v)) for i, v in vectors.items() if i != a and len(v) == len(vectors[a])}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in best if labels[i] == labels[a]][:positives]:
            fits = [i for i in best if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("at_once, size", [(20_000, 24), (7, 5)])
def test_hard_negatives_equal_brute_force(spark, at_once, size):
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((8, size))
    rows = [(i, (centres[i % 8] + rng.standard_normal(size) * 0.7).round(1).tolist(), int(rng.integers(4)), "x", 0.5) for i in range(400)]
    rows += [(1000 + i, rows[i][1], 1, "x", 0.5) for i in range(20)]
    rows += [(2000, None, 1, "x", 0.5), (2001, [], 1, "x", 0.5), (2002, [float("nan")] * size, 1, "x", 0.5), (2003, [None] * size, 1, "x", 0.5),
             (2004, rows[3][1], None, "x", 0.5), (2005, [0.0] * size, 2, "x", 0.5), (2006, [1e6] * size, 2, "x", 0.5), (2007, [1.0, 2.0], 1, "x", 0.5)]
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = table.where("vec_id % 10 = 0 or vec_id > 1990")
    expected = _brute_force(rows, {r[0] for r in rows if r[0] % 10 == 0 or r[0] > 1990}, 5, 10)
    found = [tuple(row) for row in hard_negatives(table, anchors, anchors_at_once=at_once).collect()]
    assert len(found) == len(expected) > 100
    assert set(found) == expected


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 0, "x", 0.5), (1, [1.0], 0, "x", 0.5)], SCHEMA)
    assert hard_negatives(table, table).count() == 0
    assert hard_negatives(table, table.limit(0)).count() == 0
    assert hard_negatives(table.limit(0), table).count() == 0

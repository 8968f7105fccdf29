"""Multi-class boosting: probabilities of one model, rows counted before fitting, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from autolake.models.boosting import SoftmaxBoosting
from autolake.models.classifiers import LABEL

VOCAB = {"sexe": ["F", "H"], LABEL: ["A", "B", "C"]}


@pytest.fixture(scope="module")
def rows(spark):
    data = spark.range(3000).select((F.col("id") % 80).cast("int").alias("age"), F.when(F.col("id") % 3 == 0, "F").otherwise("H").alias("sexe"))
    return data.withColumn(LABEL, F.when(F.col("age") > 50, "A").when(F.col("sexe") == "F", "B").otherwise("C"))


def test_learns_rules_over_numbers_and_categories(spark, rows):
    model = SoftmaxBoosting(VOCAB, ("age",), ("sexe",), rounds=30, rate=0.3).fit(rows)
    odd = spark.createDataFrame([(None, None, None), (99, "?", "A")], f"age int, sexe string, {LABEL} string")
    found = model.probabilities(rows.union(odd)).collect()
    chances = np.array([row.probabilities for row in found])
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-12) and (chances > 0).all()
    assert [VOCAB[LABEL][i] for i in chances.argmax(axis=1)] == [row.predicted for row in found]
    assert all(row.predicted == row[LABEL] for row in found[:-2])
    assert found[-1].predicted == "A"
    assert model.probabilities(rows.limit(0)).count() == 0


def test_repeated_rows_weigh_like_rows(rows):
    few = rows.limit(200)
    once = SoftmaxBoosting(VOCAB, ("age",), ("sexe",), rounds=3, least_rows=10).fit(few.unionAll(few))
    again = SoftmaxBoosting(VOCAB, ("age",), ("sexe",), rounds=3, least_rows=10).fit(few.withColumn("n", F.explode(F.array(F.lit(1), F.lit(2)))))
    assert np.array_equal(once.trees.values, again.trees.values)


def test_one_category_only(rows):
    model = SoftmaxBoosting(VOCAB, ("age",), ("sexe",), rounds=2).fit(rows.where("age > 50"))
    assert {row.predicted for row in model.probabilities(rows).select("predicted").distinct().collect()} == {"A"}

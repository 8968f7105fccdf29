"""The kernel classifier: categories that no plane parts, and a fit of few passes that ends at the least loss."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from autolake.models import classifiers

VOCAB = {"sexe": ["F", "H"], "situationfamiliale": ["En Couple", "Seul(e)"], "vehicle_category": ["Berline de Luxe", "Citadine", "Familiale"]}


@pytest.fixture(scope="module")
def train(spark):
    """Clients made up for the test: the youngest and the oldest share a category. Every client comes twice."""
    category = F.when(F.abs(F.col("age") - 50) > 15, "Citadine").when(F.col("taux") > 600, "Berline de Luxe").otherwise("Familiale")
    rows = spark.range(1200).select(
        (18 + F.col("id") % 65).cast("int").alias("age"), (F.col("id") * 37 % 1000).cast("double").alias("taux"),
        (F.col("id") % 4).cast("int").alias("nbenfantsacharge"), F.when(F.col("id") % 2 == 0, "F").otherwise("H").alias("sexe"),
        F.when(F.col("id") % 3 == 0, "Seul(e)").otherwise("En Couple").alias("situationfamiliale"),
    ).withColumn("vehicle_category", category)
    return rows.unionByName(rows)


@pytest.fixture(scope="module")
def fitted(spark, train):
    spark.sparkContext.setJobGroup("kernel svm", "fit")
    model = classifiers.KernelSvm(VOCAB).fit(train)
    spark.sparkContext.setJobGroup("other", "")
    return model, len(spark.sparkContext.statusTracker().getJobIdsForGroup("kernel svm"))


def test_categories_that_no_plane_parts_are_told_apart(fitted, train):
    found = fitted[0].predict(train)
    assert found.columns == [*train.columns, "predicted"] and found.count() == 2400
    assert found.where("predicted = vehicle_category").count() > 0.93 * 2400


def test_a_fit_takes_few_passes_and_ends_at_the_least_loss(fitted, train):
    model, jobs = fitted
    assert jobs < 60
    rows = model.prep.transform(train).select(vector_to_array("__x").alias("x"), "label").toPandas()
    w, b = classifiers.fourier_features(len(rows["x"][0]), model.dim_out, model.gamma, model.seed)
    z = np.hstack([np.cos(np.stack(rows["x"]) @ w + b) * np.sqrt(2 / model.dim_out), np.ones((len(rows), 1))])
    penalty = model.reg * z.var(axis=0)
    side = np.where(rows["label"].to_numpy()[:, None] == np.arange(3), 1, -1)

    def loss(weights):
        return (np.maximum(1 - side * (z @ weights.T), 0) ** 2).mean(axis=0) / 2 + (penalty * weights**2).sum(axis=1) / 2

    least = loss(model.weights)
    draw = np.random.default_rng(1)
    for size in (1e-3, 1e-2, 1e-1):
        for _ in range(20):
            step = draw.normal(size=model.weights.shape) * size
            assert (loss(model.weights + step) > least * (1 - 1e-4)).all()

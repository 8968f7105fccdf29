"""Invariants of the segmentation, the split and the classifiers, on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from autolake.functions.recode import CATEGORIES
from autolake.models import features
from autolake.plans import training


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return training.category_data(spark, sf_small)


def test_kmeans_rows_are_nearest_to_their_own_centroid(data):
    pdf = data.clustered.select("cluster", *data.z_cols).toPandas()
    assert sorted(pdf["cluster"].unique()) == [0, 1, 2, 3]
    x = pdf[data.z_cols].to_numpy()
    centroids = np.vstack([x[pdf["cluster"].to_numpy() == k].mean(axis=0) for k in range(4)])
    d = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), pdf["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)


def test_standardized_columns_have_zero_mean_unit_deviation(spark, sf_small):
    z = training.run_standardized_features(spark, sf_small).toPandas()
    for c in ["z_puissance", "z_nbportes", "z_prix", "z_age", "z_nbenfantsacharge"]:
        col = z[c].dropna()
        if len(col):
            assert abs(col.mean()) < 1e-9 and abs(col.std(ddof=1) - 1) < 1e-9


def test_pca_matches_numpy(spark, sf_small, data):
    got = training.run_pca_projection(spark, sf_small).toPandas()
    x = data.z_rows.select(*data.z_cols).toPandas().to_numpy()
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(values)[::-1][:2]
    axes = vectors[:, order]
    for j in range(2):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] *= -1
    proj = x @ axes
    assert np.allclose(np.sort(got["pc1"].to_numpy()), np.sort(proj[:, 0]), atol=1e-8)
    assert np.allclose(np.sort(got["pc2"].to_numpy()), np.sort(proj[:, 1]), atol=1e-8)


def test_profile_naming(data):
    prof = data.profile.toPandas()
    assert prof["rows"].sum() == data.clustered.count()
    lux = prof.loc[prof["mean_prix"].idxmax()]
    assert lux["vehicle_category"] == "Berline de Luxe"
    rest = prof[prof["cluster"] != lux["cluster"]]
    assert rest.loc[rest["mean_nbenfantsacharge"].idxmax(), "vehicle_category"] == "Familiale"
    assert sorted(prof["vehicle_category"]) == ["Berline de Luxe", "Citadine", "Citadine", "Familiale"]


def test_labelled_rows_per_client(data):
    labelled = data.labelled
    per_doc = labelled.groupBy("doc_id").count()
    view_rows = data.view.groupBy(F.col("clients_immatriculation").alias("immatriculation")).count().withColumnRenamed("count", "r")
    expected = data.clean.join(view_rows, "immatriculation", "left").select(
        "doc_id", F.greatest(F.coalesce("r", F.lit(0)), F.lit(1)).alias("want"))
    joined = expected.groupBy("doc_id").agg(F.sum("want").alias("want")).join(per_doc, "doc_id")
    assert joined.where(F.col("want") != F.col("count")).count() == 0
    assert labelled.select("vehicle_category").distinct().where(
        F.col("vehicle_category").isNotNull() & ~F.col("vehicle_category").isin(*CATEGORIES)).count() == 0


def test_split_is_exact_and_repeatable(spark, sf_small, data):
    split = data.split
    n = split.count()
    assert split.where(F.col("split") == "train").count() == math.floor(0.7 * n)
    again = training.split_rows(data.labelled)
    a = sorted(tuple(r) for r in split.select("doc_id", "vehicle_category", "split").collect())
    b = sorted(tuple(r) for r in again.select("doc_id", "vehicle_category", "split").collect())
    assert a == b


def test_forest_beats_majority_and_importances_sum_to_one(spark, sf_small):
    from autolake.models.evaluation import accuracy_and_majority

    scored = training.run_train_category_model(spark, sf_small)
    stats = accuracy_and_majority(scored).first()
    assert stats.accuracy > stats.majority_share
    imp = training.run_forest_feature_importance(spark, sf_small).toPandas()
    assert len(imp) == 6 and (imp["importance"] >= 0).all() and abs(imp["importance"].sum() - 1) < 1e-6
    cm = training.run_holdout_confusion_matrix(spark, sf_small).toPandas()
    assert len(cm) == 9 and cm["n"].sum() == scored.count()


def test_saved_forest_reloads_with_same_predictions(spark, sf_small, data):
    from pyspark.ml import PipelineModel

    model = training.forest_model(data)
    path = f"{data.folder}/{training.FOREST}/pipeline"
    reloaded = PipelineModel.load(path)
    a = sorted(tuple(r) for r in training.predictions(model, data.test).collect())
    b = sorted(tuple(r) for r in training.predictions(reloaded, data.test).collect())
    assert a == b
    nodes = training.run_forest_tree_nodes(spark, sf_small)
    assert nodes.where(F.col("node") == 0).count() == 1


def test_boosted_probabilities(spark, sf_small):
    probs = training.run_class_probabilities(spark, sf_small).toPandas()
    grouped = probs.groupby("doc_id")
    assert (grouped.size() == 3).all()
    assert np.allclose(grouped["p"].sum().to_numpy(), 1.0, atol=1e-6)
    assert (grouped["above_half"].sum() <= 1).all()
    assert ((probs["p"] >= 0) & (probs["p"] <= 1)).all()


def test_vocabulary_is_code_point_ordered(spark, sf_small):
    vocab = features.vocabulary_lists(training.run_category_vocabulary(spark, sf_small))
    assert vocab["vehicle_category"] == ["Berline de Luxe", "Citadine", "Familiale"]
    for values in vocab.values():
        assert values == sorted(values)


def test_model_comparison_report_laws(spark, sf_small):
    report = training.run_model_comparison_report(spark, sf_small).toPandas()
    assert len(report) == 10
    majority = report[report["metric"] == "majority_share"]["value"]
    assert majority.nunique() == 1
    acc = report[report["metric"] == "accuracy"].set_index("model")["value"]
    assert sorted(acc.index) == ["boosted", "forest", "forest_five", "svm", "tree"]
    assert ((acc >= 0) & (acc <= 1)).all() and (acc > majority.iloc[0]).all()


def test_refinement_moves_rows_to_their_nearest_mean(spark):
    from autolake.models.segments import refine_to_fixed_point

    # four points on a line, deliberately mis-assigned: 0 and 10 share a cluster, 1 and 11 share the other
    rows = [(0.0, 0), (1.0, 1), (10.0, 0), (11.0, 1)]
    df = spark.createDataFrame(rows, "z double, cluster int")
    out = sorted((r.z, r.cluster) for r in refine_to_fixed_point(df, ["z"]).collect())
    clusters = [c for _, c in out]
    assert clusters[0] == clusters[1] and clusters[2] == clusters[3] and clusters[0] != clusters[2]


def test_forest_fits_on_a_bounded_share_of_many_rows(spark):
    rows = spark.range(20_000).selectExpr("cast(id as string) as doc_id")
    assert training.fitting_rows(rows, 20_000).count() == 20_000
    drawn = training.fitting_rows(rows, 2_000)
    assert 1_700 < drawn.count() < 2_300
    assert drawn.exceptAll(training.fitting_rows(rows, 2_000)).isEmpty()
    assert training.fitting_rows(rows.limit(0), 10).count() == 0

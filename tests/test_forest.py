"""The category forest: trees that grow side by side on counted rows."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from autolake.models import evaluation, forest
from autolake.models.forest import grown_forest
from autolake.plans import training

VOCAB = {"sexe": ["F", "H"], "vehicle_category": ["Berline de Luxe", "Citadine", "Familiale"]}


@pytest.fixture(scope="module")
def rows(spark):
    """Clients made up for the test: men over 40 drive luxury cars, other men small ones, women family cars."""
    age, man = F.col("id") % 60 + 18, F.col("id") % 7 < 3
    category = F.when(~man, "Familiale").when(age > 40, "Berline de Luxe").otherwise("Citadine")
    return spark.range(6_000).select(age.alias("age"), F.when(man, "H").otherwise("F").alias("sexe"), category.alias("vehicle_category"))


def test_all_trees_grow_side_by_side(spark, rows):
    groups = set()
    grown = grown_forest(rows, VOCAB, ("age",), ("sexe",), trees=45)
    nodes = grown.stages[-1].nodes
    for row in nodes.withColumn("task", F.spark_partition_id()).select("task", "tree").distinct().collect():
        groups.add((row.task, row.tree))
    assert len(groups) == 45 and len({task for task, _ in groups}) > 1


def test_trees_find_the_rule_and_keep_it_when_saved(spark, rows):
    grown = grown_forest(rows, VOCAB, ("age",), ("sexe",), trees=12)
    path = tempfile.mkdtemp(prefix="autolake-forest-")
    grown.write().overwrite().save(path)
    model = PipelineModel.load(path)
    assert model.transform(rows).where("predicted <> vehicle_category").count() == 0
    assert grown.transform(rows).select("votes").exceptAll(model.transform(rows).select("votes")).isEmpty()
    assert np.isclose(model.stages[-1].importances().sum(), 1)
    nodes = evaluation.tree_nodes(model.stages[-1]).toPandas()
    assert set(nodes["threshold"].dropna()) == {40.0}
    assert nodes["left_categories"].dropna().map(list).tolist() in ([[0.0]], [[0.0], [0.0]])
    leaves = nodes[nodes["left"] < 0]
    assert (leaves["impurity"] == 0).all() and len(nodes) == 2 * len(leaves) - 1


def test_depth_bounds_the_trees_and_unknown_values_are_scored(spark, rows):
    stump = grown_forest(rows, VOCAB, ("age",), ("sexe",), trees=3, depth=1)
    assert stump.stages[-1].nodes.groupBy("tree").count().where("count <> 3").isEmpty()
    odd = spark.createDataFrame([(30, "?"), (None, None)], "age long, sexe string")
    assert {row.predicted for row in stump.transform(odd).collect()} <= set(VOCAB["vehicle_category"])


def test_test_rows_are_scored_once(monkeypatch):
    scored = []
    rows = SimpleNamespace(select=lambda *columns: rows)
    model = SimpleNamespace(transform=lambda tested: scored.append(tested) or tested)
    data = SimpleNamespace(fitted={}, test=rows)

    def fitted(data):
        # The first call fits the forest and reports on its test rows.
        if "forest" not in data.fitted:
            data.fitted["forest"] = model
            training.forest_test_rows(data)
        return model

    monkeypatch.setattr(training, "forest_model", fitted)
    monkeypatch.setattr(training, "cut_lineage", lambda df: df)
    training.forest_test_rows(data)
    assert len(scored) == 1


def test_cuts_between_filled_bins_are_the_best_of_all():
    draw = np.random.default_rng(5)
    node, bins, labels = (draw.integers(0, size, 300) for size in (12, 64, 3))
    weights = draw.integers(1, 5, 300).astype(float)
    totals = np.bincount(node * 3 + labels, weights, 36).reshape(-1, 3)
    gains, cuts = forest._best_cut(node, bins, labels, weights, totals)
    impurity = lambda counts: counts.sum() - (counts**2).sum() / max(counts.sum(), 1)
    for which, total in enumerate(totals):
        left = [np.bincount(labels[own], weights[own], 3) for own in ((node == which) & (bins <= cut) for cut in range(64))]
        falls = [(impurity(total) - impurity(side) - impurity(total - side)) / total.sum() for side in left]
        assert np.isclose(gains[which], max(falls)) and np.isclose(falls[cuts[which]], max(falls))

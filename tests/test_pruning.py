"""Cost-complexity pruning: steps worked out by hand, folds by client, and the saved tree."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from autolake.models import classifiers, pruning

VOCAB = {"sexe": ["F", "H"], "situationfamiliale": ["Seul(e)"], "deuxiemevoiture": ["false", "true"], classifiers.LABEL: ["A", "B"]}


def _tree():
    """Root 0 splits into leaf 1 and node 2; node 2 into leaf 3 and node 4; node 4 into leaves 5 and 6."""
    children = [(1, 2), None, (3, 4), None, (5, 6), None, None]
    return pruning.CountedTree(children, np.array([[50, 5], [2, 30], [6, 4], [3, 7]]))


def test_steps_worked_out_by_hand():
    tree = _tree()
    # Wrong rows: the root has 46 of category B. Node 4 as a leaf has 9, its leaves 4 + 3. Node 2 has 11.
    assert tree.wrong == [46, 5, 11, 2, 9, 4, 3]
    # Cutting node 4 costs (9 - 7) / 46, node 2 (11 - 9) / (2 * 46), so node 2 goes first and takes node 4 along.
    steps = tree.path(Fraction(0))
    assert [(cost, tree.branches(cut).get(0, (0, 46))) for cost, cut in steps] == [
        (Fraction(0), (3, 14)), (Fraction(1, 46), (1, 16)), (Fraction(30, 46), (0, 46))]
    assert tree.ends(steps[1][1]) == [1, 2, 2, 2]
    assert tree.wrong_rows(steps[1][1], np.array([[1, 2], [3, 0], [1, 1], [0, 4]])) == 2 + 3 + 1


def test_trees_without_splits_or_errors():
    assert len(pruning.CountedTree([None], np.array([[3, 4]])).path(Fraction(0))) == 1
    pure = pruning.CountedTree([(1, 2), None, None], np.array([[3, 0], [4, 0]]))
    assert [len(pure.branches(cut)) for _, cut in pure.path(Fraction(0))] == [0]


@pytest.fixture(scope="module")
def clients(spark):
    rows = spark.range(900).withColumn("doc_id", (F.col("id") % 300).cast("string"))
    noisy = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    return rows.select(
        "doc_id", (F.col("doc_id").cast("int") % 60).alias("age"), F.lit(1.0).alias("taux"), F.lit(0).alias("nbenfantsacharge"),
        F.lit("F").alias("sexe"), F.lit("Seul(e)").alias("situationfamiliale"), F.lit("true").alias("deuxiemevoiture"),
    ).withColumn(classifiers.LABEL, F.when((F.col("age") < 30) != noisy, "A").otherwise("B"))


def test_rows_of_a_client_share_a_fold(clients):
    folds = clients.select("doc_id", pruning.client_fold(10, 1).alias("fold")).distinct()
    assert folds.count() == 300
    assert folds.select("fold").distinct().count() == 10


def test_pruned_tree_and_its_path(spark, clients, scratch):
    pruned, tree = pruning.fit_pruned_tree(clients, VOCAB)
    path = pruning.pruning_path(clients, VOCAB, tree, folds=3).collect()
    assert [row.splits for row in path][-1] == 0 and len(path) > 1
    assert path[-1].relative_error == 1
    for larger, smaller in zip(path, path[1:]):
        rise = (smaller.relative_error - larger.relative_error) / (larger.splits - smaller.splits)
        assert smaller.complexity == pytest.approx(rise) and smaller.complexity > larger.complexity
    scored = pruned.predict(clients)
    wrong = scored.where(F.col("predicted") != F.col(classifiers.LABEL)).count()
    assert wrong == pytest.approx(path[0].relative_error * tree.wrong[0])
    pruned.save(spark, f"{scratch}/pruned")
    again = pruning.PrunedTree.load(spark, f"{scratch}/pruned").predict(clients)
    assert again.exceptAll(scored).count() == 0


def test_folds_without_rows(clients):
    one_client = clients.where("doc_id = '1'")
    wrong, sizes = pruning.cross_validated_errors(one_client, VOCAB, [Fraction(0)], folds=3)
    assert wrong.sum() == 0 and sizes.sum() == 0

"""Classification trees pruned by cost and complexity, and their cross-validated errors.

A tree is grown in full first. Pruning then removes its weakest branch again and again: the one whose
removal adds the fewest wrong training rows per split. Costs are exact fractions of the root's wrong rows,
so that branches of equal cost always fall together.

Only counts leave the cluster: for every leaf, the rows of each category that end there. From them the error of
every smaller tree follows without another pass over the rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.models import classifiers

#: Steps that cost this much or less are always taken.
COMPLEXITY = 0.005
LEAF = "leaf"


class CountedTree:
    """The shape of a fitted tree with the rows of each category per node; nodes are numbered from the root, left first."""

    def __init__(self, children: list[tuple[int, int] | None], leaf_counts: np.ndarray):
        self.children = children
        self.leaves = [node for node, below in enumerate(children) if below is None]
        self.counts = np.zeros((len(children), leaf_counts.shape[1]), np.int64)
        self.counts[self.leaves] = leaf_counts
        for node in reversed(range(len(children))):
            if children[node]:
                self.counts[node] = self.counts[list(children[node])].sum(axis=0)
        self.category = self.counts.argmax(axis=1)
        self.wrong = (self.counts.sum(axis=1) - self.counts.max(axis=1)).tolist()

    def branches(self, cut: set[int]) -> dict[int, tuple[int, int]]:
        """Splits and wrong rows below every node that is left when the nodes in ``cut`` are leaves."""
        below: dict[int, tuple[int, int]] = {}

        def add(node: int) -> tuple[int, int]:
            if node in cut or self.children[node] is None:
                return 0, self.wrong[node]
            (a, wrong_a), (b, wrong_b) = map(add, self.children[node])
            below[node] = a + b + 1, wrong_a + wrong_b
            return below[node]

        add(0)
        return below

    def pruned(self, cut: set[int], complexity: Fraction) -> set[int]:
        """Nodes that are leaves after all steps that cost at most ``complexity``."""
        cut = set(cut)
        while costs := self.step_costs(cut):
            weakest = min(costs.values())
            if weakest > complexity:
                break
            cut |= {node for node, cost in costs.items() if cost == weakest}
        return cut

    def step_costs(self, cut: set[int]) -> dict[int, Fraction]:
        """Rise of the relative error per split removed, for every branch."""
        root = max(1, self.wrong[0])
        return {node: Fraction(self.wrong[node] - wrong, splits * root) for node, (splits, wrong) in self.branches(cut).items()}

    def path(self, complexity: Fraction) -> list[tuple[Fraction, set[int]]]:
        """Trees from the one left at ``complexity`` to the root, each with the cost of the step that leads to it."""
        steps = [(complexity, self.pruned(set(), complexity))]
        while costs := self.step_costs(steps[-1][1]):
            weakest = min(costs.values())
            steps.append((weakest, self.pruned(steps[-1][1], weakest)))
        return steps

    def ends(self, cut: set[int]) -> list[int]:
        """For every leaf of the full tree, the node where its rows end once the nodes in ``cut`` are leaves."""
        found: list[int] = []

        def add(node: int, end: int | None) -> None:
            end = node if end is None and node in cut else end
            if self.children[node] is None:
                found.append(node if end is None else end)
            else:
                for child in self.children[node]:
                    add(child, end)

        add(0, None)
        return found

    def wrong_rows(self, cut: set[int], leaf_counts: np.ndarray) -> int:
        """Rows among ``leaf_counts`` (per leaf and category) that the pruned tree puts in another category."""
        right = leaf_counts[np.arange(len(self.leaves)), self.category[self.ends(cut)]]
        return int(leaf_counts.sum() - right.sum())


def _shape(model: PipelineModel) -> list[tuple[int, int] | None]:
    """Children of every node of the fitted tree."""
    children: list[tuple[int, int] | None] = []

    def add(node) -> int:
        at = len(children)
        children.append(None)
        if node.getClass().getSimpleName() == "InternalNode":
            left = add(node.leftChild())
            children[at] = left, add(node.rightChild())
        return at

    tree = next(stage for stage in model.stages if hasattr(stage, "depth"))
    add(tree._java_obj.rootNode())
    return children


def _leaf_counts(model: PipelineModel, rows: DataFrame, part, leaves: int, categories: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows per leaf and category, apart for those where the condition ``part`` holds and the others."""
    counts = np.zeros((2, leaves, categories), np.int64)
    found = model.transform(rows).groupBy(part.alias("part"), LEAF, classifiers.LABEL_INDEX).count()
    for row in found.collect():
        counts[int(row["part"]), int(row[LEAF]), int(row[classifiers.LABEL_INDEX])] = row["count"]
    return counts[1], counts[0]


def grown_tree(train: DataFrame, vocab: dict, seed: int, held_out=None) -> tuple[PipelineModel, CountedTree, np.ndarray]:
    """A full tree fitted on the rows outside the condition ``held_out``, and the counts of those inside."""
    held_out = F.lit(False) if held_out is None else held_out
    pipeline = classifiers.tree_pipeline(vocab, min_info_gain=0.0, seed=seed)
    pipeline.getStages()[-2].setLeafCol(LEAF)
    model = pipeline.fit(train.where(~held_out))
    children = _shape(model)
    inside, outside = _leaf_counts(model, train, held_out, children.count(None), len(vocab[classifiers.LABEL]))
    return model, CountedTree(children, outside), inside


def client_fold(folds: int, seed: int, client: str = "doc_id"):
    """Number of the fold that all rows of a client fall in."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(client)), F.lit(folds))


def cross_validated_errors(
    train: DataFrame, vocab: dict, complexities: Iterable[Fraction], folds: int = 10, seed: int = 123, client: str = "doc_id",
) -> tuple[np.ndarray, np.ndarray]:
    """Wrong rows of every fold (rows) at each complexity (columns), and the number of rows of each fold.

    A fold's tree is grown and pruned on the other folds. All rows of a ``client`` share a fold, so copies of a
    client never stand on both sides. Empty folds, and folds that hold all rows, count no row.
    """
    complexities = list(complexities)
    sizes = {row["fold"]: row["count"] for row in train.groupBy(client_fold(folds, seed, client).alias("fold")).count().collect()}

    def errors(fold: int) -> list[int]:
        if sizes.get(fold, 0) in (0, sum(sizes.values())):
            sizes[fold] = 0
            return [0] * len(complexities)
        _, tree, held_out = grown_tree(train, vocab, seed, client_fold(folds, seed, client) == fold)
        return [tree.wrong_rows(tree.pruned(set(), complexity), held_out) for complexity in complexities]

    with ThreadPoolExecutor(max_workers=4) as pool:
        wrong = list(pool.map(errors, range(folds)))
    return np.array(wrong).reshape(folds, len(complexities)), np.array([sizes.get(fold, 0) for fold in range(folds)])


@dataclass
class PrunedTree:
    """A full tree with the category that each of its leaves has after pruning."""

    model: PipelineModel
    categories: list[str]

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the column ``predicted``."""
        names = F.array(*[F.lit(name) for name in self.categories])
        found = self.model.transform(rows).withColumn("predicted", F.get(names, F.col(LEAF).cast("int")))
        return found.select(*[c for c in rows.columns if c != "predicted"], "predicted")

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(posixpath.join(path, "tree"))
        leaves = spark.createDataFrame(list(enumerate(self.categories)), "leaf int, category string")
        leaves.write.mode("overwrite").parquet(posixpath.join(path, "leaves"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrunedTree:
        leaves = spark.read.parquet(posixpath.join(path, "leaves")).orderBy("leaf").collect()
        return cls(PipelineModel.load(posixpath.join(path, "tree")), [row.category for row in leaves])


def fit_pruned_tree(train: DataFrame, vocab: dict, complexity: float = COMPLEXITY, seed: int = 123) -> tuple[PrunedTree, CountedTree]:
    """The tree that is left after all steps of at most ``complexity``, and the counts of the full tree."""
    model, tree, _ = grown_tree(train, vocab, seed)
    ends = tree.ends(tree.pruned(set(), Fraction(str(complexity))))
    return PrunedTree(model, [vocab[classifiers.LABEL][tree.category[node]] for node in ends]), tree


def pruning_path(train: DataFrame, vocab: dict, tree: CountedTree, complexity: float = COMPLEXITY, folds: int = 10, seed: int = 123) -> DataFrame:
    """One row per tree between the one left at ``complexity`` and the root.

    ``relative_error`` and ``cv_error`` are wrong rows as a share of those that the root has wrong: of the training
    rows, and of the held-out rows in cross-validation at the tree's complexity. A root without wrong rows has
    a relative error of 1 and no cross-validated error.
    """
    steps = tree.path(Fraction(str(complexity)))
    wrong, _ = cross_validated_errors(train, vocab, [cost for cost, _ in steps], folds, seed)
    root = tree.wrong[0]
    rows = []
    for (cost, cut), errors in zip(steps, wrong.sum(axis=0).tolist(), strict=True):
        splits, left = tree.branches(cut).get(0, (0, root))
        rows.append((splits, float(cost), left / root if root else 1.0, errors / root if root else None))
    return train.sparkSession.createDataFrame(rows, "splits int, complexity double, relative_error double, cv_error double")

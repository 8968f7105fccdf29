"""Boosted trees for several categories at once, on the gradients of the softmax loss.

Every round adds one small tree per category, and all of them share the scores of the rounds before. So the
probabilities are those of one model, and sum to one by themselves.

Rows are counted first: clients with equal binned features make up one cell with a count per category. The
number of cells is bounded by the bins, not by the rows, so the rounds cost the same at any size of the training
data. Cells stay spread over the cluster; only sums per bin come back from each pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolake.models.classifiers import LABEL
from autolake.session import compute_partitions, cut_lineage

#: Bins of a number, at most.
BINS = 64
#: Cells in one partition, about.
CELLS = 20_000
#: Rounds after which the scores of all cells are saved.
SAVED_ROUNDS = 25


@dataclass
class _Trees:
    """Complete trees of a fixed depth, by round and category: nodes go right above ``cut`` in ``feature``."""

    depth: int
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, rounds: int, categories: int, depth: int) -> _Trees:
        inner = (rounds, categories, 2**depth - 1)
        return cls(depth, np.zeros(inner, np.int64), np.full(inner, BINS + 1), np.zeros((rounds, categories, 2**depth)))

    def node(self, bins: np.ndarray, turn: int, category: int, depth: int) -> np.ndarray:
        """Place of every row among the nodes at ``depth`` of one tree."""
        at, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for level in range(depth):
            node = 2**level - 1 + at
            at = 2 * at + (bins[rows, self.features[turn, category, node]] > self.cuts[turn, category, node])
        return at

    def scores(self, bins: np.ndarray, turns: range) -> np.ndarray:
        """Sum of the trees of ``turns`` for every row and category."""
        total = np.zeros((len(bins), self.values.shape[1]))
        for turn in turns:
            for category in range(total.shape[1]):
                total[:, category] += self.values[turn, category, self.node(bins, turn, category, self.depth)]
        return total


def _softmax(scores: np.ndarray) -> np.ndarray:
    likely = np.exp(scores - scores.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def edges_below(value: Column, edges: list[float]) -> Column:
    """How many of the ``edges`` a value exceeds; none for a missing value."""
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: value > edge)) if edges else F.lit(0)


@dataclass
class SoftmaxBoosting:
    """Boosted trees over ``numeric`` and ``categorical`` columns; values unknown to ``vocab`` count as none of the known ones."""

    vocab: dict
    numeric: tuple
    categorical: tuple
    rounds: int = 100
    depth: int = 3
    rate: float = 0.05
    least_rows: int = 10
    edges: dict = field(default_factory=dict)
    trees: _Trees | None = None
    start: np.ndarray | None = None

    def _bins(self) -> Column:
        """Bins of a row's features: one per number, and 0 or 1 for every value of a category."""
        numbers = [edges_below(F.col(c), self.edges[c]) for c in self.numeric]
        values = [F.coalesce((F.col(c) == value).cast("int"), F.lit(0)) for c in self.categorical for value in self.vocab[c]]
        return F.array(*numbers, *values)

    def fit(self, train: DataFrame) -> SoftmaxBoosting:
        labels = self.vocab[LABEL]
        shares = [i / BINS for i in range(1, BINS)]
        found = train.select(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias(c) for c in self.numeric]).first()
        self.edges = {c: sorted(set(found[c] or [])) for c in self.numeric}
        counts = [F.count_if(F.col(LABEL) == label).cast("double") for label in labels]
        cells = train.groupBy(self._bins().alias("bins")).agg(F.array(*counts).alias("counts"))
        cells = cut_lineage(cells.withColumn("scores", F.array(*[F.lit(0.0)] * len(labels))))
        parts = min(compute_partitions(train.sparkSession), 1 + cells.count() // CELLS)
        totals = np.array(cells.select(*[F.sum(F.get("counts", i)) for i in range(len(labels))]).first(), np.float64)
        self.start = np.log((np.nan_to_num(totals) + 1) / (np.nansum(totals) + len(labels)))
        self.trees = _Trees.empty(self.rounds, len(labels), self.depth)
        saved = 0
        cells = cut_lineage(cells.repartition(parts))
        for turn in range(self.rounds):
            if turn - saved == SAVED_ROUNDS:
                cells, saved = cut_lineage(self._scored(cells, range(saved, turn))), turn
            for level in range(self.depth):
                self._grow(cells, range(saved, turn), turn, level)
        return self

    def _scored(self, cells: DataFrame, turns: range) -> DataFrame:
        """``cells`` with the trees of ``turns`` added to their scores."""
        trees = self.trees

        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                scores = np.stack(frame["scores"]) + trees.scores(np.stack(frame["bins"]), turns)
                yield frame.assign(scores=list(scores))

        return cells.mapInPandas(add, cells.schema)

    def _grow(self, cells: DataFrame, turns: range, turn: int, level: int) -> None:
        """Split the nodes at ``level`` of this round's trees where the loss falls most."""
        trees, start, width = self.trees, self.start, 2**level
        features = len(self.numeric) + sum(len(self.vocab[c]) for c in self.categorical)
        categories = len(self.vocab[LABEL])

        def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros((categories, 3, width * features * BINS))
            for frame in frames:
                bins, counts = np.stack(frame["bins"]), np.stack(frame["counts"])
                chance = _softmax(start + np.stack(frame["scores"]) + trees.scores(bins, turns))
                rows = counts.sum(axis=1)
                for category in range(categories):
                    p = chance[:, category]
                    parts = counts[:, category] - rows * p, rows * p * (1 - p), rows
                    node = trees.node(bins, turn, category, level)
                    places = ((node[:, None] * features + np.arange(features)) * BINS + bins).ravel()
                    for i, part in enumerate(parts):
                        sums[category, i] += np.bincount(places, np.repeat(part, features), sums.shape[2])
            yield pd.DataFrame({"sums": [sums.ravel()]})

        found = cells.mapInPandas(add_up, "sums array<double>").collect()
        sums = np.sum([row.sums for row in found], axis=0).reshape(categories, 3, width, features, BINS)
        gradient, weight, rows = np.moveaxis(sums.cumsum(axis=-1), 1, 0)
        left = gradient, weight, rows
        whole = [part[:, :, :1, -1:] for part in left]
        right = [part - side for part, side in zip(whole, left, strict=True)]
        gain = sum(g * g / (w + 1) for g, w, _ in (left, right)) - whole[0] ** 2 / (whole[1] + 1)
        allowed = (left[2] >= self.least_rows) & (right[2] >= self.least_rows) & (gain > 1e-9)
        best = np.where(allowed, gain, -1).reshape(categories, width, -1)
        feature, cut = np.divmod(best.argmax(axis=-1), BINS)
        splits = best.max(axis=-1) > 0
        nodes = slice(width - 1, 2 * width - 1)
        trees.features[turn, :, nodes] = np.where(splits, feature, 0)
        trees.cuts[turn, :, nodes] = np.where(splits, cut, BINS + 1)
        if level == self.depth - 1:
            at = *np.indices(feature.shape), feature, cut
            for side, (g, w, _) in enumerate((left, right)):
                # Without a split, all rows of a node go left.
                g_side, w_side = (np.where(splits, part[at], all_[:, :, 0, 0] * (side == 0)) for part, all_ in ((g, whole[0]), (w, whole[1])))
                trees.values[turn, :, side::2] = self.rate * g_side / (w_side + 1)

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probabilities``, in the order of the vocabulary's categories, and ``predicted``, the likeliest category."""
        trees, start = self.trees, self.start

        @F.pandas_udf("array<double>")
        def chances(bins: pd.Series) -> pd.Series:
            if not len(bins):
                return pd.Series([], dtype=object)
            return pd.Series(list(_softmax(start + trees.scores(np.stack(bins), range(len(trees.values))))))

        found = rows.withColumn("probabilities", chances(self._bins()))
        names = F.array(*map(F.lit, self.vocab[LABEL]))
        return found.withColumn("predicted", F.get(names, (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int")))

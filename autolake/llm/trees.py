"""Fitted tree ensembles as plain arrays, so that tasks can score rows without a JVM model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees in one node table: inner nodes send a row left when its feature is at most the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_model(cls, model) -> "TreeEnsemble":
        """Read the trees of a fitted gradient-boosted classifier."""
        rows: list[list[float]] = []

        def add(node) -> int:
            at = len(rows)
            rows.append([-1, 0.0, at, at, node.prediction()])
            if node.getClass().getSimpleName() == "InternalNode":
                split = node.split()
                rows[at][:2] = [split.featureIndex(), split.threshold()]
                rows[at][2] = add(node.leftChild())
                rows[at][3] = add(node.rightChild())
            return at

        roots = [add(tree._java_obj.rootNode()) for tree in model.trees]
        table = np.array(rows, dtype=np.float64)
        return cls(
            table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64), table[:, 3].astype(np.int64),
            table[:, 4], np.array(roots), np.array(model.treeWeights, dtype=np.float64),
        )

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Weighted sum of the trees' predictions for each row of features."""
        total = np.zeros(len(rows))
        index = np.arange(len(rows))
        for root, weight in zip(self.roots, self.weights, strict=True):
            at = np.full(len(rows), root)
            while (self.feature[at] >= 0).any():
                inner = self.feature[at] >= 0
                goes_left = rows[index, np.maximum(self.feature[at], 0)] <= self.threshold[at]
                at = np.where(inner, np.where(goes_left, self.left[at], self.right[at]), at)
            total += weight * self.value[at]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 under the ensemble's logistic loss."""
        return 1.0 / (1.0 + np.exp(-2.0 * np.clip(self.margin(rows), -30, 30)))

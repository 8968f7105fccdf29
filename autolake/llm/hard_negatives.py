"""Hard negatives for contrastive training: rows of another label that score a set share of a positive.

Scores are inner products of vectors in fixed point, so they are whole numbers and equal everywhere.
Before any score is worked out, it is bounded from summaries: each vector is cut into segments, of
which only the mean and the deviation are looked at. The product of two means, plus or minus the
product of the deviations, bounds what a segment adds. Rows that can't reach an anchor's range with a few
segments are out; the rest is bounded again with more segments, and what is left is scored exactly.

Anchors are taken in blocks of bounded size, each of which meets every row. What a partition keeps per
anchor is bounded as well, and a first look at a part of the rows tells which scores are worth sending on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolake.llm.tables import saved

#: Vector components count in units of one over this.
FIXED_POINT = 256
#: Segments per vector at each level of refinement.
SEGMENTS = (4, 16)
#: Anchors that one pass over the rows serves.
ANCHORS_AT_ONCE = 20_000
#: One row in so many takes part in the first look.
FIRST_LOOK = 16

_CELLS = 2_000_000
_FOUND = "anchor long, place int, score long, id long"


def _summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each segment, times the root of its length, and the length of what deviates from it."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    lengths = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / np.sqrt(lengths)
    squares = np.add.reduceat(vectors * vectors, edges[:-1], axis=1)
    return means, np.sqrt(np.maximum(squares - means * means, 0))


@dataclass
class _Anchors:
    """Anchors of one vector length, with the ranges of scores that are looked for, one column per place."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __post_init__(self):
        self.summaries = [_summary(self.vectors.astype(np.float64), n) for n in SEGMENTS]

    def candidates(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool) -> tuple[np.ndarray, ...]:
        """Rows and anchors that no bound keeps apart, and their exact scores."""
        real = vectors.astype(np.float64)
        rows, cols = np.arange(len(ids)), np.arange(len(self.ids))
        low, high = self.low.min(axis=1), self.high.max(axis=1)
        open_ = (labels[:, None] == self.labels) == same_label
        open_ &= ids[:, None] != self.ids
        for segments, (means, spreads) in zip(SEGMENTS, self.summaries, strict=True):
            keep_rows, keep_cols = open_.any(axis=1), open_.any(axis=0)
            rows, cols, open_ = rows[keep_rows], cols[keep_cols], open_[np.ix_(keep_rows, keep_cols)]
            own_means, own_spreads = _summary(real[rows], segments)
            middle, reach = own_means @ means[cols].T, own_spreads @ spreads[cols].T
            slack = 1 + 1e-9 * (np.abs(middle) + reach)
            open_ &= (middle + reach + slack >= low[cols]) & (middle - reach - slack <= high[cols])
        i, j = np.nonzero(open_)
        i, j = rows[i], cols[j]
        largest = max(1, np.abs(real).max(initial=0)) * max(1.0, np.abs(self.vectors).max(initial=0))
        exact = np.float64 if largest * vectors.shape[1] < 2**53 else np.int64
        if 8 * len(i) > open_.size:
            scores = vectors[rows].astype(exact) @ self.vectors[cols].astype(exact).T
            scores = scores[open_]
        else:
            scores = np.einsum("ij,ij->i", vectors[i].astype(exact), self.vectors[j].astype(exact))
        return i, j, scores.astype(np.int64)


class _Best:
    """The ``count`` best rows per anchor and place so far; scores below them are no longer looked for."""

    def __init__(self, anchors: _Anchors, count: int):
        self.anchors, self.count = anchors, count
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, rows: np.ndarray, cols: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        for place in range(self.anchors.low.shape[1]):
            fits = (scores >= self.anchors.low[cols, place]) & (scores <= self.anchors.high[cols, place])
            query = cols[fits] * self.anchors.low.shape[1] + place
            self.parts.append(np.stack([query, scores[fits], ids[rows[fits]]]))
            self.size += int(fits.sum())
        if self.size > 4 * self.count * self.anchors.low.size + 100_000:
            self.prune()

    def prune(self) -> np.ndarray:
        query, score, ids = np.concatenate([np.zeros((3, 0), np.int64), *self.parts], axis=1)
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        first = np.searchsorted(query, query)
        rank = np.arange(len(query)) - first
        last = rank == self.count - 1
        self.anchors.low.reshape(-1)[query[last]] = score[last]
        kept = np.stack([query, score, ids])[:, rank < self.count]
        self.parts, self.size = [kept], kept.shape[1]
        return kept


def _found(rows: DataFrame, anchors: dict[int, _Anchors], count: int, same_label: bool) -> DataFrame:
    """For each partition of ``rows``, the best ``count`` rows per anchor and place."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: _Best(group, count) for size, group in anchors.items()}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size, group in anchors.items():
                own = batch.filter(pa.array(lengths == size))
                ids, labels = (own.column(c).to_numpy() for c in ("id", "label"))
                vectors = own.column("vector").flatten().to_numpy().reshape(-1, size)
                step = max(1, _CELLS // len(group.ids))
                for at in range(0, len(ids), step):
                    here = slice(at, at + step)
                    best[size].add(*group.candidates(ids[here], labels[here], vectors[here], same_label), ids[here])
        for size, group in anchors.items():
            query, score, ids = best[size].prune()
            places = group.low.shape[1]
            columns = [group.ids[query // places], (query % places).astype(np.int32), score, ids]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "place", "score", "id"])

    return rows.mapInArrow(scan, _FOUND)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows per anchor and place: higher scores first, then lower ids; ``rank`` counts from 1."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _best_rows(rows: DataFrame, anchors: dict[int, _Anchors], count: int, same_label: bool) -> DataFrame:
    """As ``_ranked``, over all rows. A part of the rows is searched first, to raise the lowest scores that matter."""
    part = rows.where(F.pmod(F.xxhash64("id", F.lit("first look")), F.lit(FIRST_LOOK)) == 0)
    reached = _ranked(_found(part, anchors, count, same_label), count).where(F.col("rank") == count).toPandas()
    for group in anchors.values():
        places = pd.Series(np.arange(len(group.ids)), index=group.ids)
        own = reached[reached["anchor"].isin(places.index)]
        group.low[places[own["anchor"]].to_numpy(), own["place"].to_numpy()] = own["score"].to_numpy()
    return _ranked(_found(rows, anchors, count, same_label), count)


def fixed_point_rows(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` (hashed) and ``vector`` in whole units of 1 / ``FIXED_POINT``, of rows that have all three."""
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(values) > 0)
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"), F.xxhash64("label").alias("label"),
        F.transform(values, lambda v: F.floor(v * FIXED_POINT)).alias("vector"),
    )


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """Hard negatives of the rows whose ``vec_id`` is in ``anchors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. For each of them, the ``negatives`` highest-scoring rows of
    other labels are returned among those that score ``least`` to ``most`` percent of the positive; equal
    scores go by lower id. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or label, and vectors that are null or empty or hold null or non-finite components,
    take no part. Vectors of different lengths have no score. A repeated row is a row of its own, but not
    its own partner. Scores must fit in 64 bits. Other columns are ignored.
    """
    rows = saved(fixed_point_rows(vectors), "fixed-point")
    wanted = saved(rows.join(anchors.select(F.col("vec_id").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"]), "anchors")
    blocks = max(1, -(-wanted.count() // anchors_at_once))
    results = []
    for block in range(blocks):
        # Bounded by anchors_at_once, whatever the number of rows.
        frame = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        groups = {
            int(size): _Anchors(
                own["id"].to_numpy(), own["label"].to_numpy(), np.stack(own["vector"]).astype(np.int64),
                np.full((len(own), 1), np.iinfo(np.int64).min), np.full((len(own), 1), np.iinfo(np.int64).max),
            )
            for size, own in frame.groupby(frame["vector"].map(len))
        }
        near = saved(_best_rows(rows, groups, positives, True), "positives")
        scores = near.select("anchor", "rank", "score").toPandas()
        for group in groups.values():
            places = pd.Series(np.arange(len(group.ids)), index=group.ids)
            own = scores[scores["anchor"].isin(places.index)]
            at = places[own["anchor"]].to_numpy(), own["rank"].to_numpy() - 1
            score = own["score"].to_numpy()
            group.low, group.high = np.ones((len(group.ids), positives), np.int64), np.zeros((len(group.ids), positives), np.int64)
            group.low[at], group.high[at] = -(-least * score // 100), most * score // 100
        pairs = near.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        results.append(saved(_best_rows(rows, groups, negatives, False).join(pairs, ["anchor", "place"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ), "negatives"))
    return reduce(DataFrame.unionByName, results)

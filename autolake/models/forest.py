"""A random forest whose trees grow side by side.

Training rows are counted first: clients with equal binned features and category make up one cell. A tree draws its
rows with repetition, which for a cell of n rows is a Poisson number with mean n. Trees depend on nothing but their
own draw, so every task grows a few of them, and the forest is one table of their nodes.
"""

from __future__ import annotations

import posixpath

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model, PipelineModel
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolake.models.boosting import edges_below
from autolake.models.classifiers import LABEL
from autolake.models.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

#: Bins of a feature, and the bits that a bin takes up in the key of a cell.
BINS, BITS = 64, 6
#: Features that a node chooses its split from.
CANDIDATES = 2
#: Trees that one task grows.
TREES = 10
#: Nodes of all trees. Rows whose bin is in ``left_bins`` go to ``child``, others to the node after it; a leaf has child -1.
NODES = "tree int, node int, child int, feature int, left_bins bigint, shares array<float>, rows double, impurity double, gain double"
_ARROW_NODES = {
    "tree": pa.int32(), "node": pa.int32(), "child": pa.int32(), "feature": pa.int32(), "left_bins": pa.int64(),
    "shares": pa.list_(pa.float32()), "rows": pa.float64(), "impurity": pa.float64(), "gain": pa.float64(),
}


def _value_sets(values: int) -> list[int]:
    """Sets of the values 1 to ``values`` that a node can send left, as bits: all, or each value alone if there are many."""
    if values <= BITS:
        return [kept << 1 for kept in range(1, 2 ** max(0, values - 1))]
    return [1 << value for value in range(1, values + 1)]


def _unpacked(keys: np.ndarray, features: int) -> np.ndarray:
    """Bin of every feature (columns) in the cells ``keys``."""
    return keys[:, None] >> (BITS * np.arange(features)) & (BINS - 1)


def _best_cut(node: np.ndarray, bin_: np.ndarray, labels: np.ndarray, weights: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node the gain of its best cut between the bins of a number, and the last bin on the left.

    Only bins that hold rows are counted. A deep tree has many small nodes, and most of their bins are empty.
    """
    place = node * BINS + bin_
    filled = np.zeros(len(totals) * BINS, bool)
    filled[place] = True
    places = np.flatnonzero(filled)
    rank = np.zeros(len(filled), np.int64)
    rank[places] = np.arange(len(places))
    categories = totals.shape[1]
    found = np.bincount(rank[place] * categories + labels, weights, len(places) * categories).reshape(-1, categories)
    own = places // BINS
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    running = found.cumsum(axis=0)
    before = (running - found)[starts]
    left = running - np.repeat(before, np.diff(starts, append=len(own)), axis=0)
    fall = _fall(left, totals[own])
    gain, cut = np.zeros(len(totals)), np.zeros(len(totals), np.int64)
    if len(own):
        gain[own[starts]] = np.maximum.reduceat(fall, starts)
        best = np.flatnonzero(fall == gain[own])[::-1]
        cut[own[best]] = places[best] % BINS
    return gain, cut


def _best_set(node: np.ndarray, bin_: np.ndarray, labels: np.ndarray, weights: np.ndarray, totals: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node the gain of the best value set to send left, and its place among the sets ``member`` (sets by bins)."""
    (nodes, categories), width = totals.shape, member.shape[1]
    found = np.bincount((node * width + bin_) * categories + labels, weights, nodes * width * categories).reshape(-1, width, categories)
    fall = _fall(member @ found, totals[:, None])
    best = fall.argmax(axis=1)
    return fall[np.arange(nodes), best], best


def _fall(left: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fall of the Gini impurity when rows counted by category (last axis) in ``left`` part from the others of ``totals``."""
    sides = left, totals - left
    sizes = [side.sum(axis=-1) for side in sides]
    after = sum((side**2).sum(axis=-1) / np.maximum(size, 1) for side, size in zip(sides, sizes, strict=True))
    rows = np.maximum(totals.sum(axis=-1), 1)
    return np.where((sizes[0] > 0) & (sizes[1] > 0), after / rows - ((totals / rows[..., None]) ** 2).sum(axis=-1), 0)


def _grow(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, sets: list[list[int]], categories: int, depth: int, draw) -> dict[str, np.ndarray]:
    """Nodes of one tree, level by level. Each splits where the Gini impurity falls most, down to ``depth``.

    ``bins`` has one row per feature. ``sets`` holds the value sets of each feature; numbers have none and are cut between bins.
    """
    masks = [np.array(kept) if kept else (2 << np.arange(BINS, dtype=np.int64)) - 1 for kept in sets]
    members = [(mask[:, None] >> np.arange(int(mask.max()).bit_length() + 1) & 1).astype(np.float64) if kept else None for mask, kept in zip(masks, sets)]
    levels, first, at = [], 0, np.zeros(len(labels), np.int64)
    totals = np.bincount(labels, weights, categories)[None]
    for level in range(depth + 1):
        rows = np.maximum(totals.sum(axis=1), 1)
        shares = totals / rows[:, None]
        purity = (shares**2).sum(axis=1)
        gain, feature, left_bins = np.zeros(len(totals)), np.full(len(totals), -1), np.zeros(len(totals), np.int64)
        tried = draw.random((len(totals), len(sets))).argsort(axis=1)[:, :CANDIDATES]
        # Nodes of one category are leaves.
        mixed = (totals > 0).sum(axis=1) > 1
        falls, sent = np.zeros((len(sets), len(totals))), np.zeros((len(sets), len(totals)), np.int64)
        for which, member in enumerate(members) if level < depth else ():
            tries = mixed & (tried == which).any(axis=1)
            nodes, here = np.flatnonzero(tries), np.flatnonzero(tries[at])
            if len(nodes):
                place = tries.cumsum() - 1
                counted = place.take(at.take(here)), bins[which].take(here), labels.take(here), weights.take(here), totals[nodes]
                falls[which, nodes], best = _best_cut(*counted) if member is None else _best_set(*counted, member)
                sent[which, nodes] = masks[which][best]
        every = np.arange(len(totals))
        for own in tried.T:
            better = falls[own, every] > np.maximum(gain, 1e-12)
            gain, feature, left_bins = np.where(better, falls[own, every], gain), np.where(better, own, feature), np.where(better, sent[own, every], left_bins)
        splits = feature >= 0
        below = 2 * (splits.cumsum() - 1)
        first += len(totals)
        levels.append({
            "child": np.where(splits, first + below, -1), "feature": feature, "left_bins": left_bins,
            "shares": shares.astype(np.float32), "rows": rows, "impurity": 1 - purity, "gain": gain,
        })
        if not splits.any():
            break
        going = np.flatnonzero(splits[at])
        bins, labels, weights, at = bins.take(going, axis=1), labels[going], weights[going], at[going]
        goes_left = left_bins[at] >> bins.ravel()[feature[at] * len(at) + np.arange(len(at))] & 1
        at = below[at] + 1 - goes_left
        totals = np.bincount(at * categories + labels, weights, 2 * splits.sum() * categories).reshape(-1, categories)
    nodes = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    return {"node": np.arange(len(nodes["child"])), **nodes}


def _as_table(tree: int, nodes: dict[str, np.ndarray]) -> pa.Table:
    """The nodes of a tree as rows of ``NODES``."""
    shares = nodes["shares"]
    offsets = pa.array(np.arange(0, shares.size + 1, shares.shape[1], dtype=np.int32))
    columns = {"tree": np.full(len(shares), tree), **nodes, "shares": pa.ListArray.from_arrays(offsets, pa.array(shares.ravel()))}
    return pa.table({name: pa.array(columns[name]).cast(kind) for name, kind in _ARROW_NODES.items()})


class ForestModel(Model, MLWritable, MLReadable):
    """A grown forest. It adds ``votes``, the trees' summed shares of every category, and ``predicted``, the category with most."""

    def __init__(self, definition: dict, nodes: DataFrame):
        super().__init__()
        #: ``vocab``, ``numeric`` and ``categorical`` columns, and the ``edges`` between the bins of each number.
        self.definition = definition
        self.nodes = nodes
        self._arrays = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, features = self._trees(), len(self.definition["numeric"]) + len(self.definition["categorical"])

        @F.pandas_udf("array<double>")
        def votes(keys: pd.Series) -> pd.Series:
            cells, of_row = np.unique(keys.to_numpy(), return_inverse=True)
            bins = _unpacked(cells, features)
            total = np.zeros((len(cells), trees["shares"].shape[1]))
            for root in trees["roots"]:
                at, moving = np.full(len(cells), root), np.arange(len(cells))
                while len(moving := moving[trees["child"][at[moving]] >= 0]):
                    node = at[moving]
                    goes_left = trees["left_bins"][node] >> bins[moving, trees["feature"][node]] & 1
                    at[moving] = root + trees["child"][node] + 1 - goes_left
                total += trees["shares"][at]
            return pd.Series(list(total[of_row]), dtype=object)

        names = F.array(*map(F.lit, self.definition["vocab"][LABEL]))
        best = F.array_position("votes", F.array_max("votes")).cast("int")
        return dataset.withColumn("votes", votes(cell_key(self.definition))).withColumn("predicted", F.get(names, best - 1))

    def _trees(self) -> dict[str, np.ndarray]:
        """All nodes, tree by tree, and where each tree begins."""
        if self._arrays is None:
            table = self.nodes.select("tree", "node", "child", "feature", "left_bins", "shares").toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
            shares = table["shares"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            columns = {name: table[name].to_numpy() for name in ("child", "feature", "left_bins")}
            self._arrays = columns | {"shares": shares, "roots": np.flatnonzero(table["node"].to_numpy() == 0)}
        return self._arrays

    def importances(self) -> np.ndarray:
        """Share of every feature in the fall of impurity, each tree counting the same."""
        falls = self.nodes.where("child >= 0").groupBy("tree", "feature").agg(F.sum(F.col("gain") * F.col("rows")).alias("fall")).toPandas()
        falls["fall"] /= falls.groupby("tree")["fall"].transform("sum")
        found = np.bincount(falls["feature"], falls["fall"], len(self.definition["numeric"]) + len(self.definition["categorical"]))
        return found / max(found.sum(), 1e-300)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"definition": self.model.definition})
        self.model.nodes.write.parquet(posixpath.join(path, "nodes"))


class _Reader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ForestModel(metadata["definition"], self.sparkSession.read.schema(NODES).parquet(posixpath.join(path, "nodes")))
        model._resetUid(metadata["uid"])
        return model


def cell_key(definition: dict) -> Column:
    """The bins of a row's features in one number. Bin 0 of a category holds the values outside the vocabulary."""
    numbers = [edges_below(F.col(c), definition["edges"][c]) for c in definition["numeric"]]
    values = [F.coalesce(F.array_position(F.array(*map(F.lit, definition["vocab"][c])), F.col(c)), F.lit(0)) for c in definition["categorical"]]
    return sum((F.shiftleft(bin_.cast("bigint"), BITS * i) for i, bin_ in enumerate([*numbers, *values])), F.lit(0).cast("bigint"))


def grown_forest(train: DataFrame, vocab: dict, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES, trees: int = 500,
                 depth: int = 30, seed: int = 123) -> PipelineModel:
    """A forest of ``trees`` trees grown to ``depth`` without pruning."""
    labels = vocab[LABEL]
    if any(len(vocab.get(c, ())) >= BINS for c in categorical):
        raise ValueError(f"a category may have {BINS - 1} values at most")
    shares = [i / BINS for i in range(1, BINS)]
    found = train.select(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias(c) for c in numeric]).first()
    vocab = {c: vocab.get(c, []) for c in (*categorical, LABEL)}
    definition = {"vocab": vocab, "numeric": list(numeric), "categorical": list(categorical), "edges": {c: sorted(set(found[c] or [])) for c in numeric}}
    sets = [[] for _ in numeric] + [_value_sets(len(vocab[c])) or [0] for c in categorical]

    def grow(rows: pa.Table) -> pa.Table:
        frame = rows.to_pandas().sort_values(["key", "label"])
        bins, label, part = np.ascontiguousarray(_unpacked(frame["key"].to_numpy(), len(sets)).T, np.uint8), frame["label"].to_numpy(), int(frame["part"].iloc[0])
        grown = []
        for tree in range(part * TREES, min(trees, (part + 1) * TREES)):
            draw = np.random.default_rng([seed, tree])
            weights = draw.poisson(frame["count"]).astype(np.float64)
            drawn = np.flatnonzero(weights)
            grown.append(_as_table(tree, _grow(bins.take(drawn, axis=1), label[drawn], weights[drawn], sets, len(labels), depth, draw)))
        return pa.concat_tables(grown)

    label = F.array_position(F.array(*map(F.lit, labels)), F.col(LABEL)) - 1
    cells = train.groupBy(cell_key(definition).alias("key"), label.alias("label")).count()
    parts = -(-trees // TREES)
    # A part is one task's work, however few bytes it reads; with more partitions than parts, few of them meet in one.
    dealt = cells.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(4 * parts, "part")
    return PipelineModel([ForestModel(definition, dealt.groupBy("part").applyInArrow(grow, NODES))])

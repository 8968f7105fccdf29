"""Category classifiers over client features, as MLlib pipelines.

Every pipeline starts with the shared vocabulary (string indexers built from fixed label lists,
never refitted on the training rows), so training, batch scoring and the stream code the inputs
the same way. Continuous features pass through unchanged for trees; the kernel classifier
standardizes them and maps the inputs through random Fourier features (Rahimi and Recht, 2007),
which approximate a Gaussian kernel so a linear SVM can be trained on Spark at scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.models.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from autolake.session import cut_lineage

LABEL = "vehicle_category"
LABEL_INDEX = "label"
FEATURES = "features"

#: Categorical inputs of the kernel classifier.
SVM_CATEGORICAL = ("sexe", "situationfamiliale")
#: Passes over the rows in one fit, at most, and the relative fall of the loss at which it ends.
MAX_PASSES, TOLERANCE = 40, 1e-5


def indexers(vocab: dict[str, list[str]], categorical=CATEGORICAL_FEATURES) -> list[Transformer]:
    stages = [
        StringIndexerModel.from_labels(vocab[c], inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
        for c in categorical
    ]
    stages.append(StringIndexerModel.from_labels(vocab[LABEL], inputCol=LABEL, outputCol=LABEL_INDEX, handleInvalid="keep"))
    return stages


def tree_inputs(numeric, categorical) -> VectorAssembler:
    return VectorAssembler(inputCols=list(numeric) + [f"{c}_idx" for c in categorical], outputCol=FEATURES)


def label_decoder(vocab: dict[str, list[str]]) -> IndexToString:
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=vocab[LABEL])


def bins(vocab: dict[str, list[str]]) -> int:
    """Bins for tree splits: at least one for each value of the feature with the most categories, and one for unseen values."""
    return max(64, *(len(values) + 1 for values in vocab.values()))


def tree_pipeline(vocab, min_info_gain: float = 0.0, seed: int = 123) -> Pipeline:
    """One tree: depth 5 and at least 10 training rows per leaf, so a split needs 20."""
    tree = DecisionTreeClassifier(labelCol=LABEL_INDEX, featuresCol=FEATURES, maxDepth=5, minInstancesPerNode=10,
                                  minInfoGain=min_info_gain, seed=seed, maxBins=bins(vocab))
    return Pipeline(stages=[*indexers(vocab), tree_inputs(NUMERIC_FEATURES, CATEGORICAL_FEATURES), tree, label_decoder(vocab)])


def fourier_features(dim_in: int, dim_out: int = 200, gamma: float = 0.5, seed: int = 123):
    """Random frequencies and phases of random Fourier features for exp(-gamma * |x - y|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim_in, dim_out))
    b = rng.uniform(0.0, 2.0 * np.pi, size=dim_out)
    return w, b


class KernelSvm:
    """Gaussian-kernel SVM approximated by random Fourier features and one linear SVM per category.

    Inputs: standardized age, rate and children plus indicator-coded sex and family status.
    The linear SVMs are fitted together by Newton steps on the squared hinge loss. A step is one pass over the narrow
    inputs: every task makes the cosine features anew, batch by batch, and returns sums of a fixed size. Few steps are
    needed, so the time grows as the rows do. Equal rows are counted first.
    """

    def __init__(self, vocab, dim_out: int = 200, gamma: float = 0.5, seed: int = 123, reg: float = 0.01):
        self.vocab, self.dim_out, self.gamma, self.seed, self.reg = vocab, dim_out, gamma, seed, reg
        self.prep: PipelineModel | None = None
        #: Per category the weight of every feature; the last one is the intercept.
        self.weights: np.ndarray | None = None

    def _prep_pipeline(self) -> Pipeline:
        idx = indexers(self.vocab, SVM_CATEGORICAL)
        onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in SVM_CATEGORICAL], outputCols=[f"{c}_oh" for c in SVM_CATEGORICAL],
                               dropLast=False, handleInvalid="keep")
        nums = VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="__num")
        scaler = StandardScaler(inputCol="__num", outputCol="__num_z", withMean=True, withStd=True)
        both = VectorAssembler(inputCols=["__num_z", *[f"{c}_oh" for c in SVM_CATEGORICAL]], outputCol="__x")
        return Pipeline(stages=[*idx, onehot, nums, scaler, both])

    def _fourier(self):
        """Function that gives cos(x W + b) * sqrt(2 / D), and a one for the intercept, for every row of a matrix."""
        dim_out, gamma, seed = self.dim_out, self.gamma, self.seed

        def features(x: np.ndarray) -> np.ndarray:
            w, b = fourier_features(x.shape[1], dim_out, gamma, seed)
            return np.hstack([np.cos(x @ w + b) * np.sqrt(2.0 / dim_out), np.ones((len(x), 1))])

        return features

    def fit(self, train: DataFrame) -> "KernelSvm":
        self.prep = self._prep_pipeline().fit(train)
        counted = train.groupBy(*NUMERIC_FEATURES, *SVM_CATEGORICAL, LABEL).agg(F.count(F.lit(1)).cast("double").alias("rows"))
        inputs = self.prep.transform(counted).select(vector_to_array("__x").alias("x"), F.col(LABEL_INDEX).cast("int").alias("label"), "rows")
        inputs = cut_lineage(inputs, spread_rows=True)
        total = inputs.agg(F.sum("rows")).first()[0] or 1.0
        shape = len(self.vocab[LABEL]), self.dim_out + 1
        weights, steps, penalty = np.zeros(shape), np.zeros(shape), None
        self.weights, lowest, moving = weights.copy(), np.full(shape[0], np.inf), np.arange(shape[0])
        for _ in range(MAX_PASSES):
            losses, slopes, curves = (part / total for part in self._sums(inputs, weights, moving))
            if penalty is None:
                # As for standardized features. Without weights all rows count, so the variances are at hand.
                penalty = self.reg * np.append(np.maximum(curves[0].diagonal() - curves[0][-1] ** 2, 0)[:-1], 0)
            going = []
            for category, loss, slope, curve in zip(moving, losses, slopes, curves, strict=True):
                at = weights[category].copy()
                loss += (penalty * at**2).sum() / 2
                gained = lowest[category] - loss
                if gained >= 0:
                    self.weights[category], lowest[category] = at, loss
                    steps[category] = -np.linalg.solve(curve + np.diag(penalty + 1e-7), slope + penalty * at)
                else:
                    steps[category] /= 2
                weights[category] = self.weights[category] + steps[category]
                if not 0 <= gained <= TOLERANCE * loss:
                    going.append(category)
            moving = np.array(going, np.int64)
            if not len(moving):
                break
        return self

    def _sums(self, inputs: DataFrame, weights: np.ndarray, categories: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Squared hinge loss of all rows for each of ``categories``, with its first and second derivatives by the weights."""
        features, width = self._fourier(), weights.shape[1]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            losses, slopes, curves = (np.zeros((len(categories), *shape)) for shape in ((), (width,), (width, width)))
            for batch in batches:
                if not len(batch):
                    continue
                z = features(batch["x"].flatten().to_numpy().reshape(len(batch), -1))
                # Single precision will do for the curvature, which only sets the length and turn of a step.
                short = z.astype(np.float32)
                labels, rows = batch["label"].to_numpy(), batch["rows"].to_numpy()
                for i, category in enumerate(categories):
                    side = np.where(labels == category, 1.0, -1.0)
                    missing = np.maximum(1 - side * (z @ weights[category]), 0)
                    inside = np.flatnonzero(missing)
                    losses[i] += (rows * missing**2).sum() / 2
                    slopes[i] -= (rows * missing * side) @ z
                    near = short[inside]
                    curves[i] += (near * rows[inside, None].astype(np.float32)).T @ near
            sums = np.concatenate([losses.ravel(), slopes.ravel(), curves.ravel()])
            yield pa.record_batch({"sums": pa.ListArray.from_arrays(pa.array([0, len(sums)], pa.int32()), pa.array(sums))})

        found = inputs.mapInArrow(add_up, "sums array<double>").toArrow()["sums"].combine_chunks()
        sums = found.flatten().to_numpy().reshape(len(found), -1).sum(axis=0)
        losses, slopes, curves = np.split(sums, np.cumsum([len(categories), len(categories) * width]))
        return losses, slopes.reshape(-1, width), curves.reshape(-1, width, width)

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the column ``predicted``, the category whose SVM gives the highest value."""
        features, weights = self._fourier(), self.weights

        @F.pandas_udf("int")
        def best(x: pd.Series) -> pd.Series:
            return pd.Series((features(np.vstack(x.to_numpy())) @ weights.T).argmax(axis=1) if len(x) else [], dtype="int32")

        names = F.array(*map(F.lit, self.vocab[LABEL]))
        found = self.prep.transform(rows).withColumn("predicted", F.get(names, best(vector_to_array("__x"))))
        return found.select(*[c for c in rows.columns if c != "predicted"], "predicted")

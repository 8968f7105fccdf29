"""Feature preparation: owner segmentation rows, standardisation, principal components, and
the categorical vocabulary shared by training and scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolake.functions.recode import CATEGORIES

# Owner-view columns used for segmentation, and the names of their standardized values.
SEGMENT_FEATURES = (
    ("immatriculation_puissance", "z_puissance"),
    ("immatriculation_nbportes", "z_nbportes"),
    ("immatriculation_prix", "z_prix"),
    ("clients_age", "z_age"),
    ("clients_nbenfantsacharge", "z_nbenfantsacharge"),
)

# Client features of the category model.
CATEGORICAL_FEATURES = ("sexe", "situationfamiliale", "deuxiemevoiture")
NUMERIC_FEATURES = ("age", "taux", "nbenfantsacharge")
CLIENT_FEATURES = ("age", "sexe", "taux", "situationfamiliale", "nbenfantsacharge", "deuxiemevoiture")


def segmentation_rows(view: DataFrame) -> DataFrame:
    """Owner-view rows with all five segmentation inputs present (repeats kept)."""
    cond = F.lit(True)
    for src, _ in SEGMENT_FEATURES:
        cond = cond & F.col(src).isNotNull()
    return view.where(cond)


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and sample deviation; ``active`` lists the non-constant features."""

    means: dict
    stds: dict
    active: tuple

    def z(self, src: str) -> Column:
        if src not in self.active:
            return F.lit(None).cast("double")
        return (F.col(src).cast("double") - F.lit(self.means[src])) / F.lit(self.stds[src])


def fit_scaling(rows: DataFrame, features=SEGMENT_FEATURES) -> Scaling:
    """One aggregate pass: mean, sample deviation, min and max of each feature (a few scalars)."""
    aggs = []
    for src, _ in features:
        aggs += [F.avg(src).alias(f"{src}__m"), F.stddev_samp(src).alias(f"{src}__s"),
                 (F.min(src) == F.max(src)).alias(f"{src}__c")]
    stats = rows.agg(*aggs).first()
    means, stds, active = {}, {}, []
    for src, _ in features:
        means[src], stds[src] = stats[f"{src}__m"], stats[f"{src}__s"]
        constant = stats[f"{src}__c"]
        if constant is False and stds[src] not in (None, 0.0):
            active.append(src)
    return Scaling(means, stds, tuple(active))


def standardize(rows: DataFrame, scaling: Scaling, features=SEGMENT_FEATURES) -> DataFrame:
    """Add z columns: (x - mean) / sample deviation; NULL for a constant feature."""
    return rows.withColumns({z: scaling.z(src) for src, z in features})


def active_z(scaling: Scaling, features=SEGMENT_FEATURES) -> list[str]:
    return [z for src, z in features if src in scaling.active]


def principal_axes(rows: DataFrame, cols: list[str], k: int = 2) -> np.ndarray:
    """Unit eigenvectors of the sample covariance of ``cols`` for the ``k`` largest eigenvalues,
    each signed so its largest-magnitude component is positive (columns of the result).

    The covariance comes from one aggregate of sums and cross products, so only d*(d+3)/2 + 1
    numbers reach the driver; the d x d eigenproblem is solved there.
    """
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    st = rows.agg(*aggs).first()
    n = st["n"]
    s = np.array([st[f"s{i}"] for i in range(d)], dtype=float)
    p = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            p[i, j] = p[j, i] = st[f"p{i}_{j}"]
    cov = (p - np.outer(s, s) / n) / (n - 1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    axes = vectors[:, order]
    for j in range(axes.shape[1]):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] = -axes[:, j]
    return axes


def project(rows: DataFrame, cols: list[str], axes: np.ndarray, names=("pc1", "pc2")) -> DataFrame:
    """Dot products of each row with each axis, as column expressions."""
    out = {}
    for j, name in enumerate(names):
        expr = F.lit(0.0)
        for i, c in enumerate(cols):
            expr = expr + F.col(c) * F.lit(float(axes[i, j]))
        out[name] = expr
    return rows.withColumns(out)


def vocabulary(clean_clients: DataFrame) -> DataFrame:
    """Codes of the categorical inputs and of the label: one row per (column, value), with idx the
    value's rank in code-point order. The distinct values of each input come from one aggregate
    over the cleaned clients; the label list is fixed."""
    pairs = clean_clients.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES])).alias("kv")
    ).select("kv.*").where(F.col("value").isNotNull()).distinct()
    labels = clean_clients.sparkSession.createDataFrame([("vehicle_category", c) for c in CATEGORIES], "column_name string, value string")
    both = pairs.unionByName(labels)
    rank = Window.partitionBy("column_name").orderBy("value")
    return both.withColumn("idx", (F.row_number().over(rank) - 1).cast("int"))


def vocabulary_lists(vocab: DataFrame) -> dict[str, list[str]]:
    """Vocabulary as ordered lists per column (small: the distinct codes of categorical columns)."""
    lists: dict[str, list[str]] = {}
    for row in vocab.orderBy("column_name", "idx").collect():
        lists.setdefault(row.column_name, []).append(row.value)
    return lists

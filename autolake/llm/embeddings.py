"""Near-duplicate vectors by cosine: every two different vectors are compared once.

Vectors of many dimensions lie about equally far apart, so no search tree or grid can leave out many pairs without
losing links. They are dealt to a few groups instead, and every two groups meet in one task. A fast product in single
precision finds the pairs that may be linked; these are then checked in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.llm.components import connected_components
from autolake.llm.tables import saved
from autolake.sources.tables import read_table

MIN_COSINE = 0.9
#: Numbers in the vectors of one group, at most (about). A task holds two groups.
GROUP_NUMBERS = 5_000_000
#: Groups of a table with fewer vectors, so that all cores have pairs of groups to compare.
GROUPS = 6
#: Pairs whose products a task holds at a time.
PAIRS = 8_000_000
#: More than the error of a product of unit vectors in single precision.
_SLACK = 1e-4


def _meetings(distinct: DataFrame, groups: int) -> DataFrame:
    """Each vector once for every group that its ``own`` group meets, in the pair of groups ``first`` and ``second``."""
    own = F.pmod("key", F.lit(groups)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    met = distinct.select("key", "copies", "vector", F.size("vector").alias("size"), own.alias("own"), other.alias("other"))
    return met.withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")}).drop("other")


def _groups(numbers: int) -> int:
    """Groups for vectors that hold so many numbers together."""
    return max(GROUPS, math.ceil(numbers / GROUP_NUMBERS))


def _links(distinct: DataFrame, groups: int, cosine: float) -> DataFrame:
    """Per vector and pair of groups, the number of vectors it is linked with there and the lowest key that links lead to."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("key")
        first, second = int(frame["first"].iloc[0]), int(frame["second"].iloc[0])
        sides = [frame[frame["own"] == group] for group in (first, second)]
        keys = [side["key"].to_numpy() for side in sides]
        copies = [side["copies"].to_numpy() for side in sides]
        links = [np.zeros(len(k), np.int64) for k in keys]
        edges = [np.zeros((0, 2), np.int64)]
        if len(keys[0]) and len(keys[1]):
            exact = [np.stack(side["vector"]).astype(np.float64) for side in sides]
            # Scaled by a power of two first, as the squares of very large or small components are out of range.
            exact = [np.ldexp(e, -np.frexp(np.abs(e).max(axis=1, keepdims=True))[1]) for e in exact]
            exact = [e / np.linalg.norm(e, axis=1, keepdims=True) for e in exact]
            left, right = (e.astype(np.float32) for e in exact)
            step, checked = max(1, PAIRS // len(right)), max(1, PAIRS // right.shape[1])
            for low in range(0, len(left), step):
                # Within one group, a pair is taken where its lower row comes first.
                after = low if first == second else 0
                found = np.flatnonzero(left[low : low + step] @ right[after:].T >= cosine - _SLACK)
                i, j = np.divmod(found, len(right) - after)
                i, j = i + low, j + after
                if first == second:
                    i, j = i[i < j], j[i < j]
                parts = [slice(at, at + checked) for at in range(0, max(1, len(i)), checked)]
                near = np.concatenate([np.einsum("ij,ij->i", exact[0][i[part]], exact[1][j[part]]) >= cosine for part in parts])
                i, j = i[near], j[near]
                links[0] += np.bincount(i, copies[1][j], len(links[0])).astype(np.int64)
                links[1] += np.bincount(j, copies[0][i], len(links[1])).astype(np.int64)
                edges.append(_star(keys[0][i], keys[1][j]))
        star = np.concatenate(edges)
        linked = [np.flatnonzero(n) for n in links]
        nodes = np.concatenate([k[at] for k, at in zip(keys, linked, strict=True)])
        return pd.DataFrame({
            "key": np.concatenate([nodes, star[:, 0]]),
            "links": np.concatenate([*[n[at] for n, at in zip(links, linked, strict=True)], np.zeros(len(star), np.int64)]),
            "lowest": np.concatenate([nodes, star[:, 1]]),
        })

    # A pair of groups is much work on few bytes; with more partitions than pairs, few of them meet in one.
    dealt = _meetings(distinct, groups).repartition(2 * groups * (groups + 1), "size", "first", "second")
    return dealt.groupBy("size", "first", "second").applyInPandas(compare, "key bigint, links bigint, lowest bigint")


def _star(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Edges that connect the same nodes as the given ones: each node with the lowest it leads to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        lower = label.copy()
        np.minimum.at(lower, i, label[j])
        np.minimum.at(lower, j, lower[i])
        lower = lower[lower]
        if (lower == label).all():
            return np.stack([nodes, nodes[label]], 1)
        label = lower


def vector_links(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Links and components of ``vectors`` (``vec_id``, ``embedding``), compared by cosine in double precision.

    Two rows are linked if their cosine is at least ``cosine``. Vectors that are null or zero, or hold
    null or non-finite components, are linked with nothing; neither are vectors of different lengths.
    Equal vectors are compared once and linked with each other. Returns per row ``vec_id``,
    ``n_links``, ``component_id`` (lowest id that links lead to) and ``kept``, true where both ids
    are the same.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0), F.lit(False)
    )
    rows = vectors.select("vec_id", F.when(usable, F.transform(values, lambda v: v + F.lit(0.0))).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = saved(
        rows.where("key is not null").groupBy("key").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.first("vector").alias("vector")),
        "vectors",
    )
    numbers = distinct.agg(F.sum(F.size("vector"))).first()[0] or 0
    links = saved(_links(distinct, _groups(numbers), cosine), "links")
    components = connected_components(links.select(F.col("key").alias("a"), F.col("lowest").alias("b")))
    placed = (
        distinct.select("key", "copies", "first").join(components.withColumnRenamed("node", "key"), "key", "left")
        .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .select("key", "first", F.coalesce("root", "key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    placed = saved(placed.join(placed.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("key", "n_links", "component_id"), "components")
    return rows.select("vec_id", "key").join(placed, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return vector_links(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))

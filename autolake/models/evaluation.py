"""Evaluation of category predictions: confusion matrix, accuracy, majority share, importances,
and the node table of a saved tree ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.functions.recode import CATEGORIES
from autolake.models.forest import ForestModel


def category_grid(spark: SparkSession, predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """All (predicted, actual) pairs of the three categories: 9 rows, a fixed-size table."""
    rows = [(p, a) for p in CATEGORIES for a in CATEGORIES]
    return spark.createDataFrame(rows, f"{predicted} string, {actual} string")


def confusion_matrix(scored: DataFrame, predicted: str = "predicted", actual: str = "vehicle_category") -> DataFrame:
    """Counts per (predicted, actual) pair, zero cells included."""
    counts = scored.groupBy(F.col(predicted).alias("predicted"), F.col(actual).alias("actual")).agg(F.count(F.lit(1)).alias("n"))
    grid = category_grid(scored.sparkSession)
    return grid.join(F.broadcast(counts), ["predicted", "actual"], "left").select(
        "predicted", "actual", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def accuracy_and_majority(scored: DataFrame, predicted: str = "predicted", actual: str = "vehicle_category") -> DataFrame:
    """One row: share of correct predictions, and share of the most frequent actual category."""
    per_class = scored.groupBy(actual).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(predicted) == F.col(actual)).alias("hits")
    )
    return per_class.agg(
        (F.sum("hits") / F.sum("n")).alias("accuracy"), (F.max("n") / F.sum("n")).alias("majority_share")
    )


def importances(forest: ForestModel) -> DataFrame:
    """Feature importances of a forest (they sum to one), one row per feature."""
    names = forest.definition["numeric"] + forest.definition["categorical"]
    return forest.nodes.sparkSession.createDataFrame(list(zip(names, forest.importances().tolist())), "feature string, importance double")


def tree_nodes(forest: ForestModel, tree_id: int = 0) -> DataFrame:
    """Node table of one tree of a forest: node id, children (-1 for a leaf), split feature, threshold or left
    categories (their codes), prediction."""
    numeric, categorical = forest.definition["numeric"], forest.definition["categorical"]
    inner, is_number = F.col("child") >= 0, F.col("feature") < len(numeric)
    edges = F.array(*[F.array(*map(F.lit, forest.definition["edges"][c])).cast("array<double>") for c in numeric])
    codes = F.sequence(F.lit(0), F.lit(max(len(forest.definition["vocab"][c]) for c in categorical) - 1))
    shares = F.col("shares")
    return forest.nodes.where(F.col("tree") == tree_id).select(
        "tree",
        "node",
        F.col("child").alias("left"),
        F.when(inner, F.col("child") + 1).otherwise(-1).alias("right"),
        F.when(inner, F.col("feature")).alias("feature"),
        F.when(inner & is_number, F.get(F.get(edges, F.col("feature")), F.bit_count("left_bins") - 1)).alias("threshold"),
        F.when(inner & ~is_number, F.filter(codes, lambda code: F.getbit("left_bins", code + 1) == 1).cast("array<double>")).alias("left_categories"),
        (F.array_position(shares, F.array_max(shares)) - 1).cast("double").alias("prediction"),
        "impurity",
        F.when(inner, F.col("gain")).otherwise(-1.0).alias("gain"),
    )

"""What the owner segments and the category model say about clients, cars and each other: an explicit
naming list checked against the segments, the categories of catalogue cars, how far names depend on
the random start of the clustering, and how far test accuracy rests on plates known from training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.models import segments
from autolake.plans import emissions, training
from autolake.session import cut_lineage

#: Names of the clusters 0 to 3 as an analyst would list them after reading the segment profile.
SEGMENT_NAMES = ("Familiale", "Citadine", "Citadine", "Berline de Luxe")
#: Start of the second clustering that names are compared with.
OTHER_SEED = 1001

#: A car model: owner-view columns beside the catalogue columns that they have to equal.
CAR_KEYS = ("marque", "nom", "puissance", "longueur", "nbplaces", "nbportes")


def mapped_segments(clustered: DataFrame, profile: DataFrame, names=SEGMENT_NAMES) -> DataFrame:
    """Name each row's cluster by the list ``names``; ``fits`` tells if the profile gives the same name."""
    expected = profile.select("cluster", F.col("vehicle_category").alias("expected"))
    return (
        clustered.join(F.broadcast(expected), "cluster")
        .withColumn("vehicle_category", segments.name_by_mapping("cluster", list(names)))
        .select(
            "clients_doc_id", F.col("immatriculation_immatriculation").alias("immatriculation"), "cluster",
            "vehicle_category", (F.col("vehicle_category") == F.col("expected")).alias("fits"),
        )
    )


def catalogue_categories(catalogue: DataFrame, owners: DataFrame) -> DataFrame:
    """Each catalogue row with the number of owners of that car and their most frequent category.

    ``owners`` holds owner-view rows with their ``vehicle_category``. They are counted per car before
    the join, so a popular car is one row there. Brands are compared in capitals; a missing value
    equals nothing.
    """
    key = lambda c, prefix="": F.upper(f"{prefix}{c}") if c == "marque" else F.col(f"{prefix}{c}")
    cars = owners.groupBy(*[key(c, "immatriculation_").alias(f"__{c}") for c in CAR_KEYS]).agg(
        F.count(F.lit(1)).alias("owner_rows"), F.mode("vehicle_category", deterministic=True).alias("vehicle_category")
    )
    same = [key(c) == F.col(f"__{c}") for c in CAR_KEYS]
    return catalogue.join(cars, same, "left").select(
        *catalogue.columns, F.coalesce("owner_rows", F.lit(0)).cast("bigint").alias("owner_rows"), "vehicle_category"
    )


def assignment_stability(first: DataFrame, second: DataFrame, both: DataFrame) -> DataFrame:
    """Rows shared by each pair of clusters of two fits, and the share of rows that both fits name alike.

    ``first`` and ``second`` are segment profiles; ``both`` has ``first_cluster`` and ``second_cluster``.
    """
    counted = both.groupBy("first_cluster", "second_cluster").agg(F.count(F.lit(1)).alias("rows"))
    name = lambda p, side: p.select(F.col("cluster").alias(f"{side}_cluster"), F.col("vehicle_category").alias(f"{side}_category"))
    pairs = (
        name(first, "first").crossJoin(name(second, "second"))
        .join(counted, ["first_cluster", "second_cluster"], "left").fillna(0, "rows")
    )
    alike = F.sum(F.when(F.col("first_category") == F.col("second_category"), F.col("rows")).otherwise(0))
    share = pairs.agg((alike / F.sum("rows")).alias("agreement"))
    return pairs.crossJoin(share).select("first_cluster", "second_cluster", "first_category", "second_category", "rows", "agreement")


def leakage(tested: DataFrame, train: DataFrame) -> DataFrame:
    """Test rows and correct predictions, apart for plates that occur in ``train`` and those that don't."""
    known = train.select("immatriculation").distinct().withColumn("known", F.lit(True))
    counted = (
        tested.join(known, "immatriculation", "left").groupBy(F.col("known").isNotNull().alias("seen"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("predicted") == F.col("vehicle_category")).alias("correct"))
    )
    kinds = tested.sparkSession.createDataFrame([(True,), (False,)], "seen boolean")
    return kinds.join(counted, "seen", "left").fillna(0, ["rows", "correct"]).withColumn(
        "accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows"))
    )


def run_segment_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner segments named by an explicit list, and where the list no longer fits them."""
    data = training.category_data(spark, tables_dir)
    return mapped_segments(data.clustered, data.profile)


def run_catalogue_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched catalogue with the vehicle category that the owners of each car fall in."""
    data = training.category_data(spark, tables_dir)
    owners = data.clustered.join(F.broadcast(data.profile.select("cluster", "vehicle_category")), "cluster")
    return catalogue_categories(emissions.enriched_catalogue(spark, tables_dir), owners)


def run_segment_assignment_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner segments and their names compared with a second fit from other random starts."""
    data = training.category_data(spark, tables_dir)
    rows = cut_lineage(data.clustered.withColumnRenamed("cluster", "first_cluster"), spread_rows=True)
    again = segments.refine_to_fixed_point(segments.assign(segments.fit_kmeans(rows, seed=OTHER_SEED), rows), data.z_cols)
    return assignment_stability(data.profile, segments.profile(again), again.withColumnRenamed("cluster", "second_cluster"))


def run_holdout_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the category forest on test clients, by whether their plate was also in training rows."""
    data = training.category_data(spark, tables_dir)
    return leakage(training.forest_test_rows(data), data.train)

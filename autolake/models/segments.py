"""Owner segmentation: k-means on standardized features, the elbow curve, segment profiles and
the naming of segments as vehicle categories."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolake.operators.profiling import group_mode
from autolake.session import stored

FEATURES_VECTOR = "features"
#: Fits that run side by side. One alone leaves cores idle between its many short passes; each keeps its own copy of the rows.
SIDE_BY_SIDE = 3


def assemble(rows: DataFrame, z_cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=z_cols, outputCol=FEATURES_VECTOR).transform(rows)


def fit_kmeans(vectors: DataFrame, k: int = 4, seed: int = 123, restarts: int = 3, max_iter: int = 200) -> KMeansModel:
    """Best of ``restarts`` k-means|| fits (lowest within-cluster cost), seeds derived from ``seed``.

    Iterations run until the centres stop moving (tolerance 1e-9), so the final assignment is a
    fixed point: every row is nearest to the mean of its own cluster.
    """
    def fit(restart: int) -> KMeansModel:
        return KMeans(k=k, seed=seed + restart, maxIter=max_iter, tol=1e-9, featuresCol=FEATURES_VECTOR,
                      predictionCol="cluster").fit(vectors.select(FEATURES_VECTOR))

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        models = list(pool.map(fit, range(restarts)))
    return min(models, key=lambda model: model.summary.trainingCost)


def assign(model: KMeansModel, vectors: DataFrame) -> DataFrame:
    return model.transform(vectors).withColumn("cluster", F.col("cluster").cast("int"))


def elbow_curve(vectors: DataFrame, z_cols: list[str], max_k: int = 15, seed: int = 123) -> DataFrame:
    """Within-cluster sum of squares for k = 1..max_k. For k = 1 it is the total sum of squares
    around the mean, (n - 1) * sum of sample variances, from one aggregate."""
    spark = vectors.sparkSession
    total = vectors.agg(
        sum(((F.count(F.lit(1)) - 1) * F.var_samp(c) for c in z_cols), F.lit(0.0)).alias("wss")
    ).first()["wss"]

    def cost(k: int) -> float:
        return KMeans(k=k, seed=seed, maxIter=1000, featuresCol=FEATURES_VECTOR).fit(vectors).summary.trainingCost

    # The longest fits, those with most clusters, start first.
    sizes = range(max_k, 1, -1)
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        points = [(1, float(total or 0.0)), *sorted(zip(sizes, map(float, pool.map(cost, sizes))))]
    return spark.createDataFrame(points, "k int, wss double")


PROFILE_MEANS = (
    ("immatriculation_puissance", "mean_puissance"),
    ("immatriculation_nbportes", "mean_nbportes"),
    ("immatriculation_nbplaces", "mean_nbplaces"),
    ("clients_nbenfantsacharge", "mean_nbenfantsacharge"),
    ("immatriculation_prix", "mean_prix"),
)


def profile(clustered: DataFrame) -> DataFrame:
    """Per cluster: row count, unscaled means, dominant status and length class, and its name.

    Naming: the highest mean price is ``Berline de Luxe``; of the others, the most children is
    ``Familiale``; the rest are ``Citadine``. The ranking windows run over the k profile rows.
    """
    prof = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(src).alias(name) for src, name in PROFILE_MEANS],
        group_mode("clients_situationfamiliale").alias("dominant_situationfamiliale"),
        group_mode("immatriculation_longueur").alias("dominant_longueur"),
    )
    by_price = Window.orderBy(F.col("mean_prix").desc(), F.col("cluster"))
    prof = prof.withColumn("__price_rank", F.row_number().over(by_price))
    by_kids = Window.partitionBy(F.col("__price_rank") == 1).orderBy(F.col("mean_nbenfantsacharge").desc(), F.col("cluster"))
    prof = prof.withColumn("__kids_rank", F.row_number().over(by_kids))
    name = (
        F.when(F.col("__price_rank") == 1, F.lit("Berline de Luxe"))
        .when(F.col("__kids_rank") == 1, F.lit("Familiale"))
        .otherwise(F.lit("Citadine"))
    )
    return prof.select(
        "cluster", name.alias("vehicle_category"), "rows", "mean_puissance", "mean_nbportes", "mean_nbplaces",
        "mean_nbenfantsacharge", "mean_prix", "dominant_situationfamiliale", "dominant_longueur",
    )


def name_by_mapping(cluster_col: str, names: list[str]):
    """Explicit cluster -> category naming: ``names[cluster]`` (clusters count from 0)."""
    return F.get(F.array(*[F.lit(n) for n in names]), F.col(cluster_col))


def refine_to_fixed_point(clustered: DataFrame, z_cols: list[str]) -> DataFrame:
    """Lloyd steps on the assignment until every row is nearest to the mean of its own cluster.

    Each step collects the k cluster means (k x d numbers), and a row moves only when another mean
    is strictly closer (relative slack 1e-9), so an already converged assignment costs one
    aggregate and one count. Runs on DataFrames; no row leaves the executors.
    """
    current = clustered
    while True:
        means = {r["cluster"]: r for r in current.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in z_cols]).collect()}
        dist = {k: sum(((F.col(z) - F.lit(float(m[z]))) ** 2 for z in z_cols), F.lit(0.0)) for k, m in means.items()}
        own = F.coalesce(*[F.when(F.col("cluster") == k, d) for k, d in dist.items()])
        best = F.least(*dist.values())
        nearest = None
        for k, d in sorted(dist.items()):
            nearest = F.when(d == best, F.lit(k)) if nearest is None else nearest.when(d == best, F.lit(k))
        moved = own > best * F.lit(1 + 1e-9) + F.lit(1e-12)
        step = current.withColumn("cluster", F.when(moved, nearest).otherwise(F.col("cluster")).cast("int"))
        if current.where(moved).limit(1).count() == 0:
            return current
        current = stored(step)

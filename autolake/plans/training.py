"""Training: segment vehicle owners, name the segments as vehicle categories, label clients, split
them, and train and evaluate category classifiers.

Steps:

1. Owners are the owner-view rows with power, doors, price, age and children present. Their
   standardized values are clustered with k-means (k = 4, seed 123).
2. Each cluster is profiled on unscaled means and named: highest mean price ``Berline de Luxe``,
   then most children ``Familiale``, the rest ``Citadine``.
3. Every cleaned client is paired with every owner-view row sharing its plate, taking that row's
   category (NULL outside segmentation); a client without a match appears once with NULL.
4. Rows with a category and all six client features are split exactly: floor(0.7 n) training rows,
   chosen by a seeded hash order.
5. Classifiers predict the category from age, sex, rate, family status, children and second car.

Fitted models are published for the input tables as they are and reused by later calls, so scoring
uses the saved model; when a table changes, the next call fits anew. Iterative fits read stored tables, so a lost
executor recomputes from saved files, not from the joins upstream.
"""

from __future__ import annotations

import hashlib
import posixpath
from dataclasses import dataclass, field
from fractions import Fraction
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.models import classifiers, evaluation, features, forest, out_of_bag, pruning, segments
from autolake.models.boosting import SoftmaxBoosting
from autolake.operators.relational import repeat_rows, sequential_ids
from autolake.operators.skew import split_join
from autolake.plans import clients as client_plan
from autolake.plans import lake as lake_plan
from autolake.session import cut_lineage, lake_path, new_run, publish, published, spread, stored
from autolake.sources.tables import read_table, tables_version

SEED = 123
TRAIN_SHARE = 0.7
# Bumped whenever a model definition changes, so saved models of an older definition are not reused.
MODEL_VERSION = "v3"
# Training rows that a forest is fitted on, at most (about). Unpruned trees grow with their rows, and the
# fitted forest has to fit in memory wherever it scores. All test rows are still predicted.
MAX_FITTING_ROWS = 100_000


def models_name(spark: SparkSession, tables_dir: str, client_files: tuple[str, ...] | None = None) -> str:
    """Name under which the models of the current tables and model definitions are published.

    With ``client_files``, of the client documents from these files alone.
    """
    state = tables_version(spark, tables_dir, ("client_docs", "registrations"))
    files = f" {sorted(client_files)}" if client_files else ""
    tag = hashlib.sha1(f"{tables_dir.rstrip('/')} {state}{files}".encode()).hexdigest()[:12]
    return posixpath.join("models", MODEL_VERSION, tag)


def latest_name(tables_dir: str) -> str:
    """Name under which the models fitted last on the tables of a folder are published."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join("latest_models", MODEL_VERSION, tag)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a model is saved at ``path``."""
    try:
        spark.read.text(posixpath.join(path, "metadata"))
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


# --- segmentation ---------------------------------------------------------------------------


def segmentation_inputs(view: DataFrame):
    """Segmentation rows with z columns, the scaling, and the active z column names."""
    rows = features.segmentation_rows(view)
    scaling = features.fit_scaling(rows)
    return features.standardize(rows, scaling), scaling, features.active_z(scaling)


def segmentation_columns(view: DataFrame) -> DataFrame:
    """The segmentation rows of ``view`` with their client, plate and features alone."""
    return features.segmentation_rows(view).select(
        "clients_doc_id", "immatriculation_immatriculation", *[source for source, _ in features.SEGMENT_FEATURES])


def split_rows(labelled: DataFrame, seed: int = SEED, share: float = TRAIN_SHARE) -> DataFrame:
    """Exact split of complete labelled rows: the first floor(share * n) rows in a seeded hash
    order are ``train``. Numbering uses bucketed ids (no single-task global sort).

    Equal rows are counted first and numbered together. At the end each is repeated, in pieces that are dealt over the
    cluster, so a client with very many rows fills no task."""
    complete = labelled.where(F.col("vehicle_category").isNotNull())
    for c in features.CLIENT_FEATURES:
        complete = complete.where(F.col(c).isNotNull())
    h = F.xxhash64(F.lit(seed), "doc_id", "immatriculation", "vehicle_category")
    counted = complete.groupBy(*complete.columns).agg(F.count(F.lit(1)).alias("__copies"))
    numbered = sequential_ids(counted.withColumn("__h", h), ["__h", "doc_id", "vehicle_category"], "__last",
                              bucket_expr=F.shiftright(F.col("__h"), 44), copies="__copies")
    n = complete.agg(F.count(F.lit(1)).alias("__n"))
    exact = Fraction(str(share))
    cut = F.expr(f"(__n * {exact.numerator}) div {exact.denominator}")
    train = F.greatest(F.lit(0), F.least(F.col("__copies"), cut - F.col("__last") + F.col("__copies")))
    parts = F.array(F.struct(F.lit("train").alias("split"), train.alias("copies")),
                    F.struct(F.lit("test").alias("split"), (F.col("__copies") - train).alias("copies")))
    dealt = numbered.crossJoin(F.broadcast(n)).withColumn("__part", F.explode(parts)).where("__part.copies > 0")
    return repeat_rows(dealt.select(*complete.columns, "__part.*"), "copies", spread_chunks=True)


@dataclass
class CategoryData:
    """Everything derived from the input tables on the way to the category model.

    Labels, split and vocabulary are made when first used; the segments alone don't need them.
    """

    spark: SparkSession
    tables_dir: str
    name: str
    folder: str
    clean: DataFrame
    view: DataFrame
    z_rows: DataFrame
    z_cols: list
    kmeans: KMeansModel
    clustered: DataFrame
    profile: DataFrame
    view_categories: DataFrame
    client_files: tuple[str, ...] | None = None
    fitted: dict = field(default_factory=dict)

    @cached_property
    def labelled(self) -> DataFrame:
        return stored(label_clients(self.clean, self.view_categories))

    @cached_property
    def split(self) -> DataFrame:
        return stored(split_rows(self.labelled))

    @cached_property
    def vocab_df(self) -> DataFrame:
        return features.vocabulary(self.clean)

    @cached_property
    def vocab(self) -> dict:
        return features.vocabulary_lists(self.vocab_df)

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


_CACHE: dict = {}


def category_data(spark: SparkSession, tables_dir: str, client_files: tuple[str, ...] | None = None) -> CategoryData:
    """Build (or reuse within this session) the segmentation, labels and split for ``tables_dir``.

    With ``client_files``, only client documents that came in these files are used.
    """
    name = models_name(spark, tables_dir, client_files)
    key = (id(spark), name, lake_path(spark))
    if key in _CACHE:
        return _CACHE[key]
    folder = published(spark, name) or posixpath.join(new_run(spark), "models")
    docs = read_table(spark, tables_dir, "client_docs")
    clean = stored(client_plan.clean(docs.where(F.col("source_file").isin(*client_files)) if client_files else docs))
    view = stored(lake_plan.owner_view(read_table(spark, tables_dir, "registrations"), clean))
    z_rows, _, z_cols = segmentation_inputs(view)
    vectors = segments.assemble(z_rows, z_cols)
    kmeans_path = posixpath.join(folder, "segments_kmeans")
    if _exists(spark, kmeans_path):
        kmeans = KMeansModel.load(kmeans_path)
    else:
        kmeans = segments.fit_kmeans(vectors, k=4, seed=SEED)
        kmeans.write().overwrite().save(kmeans_path)
    clustered = segments.refine_to_fixed_point(segments.assign(kmeans, vectors), z_cols)
    profile = segments.profile(clustered)
    named = clustered.join(F.broadcast(profile.select("cluster", "vehicle_category")), "cluster")
    outside = view.where(~_segmentation_condition()).withColumn("vehicle_category", F.lit(None).cast("string"))
    view_categories = named.select("clients_immatriculation", "vehicle_category").unionByName(
        outside.select("clients_immatriculation", "vehicle_category")
    )
    data = CategoryData(spark, tables_dir, name, folder, clean, view, z_rows, z_cols, kmeans, clustered, profile,
                        view_categories, client_files)
    _CACHE[key] = data
    return data


def label_clients(clean: DataFrame, view_categories: DataFrame) -> DataFrame:
    """Every clean client paired with every owner-view row on its plate, taking that row's category;
    a client without one appears once with NULL.

    The view side is first reduced to (plate, category, count), so a plate held by many view rows is
    a few rows in the join; the pairs are then regenerated by repeating each joined row ``count`` times
    where the client rows already are. The clients of a plate that very many share are dealt over several tasks.
    """
    counted = view_categories.groupBy("clients_immatriculation", "vehicle_category").agg(F.count(F.lit(1)).alias("__pairs"))
    joined = split_join(clean, counted, "immatriculation", "clients_immatriculation", "left").drop("clients_immatriculation")
    return repeat_rows(joined, "__pairs")


def _segmentation_condition():
    cond = F.lit(True)
    for src, _ in features.SEGMENT_FEATURES:
        cond = cond & F.col(src).isNotNull()
    return cond


# --- the category forest --------------------------------------------------------------------

FOREST = "category_forest"


def is_fitting_row(train: DataFrame, max_rows: int = MAX_FITTING_ROWS) -> Column:
    """True for all training rows, or for about ``max_rows`` of a larger table, drawn by a hash of the client."""
    share = max_rows / max(1, train.count())
    if share >= 1:
        return F.lit(True)
    steps = 2**40
    return F.pmod(F.xxhash64(F.lit("fitting"), "doc_id"), F.lit(steps)) < F.lit(int(share * steps))


def fitting_rows(train: DataFrame, max_rows: int = MAX_FITTING_ROWS) -> DataFrame:
    """The training rows that forests are fitted on."""
    return train.where(is_fitting_row(train, max_rows))


def forest_model(data: CategoryData, name: str = FOREST, numeric=features.NUMERIC_FEATURES,
                 categorical=features.CATEGORICAL_FEATURES) -> PipelineModel:
    """The saved forest for these tables, fitted on the training rows when not saved yet.

    The pipeline holds the vocabulary, and the vocabulary table is saved beside it.
    """
    if name in data.fitted:
        return data.fitted[name]
    path = posixpath.join(data.folder, name)
    pipeline_path = posixpath.join(path, "pipeline")
    if _exists(data.spark, pipeline_path):
        model = PipelineModel.load(pipeline_path)
        data.fitted[name] = model
    else:
        grown = forest.grown_forest(fitting_rows(data.train), data.vocab, numeric, categorical, seed=SEED)
        grown.write().overwrite().save(pipeline_path)
        model = PipelineModel.load(pipeline_path)
        data.vocab_df.write.mode("overwrite").parquet(posixpath.join(path, "vocabulary"))
        data.fitted[name] = model
        if name == FOREST:
            write_training_report(data)
            publish(data.spark, data.name, data.folder)
            if data.client_files is None:
                publish(data.spark, latest_name(data.tables_dir), data.folder)
    return model


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("doc_id", "vehicle_category", "predicted")


def saved_predictions(data: CategoryData, key: str, compute) -> DataFrame:
    """Test-row predictions of one model, scored once per session and read from a checkpoint after."""
    cache_key = f"{key}__predictions"
    if cache_key not in data.fitted:
        data.fitted[cache_key] = cut_lineage(compute())
    return data.fitted[cache_key]


def forest_test_rows(data: CategoryData) -> DataFrame:
    """Test rows with their plate, features and the forest's prediction."""
    # Fitting the forest scores the test rows for its report, and those are kept.
    model = forest_model(data)
    return saved_predictions(data, FOREST, lambda: model.transform(data.test).select(
        "doc_id", "immatriculation", *features.CLIENT_FEATURES, "vehicle_category", "predicted"))


def forest_test_predictions(data: CategoryData) -> DataFrame:
    return forest_test_rows(data).select("doc_id", "vehicle_category", "predicted")


_LOADED: dict = {}


def scoring_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, dict]:
    """The category forest and its vocabulary, from their saved files alone.

    A model is fitted only if none is saved for the training tables as they are. If those tables are
    gone, the model saved last for ``tables_dir`` is used.
    """
    try:
        folder = published(spark, models_name(spark, tables_dir))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        folder = published(spark, latest_name(tables_dir))
        if folder is None:
            raise
    if folder is None:
        data = category_data(spark, tables_dir)
        forest_model(data)
        folder = data.folder
    key = (id(spark), folder)
    if key not in _LOADED:
        path = posixpath.join(folder, FOREST)
        vocab = features.vocabulary_lists(spark.read.parquet(posixpath.join(path, "vocabulary")))
        _LOADED[key] = PipelineModel.load(posixpath.join(path, "pipeline")), vocab
    return _LOADED[key]


def write_training_report(data: CategoryData) -> None:
    """Feature importances, confusion matrix, accuracy and dropped-row count beside the model."""
    path = posixpath.join(data.folder, FOREST, "report")
    scored = forest_test_predictions(data)
    evaluation.importances(forest_model(data).stages[-1]).write.mode("overwrite").parquet(posixpath.join(path, "importance"))
    evaluation.confusion_matrix(scored).write.mode("overwrite").parquet(posixpath.join(path, "confusion"))
    dropped = data.labelled.count() - data.split.count()
    acc = evaluation.accuracy_and_majority(scored).select(
        "accuracy", "majority_share", F.lit(dropped).cast("bigint").alias("rows_dropped_missing_label_or_feature")
    )
    acc.write.mode("overwrite").parquet(posixpath.join(path, "metrics"))


# --- jobs over the input tables -------------------------------------------------------------


def run_feature_variance(spark, tables_dir):
    """Sample variance of each numeric owner-view column, flagging constant columns."""
    from autolake.operators.profiling import column_variance

    view = lake_plan.owner_view_from_tables(spark, tables_dir)
    cols = ["immatriculation_puissance", "immatriculation_nbplaces", "immatriculation_nbportes", "immatriculation_prix",
            "clients_age", "clients_taux", "clients_nbenfantsacharge"]
    return column_variance(view, cols)


def run_standardized_features(spark, tables_dir):
    """Z-scores of the five segmentation features over the owner-view rows that have them all."""
    view = lake_plan.owner_view_from_tables(spark, tables_dir)
    z_rows, _, _ = segmentation_inputs(view)
    return z_rows.select(
        "clients_doc_id", F.col("immatriculation_immatriculation").alias("immatriculation"),
        *[z for _, z in features.SEGMENT_FEATURES],
    )


def run_kmeans_segments(spark, tables_dir):
    """Owner segments: k-means (k = 4, seed 123) on the standardized features."""
    data = category_data(spark, tables_dir)
    return data.clustered.select("clients_doc_id", F.col("immatriculation_immatriculation").alias("immatriculation"), "cluster")


def run_elbow_curve(spark, tables_dir):
    """Within-cluster sum of squares for 1 to 15 clusters, to choose the number of segments."""
    z_rows, _, z_cols = segmentation_inputs(stored(segmentation_columns(lake_plan.owner_view_from_tables(spark, tables_dir))))
    vectors = cut_lineage(segments.assemble(z_rows.select(*z_cols), z_cols), spread_rows=True)
    return segments.elbow_curve(vectors, z_cols, max_k=15, seed=SEED)


def run_pca_projection(spark, tables_dir):
    """Standardized owner features projected on their first two principal components."""
    z_rows, _, z_cols = segmentation_inputs(stored(segmentation_columns(lake_plan.owner_view_from_tables(spark, tables_dir))))
    axes = features.principal_axes(z_rows, z_cols, 2)
    projected = features.project(z_rows, z_cols, axes)
    return projected.select("clients_doc_id", F.col("immatriculation_immatriculation").alias("immatriculation"), "pc1", "pc2")


def run_segment_profile(spark, tables_dir):
    """Per segment: size, unscaled means, dominant status and length class, and its category name."""
    return category_data(spark, tables_dir).profile


def run_labelled_clients(spark, tables_dir):
    """Each cleaned client with the category of every owner-view row sharing its plate."""
    return category_data(spark, tables_dir).labelled.select("doc_id", "immatriculation", "vehicle_category")


def run_category_vocabulary(spark, tables_dir):
    """The code list of the categorical inputs and the label, in code-point order."""
    clean = client_plan.clean_clients_from_tables(spark, tables_dir)
    return features.vocabulary(clean)


def run_train_test_split(spark, tables_dir):
    """Exact 70/30 split of the complete labelled rows, repeatable for the same input and seed."""
    return category_data(spark, tables_dir).split.select("doc_id", "immatriculation", "split")


def run_train_category_model(spark, tables_dir):
    """Test-row predictions of the category forest; fitting it also saves the model, its
    vocabulary and the training report (importances, confusion matrix, accuracy, dropped rows)."""
    data = category_data(spark, tables_dir)
    return forest_test_predictions(data)


#: The client file that a first model is trained on, before others arrive.
FIRST_CLIENT_FILES = ("clients_batch_a.csv",)


def run_model_refresh(spark, tables_dir):
    """Old and new forest on test clients of files that the old one never saw.

    The old forest knows the clients of ``FIRST_CLIENT_FILES`` alone and is applied from its saved files. The new one is
    fitted on all clients and stays the current model; the accuracy of both is written next to it.
    """
    old = category_data(spark, tables_dir, FIRST_CLIENT_FILES)
    forest_model(old)
    data = category_data(spark, tables_dir)
    later = read_table(spark, tables_dir, "client_docs").where(~F.col("source_file").isin(*FIRST_CLIENT_FILES)).select("doc_id")
    rows = forest_test_rows(data).join(later, "doc_id", "left_semi").withColumnRenamed("predicted", "new_predicted")
    saved_model = PipelineModel.load(posixpath.join(old.folder, FOREST, "pipeline"))
    compared = saved_predictions(data, "refresh", lambda: saved_model.transform(spread(rows)).select(
        "doc_id", "vehicle_category", F.col("predicted").alias("old_predicted"), "new_predicted"))
    hits = [F.avg((F.col(f"{which}_predicted") == F.col("vehicle_category")).cast("int")).alias(f"{which}_accuracy") for which in ("old", "new")]
    compared.agg(*hits).write.mode("overwrite").parquet(posixpath.join(data.folder, "refresh_report"))
    publish(spark, latest_name(tables_dir), data.folder)
    return compared


def run_forest_feature_importance(spark, tables_dir):
    """Importance of each client feature in the category forest (sums to one)."""
    data = category_data(spark, tables_dir)
    return evaluation.importances(forest_model(data).stages[-1])


def run_forest_out_of_bag(spark, tables_dir):
    """Error of the category forest on training rows, each predicted by trees that never saw it.

    The trees are those of the forest's definition, grown again in parts of which the unseen rows are known.
    """
    data = category_data(spark, tables_dir)
    if "out_of_bag" not in data.fitted:
        drawn = out_of_bag.with_draws(data.train, is_fitting_row(data.train), seed=SEED)
        voted = out_of_bag.out_of_bag_predictions(drawn, data.vocab, seed=SEED)
        predicted = drawn.join(voted, "row", "left").select("vehicle_category", "predicted")
        data.fitted["out_of_bag"] = cut_lineage(out_of_bag.error_by_category(predicted))
    return data.fitted["out_of_bag"]


FIVE_FEATURES_CATEGORICAL = ("sexe", "situationfamiliale")


def run_forest_without_second_car(spark, tables_dir):
    """Test predictions of the forest variant without the second-car flag."""
    data = category_data(spark, tables_dir)
    return saved_predictions(data, "category_forest_five", lambda: predictions(
        forest_model(data, "category_forest_five", features.NUMERIC_FEATURES, FIVE_FEATURES_CATEGORICAL), data.test))


def run_forest_tree_nodes(spark, tables_dir):
    """Node table of the first tree of the saved category forest."""
    data = category_data(spark, tables_dir)
    return evaluation.tree_nodes(forest_model(data).stages[-1], tree_id=0)


def pruned_tree(data: CategoryData) -> tuple[pruning.PrunedTree, pruning.CountedTree]:
    if "tree" not in data.fitted:
        data.fitted["tree"] = pruning.fit_pruned_tree(data.train, data.vocab, seed=SEED)
    return data.fitted["tree"]


def run_decision_tree_classifier(spark, tables_dir):
    """Test predictions of a pruned classification tree on the six client features."""
    data = category_data(spark, tables_dir)
    return saved_predictions(data, "tree", lambda: pruned_tree(data)[0].predict(data.test).select(
        "doc_id", "vehicle_category", "predicted"))


def run_tree_cross_validation(spark, tables_dir):
    """Share of held-out rows that the pruned tree gets wrong in ten-fold cross-validation, by complexity.

    All rows of a client share a fold. ``cv_error_sd`` is the deviation of the error between folds.
    """
    data = category_data(spark, tables_dir)
    complexities = ("0", "0.001", "0.005", "0.01", "0.02", "0.05")
    wrong, sizes = pruning.cross_validated_errors(data.train, data.vocab, map(Fraction, complexities), seed=SEED)
    shares = (wrong[sizes > 0] / sizes[sizes > 0, None]).T
    rows = [(float(c), float(w.sum() / max(1, sizes.sum())), float(s.std(ddof=1)) if len(s) > 1 else None) for c, w, s in zip(complexities, wrong.T, shares)]
    return spark.createDataFrame(rows, "complexity double, cv_error double, cv_error_sd double")


def run_prune_category_tree(spark, tables_dir):
    """Errors of every tree between the pruned one and the root, to choose how large the tree should be.

    The pruned tree is saved with the other models, next to its accuracy on the test rows.
    """
    data = category_data(spark, tables_dir)
    pruned, tree = pruned_tree(data)
    path = posixpath.join(data.folder, "pruned_tree")
    pruned.save(spark, path)
    report = evaluation.accuracy_and_majority(run_decision_tree_classifier(spark, tables_dir))
    report.write.mode("overwrite").parquet(posixpath.join(path, "report"))
    return pruning.pruning_path(data.train, data.vocab, tree, seed=SEED)


def boosted_model(data: CategoryData) -> SoftmaxBoosting:
    if "boosted" not in data.fitted:
        data.fitted["boosted"] = SoftmaxBoosting(data.vocab, features.NUMERIC_FEATURES, FIVE_FEATURES_CATEGORICAL).fit(data.train)
    return data.fitted["boosted"]


def run_boosted_tree_classifier(spark, tables_dir):
    """Test predictions of boosted trees over five client features."""
    data = category_data(spark, tables_dir)
    return saved_predictions(data, "boosted", lambda: boosted_model(data).probabilities(data.test).select(
        "doc_id", "vehicle_category", "predicted"))


def run_class_probabilities(spark, tables_dir):
    """Boosted-model probability of every category for each test client, and whether it passes one half."""
    data = category_data(spark, tables_dir)
    scored = boosted_model(data).probabilities(data.test.dropDuplicates(["doc_id"]))
    names = F.array(*map(F.lit, data.vocab[classifiers.LABEL]))
    pairs = F.explode(F.arrays_zip(names.alias("category"), F.col("probabilities").alias("p")))
    return scored.select("doc_id", pairs.alias("r")).select("doc_id", "r.category", "r.p", (F.col("r.p") > 0.5).alias("above_half"))


def svm_model(data: CategoryData) -> classifiers.KernelSvm:
    if "svm" not in data.fitted:
        data.fitted["svm"] = classifiers.KernelSvm(data.vocab, seed=SEED).fit(data.train)
    return data.fitted["svm"]


def run_kernel_svm_classifier(spark, tables_dir):
    """Test predictions of the Gaussian-kernel support vector classifier over five client features."""
    data = category_data(spark, tables_dir)
    return saved_predictions(data, "svm", lambda: svm_model(data).predict(data.test).select(
        "doc_id", "vehicle_category", "predicted"))


def run_holdout_confusion_matrix(spark, tables_dir):
    """Forest test predictions against true categories, all nine cells included."""
    return evaluation.confusion_matrix(forest_test_predictions(category_data(spark, tables_dir)))


def run_model_comparison_report(spark, tables_dir):
    """Accuracy and majority share of the five models on the same split. The models are fitted
    concurrently: each fit is its own Spark job, and the smaller ones leave cores idle."""
    data = category_data(spark, tables_dir)
    data.split, data.vocab  # made once, before all models ask for them
    jobs = {
        "forest": lambda: forest_test_predictions(data),
        "forest_five": lambda: run_forest_without_second_car(spark, tables_dir),
        "tree": lambda: run_decision_tree_classifier(spark, tables_dir),
        "boosted": lambda: run_boosted_tree_classifier(spark, tables_dir),
        "svm": lambda: run_kernel_svm_classifier(spark, tables_dir),
    }
    scored = dict(zip(jobs, lake_plan.run_concurrently(list(jobs.values()))))
    parts = []
    for name, df in scored.items():
        stats = evaluation.accuracy_and_majority(df)
        parts.append(stats.select(F.explode(F.array(
            F.struct(F.lit(name).alias("model"), F.lit("accuracy").alias("metric"), F.col("accuracy").cast("double").alias("value")),
            F.struct(F.lit(name).alias("model"), F.lit("majority_share").alias("metric"), F.col("majority_share").cast("double").alias("value")),
        )).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# --- reference SQL (DuckDB) ----------------------------------------------------------------

_VIEW_SQL = "WITH clients_clean AS (" + client_plan.CLEAN_CLIENTS_SQL + "), v AS (" + lake_plan.V_CLIENTS_SQL + ")"

FEATURE_VARIANCE_SQL = _VIEW_SQL + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(var_samp({c}) AS DOUBLE) AS variance, coalesce(min({c}) = max({c}), true) AS constant FROM v"
    for c in ["immatriculation_puissance", "immatriculation_nbplaces", "immatriculation_nbportes", "immatriculation_prix",
              "clients_age", "clients_taux", "clients_nbenfantsacharge"]
)

_SEG = [src for src, _ in features.SEGMENT_FEATURES]

STANDARDIZED_FEATURES_SQL = _VIEW_SQL + """,
s AS (SELECT * FROM v WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _SEG) + """),
st AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{i}, stddev_samp({c}) AS s_{i}, min({c}) = max({c}) AS c_{i}" for i, c in enumerate(_SEG)
) + """ FROM s)
SELECT clients_doc_id, immatriculation_immatriculation AS immatriculation, """ + ", ".join(
    f"CASE WHEN NOT c_{i} AND s_{i} > 0 THEN ({src} - m_{i}) / s_{i} END AS {z}"
    for i, (src, z) in enumerate(features.SEGMENT_FEATURES)
) + " FROM s CROSS JOIN st"

CATEGORY_VOCABULARY_SQL = "WITH c AS (" + client_plan.CLEAN_CLIENTS_SQL + """),
vals AS (
  SELECT DISTINCT 'sexe' AS column_name, sexe AS value FROM c WHERE sexe IS NOT NULL
  UNION SELECT DISTINCT 'situationfamiliale', situationfamiliale FROM c WHERE situationfamiliale IS NOT NULL
  UNION SELECT DISTINCT 'deuxiemevoiture', deuxiemevoiture FROM c WHERE deuxiemevoiture IS NOT NULL
  UNION SELECT 'vehicle_category', 'Familiale' UNION SELECT 'vehicle_category', 'Citadine'
  UNION SELECT 'vehicle_category', 'Berline de Luxe'
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS idx FROM vals
"""

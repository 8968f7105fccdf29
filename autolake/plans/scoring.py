"""Scoring with the saved category model, shared by the batch prospect run and the stream.

One transform conforms inputs to the model's domains, predicts, masks predictions of incomplete
rows, and encodes the result rows (second car as 1/0, text without padding). Rows are checked
against the result table's constraints before any write; failing rows go to a rejects output.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.functions.recode import FAMILY_STATUSES, SEX_SCORING, keep_in_domain, recode
from autolake.models.features import CLIENT_FEATURES
from autolake.operators.constraints import passing_rows
from autolake.operators.relational import sequential_ids
from autolake.plans import prospects as prospect_plan
from autolake.plans import results as result_plan
from autolake.plans import training as training_plan
from autolake.session import cut_lineage, new_run, publish, spread
from autolake.sources.tables import read_table

RESULT_COLUMNS = result_plan.RESULT_SCHEMA.fieldNames()


def conform(df: DataFrame) -> DataFrame:
    """Sex F/H (M and H are both male), canonical family statuses only, anything else NULL."""
    return df.withColumns({
        "sexe": recode("sexe", SEX_SCORING),
        "situationfamiliale": keep_in_domain("situationfamiliale", FAMILY_STATUSES),
    })


def predict_category(model: PipelineModel, vocab: dict, rows: DataFrame) -> DataFrame:
    """Add ``categorie``: the model's prediction, NULL when any of the six features is NULL.

    A NULL feature would fail the pipeline, and skipping the row would lose it, so missing values
    get placeholders, the row is scored, and the prediction is masked afterwards.
    """
    complete = F.lit(True)
    for c in CLIENT_FEATURES:
        complete = complete & F.col(c).isNotNull()
    placeholders = {}
    for c in CLIENT_FEATURES:
        fill = F.lit(vocab[c][0]) if c in vocab else F.lit(0)
        placeholders[f"__in_{c}"] = F.coalesce(F.col(c), fill.cast(rows.schema[c].dataType))
    staged = rows.withColumn("__complete", complete).withColumns(placeholders)
    originals = {c: f"__orig_{c}" for c in CLIENT_FEATURES}
    staged = staged.withColumnsRenamed(originals).withColumnsRenamed({f"__in_{c}": c for c in CLIENT_FEATURES})
    staged = spread(staged.withColumn("vehicle_category", F.lit(None).cast("string")))
    scored = model.transform(staged)
    keep = [c for c in rows.columns if c not in CLIENT_FEATURES]
    return scored.select(
        *keep,
        *[F.col(f"__orig_{c}").alias(c) for c in CLIENT_FEATURES],
        F.when(F.col("__complete"), F.col("predicted")).alias("categorie"),
    )


def encode(df: DataFrame) -> DataFrame:
    """Result-table typing: second car 1 for true and 0 for false."""
    return df.withColumn("deuxiemevoiture", F.col("deuxiemevoiture").cast("int"))


def as_model_input(df: DataFrame) -> DataFrame:
    """The model codes second car as the clean client text ``true`` / ``false``."""
    return df.withColumn("deuxiemevoiture", F.when(F.col("deuxiemevoiture"), F.lit("true")).when(
        ~F.col("deuxiemevoiture"), F.lit("false")))


def score_prospect_rows(model: PipelineModel, vocab: dict, loaded: DataFrame) -> DataFrame:
    """Loaded prospects -> result rows: ids renumbered from 1 in prospect id order."""
    renumbered = sequential_ids(loaded.withColumnRenamed("id", "__prospect_id"), ["__prospect_id"], "id")
    conformed = as_model_input(conform(renumbered))
    flag = conformed.withColumn("__flag", F.col("deuxiemevoiture") == "true")
    scored = predict_category(model, vocab, flag)
    return scored.withColumn("deuxiemevoiture", F.col("__flag").cast("int")).select(*RESULT_COLUMNS)


def replace_results(spark: SparkSession, rows: DataFrame, target: str, rejects: str) -> DataFrame:
    """Check constraints, write failing rows to ``rejects`` and replace ``target`` with the rest.

    The scored rows are materialised once (a reliable checkpoint), so the checks and the two
    writes read saved rows instead of scoring every prospect three times.
    """
    good, bad = passing_rows(cut_lineage(rows), result_plan.RESULT_RULES)
    duplicate_ids = good.groupBy("id").count().where(F.col("count") > 1).limit(1).count()
    if duplicate_ids:
        raise RuntimeError("result ids are not unique; the result table was left unchanged")
    bad.write.mode("overwrite").parquet(rejects)
    good.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_score_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the loaded prospects with the saved model and replace the validated result table."""
    return score_prospects_into(spark, tables_dir, new_run(spark))


def score_prospects_into(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Score the loaded prospects into ``folder``, which then replaces the current result table.

    Readers find the new rows through ``results.current_results``; what reads an earlier table goes on reading it.
    """
    model, vocab = training_plan.scoring_model(spark, tables_dir)
    loaded = prospect_plan.parsed(read_table(spark, tables_dir, "prospects"))
    rows = score_prospect_rows(model, vocab, loaded)
    results = replace_results(spark, rows, posixpath.join(folder, result_plan.BATCH), posixpath.join(folder, "rejects"))
    publish(spark, result_plan.CURRENT, folder)
    return results


def repaired(stored: DataFrame) -> DataFrame:
    """Stored results without the padding of an earlier writer; its mark for missing text becomes NULL."""
    trimmed = {c: F.nullif(F.trim(F.col(c)), F.lit("NA")) for c in result_plan.TEXT_COLUMNS}
    return stored.withColumns(trimmed).select(*RESULT_COLUMNS)


def run_rescore_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results with the category that the current model gives them, beside the stored one.

    Rows whose second-car flag is not 0 or 1 are written to a rejects output; the number of results whose category
    changed is written as well.
    """
    model, vocab = training_plan.scoring_model(spark, tables_dir)
    stored = repaired(read_table(spark, tables_dir, "marketing_results"))
    usable = F.coalesce(F.col("deuxiemevoiture").isin(0, 1), F.lit(False))
    folder = new_run(spark)
    stored.where(~usable).write.parquet(posixpath.join(folder, "rejects"))
    flagged = stored.where(usable).withColumnRenamed("categorie", "old_categorie").withColumn("deuxiemevoiture", F.col("deuxiemevoiture") == 1)
    scored = predict_category(model, vocab, as_model_input(conform(flagged)))
    rescored = scored.withColumn("deuxiemevoiture", (F.col("deuxiemevoiture") == "true").cast("int"))
    columns = [*RESULT_COLUMNS[:-1], "old_categorie", "categorie"]
    rescored.select(*columns).write.parquet(posixpath.join(folder, "rescored"))
    results = spark.read.parquet(posixpath.join(folder, "rescored"))
    changed = F.count_if(~F.col("categorie").eqNullSafe(F.col("old_categorie"))).alias("changed")
    results.agg(F.count(F.lit(1)).alias("results"), changed).write.parquet(posixpath.join(folder, "report"))
    return results


def category_mix(scored: DataFrame) -> DataFrame:
    """Predicted categories of scored rows, counted by family status and sex; NULL is a value of its own."""
    count = lambda condition, name: F.count_if(condition).alias(name)
    return scored.groupBy("situationfamiliale", "sexe").agg(
        count(F.col("categorie") == "Familiale", "familiale"),
        count(F.col("categorie") == "Citadine", "citadine"),
        count(F.col("categorie") == "Berline de Luxe", "berline_de_luxe"),
        count(F.col("categorie").isNull(), "unpredicted"),
        F.count(F.lit(1)).alias("prospects"),
    )


def run_prospect_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marketing view of a scoring run: predicted categories by family status and sex."""
    return category_mix(run_score_prospects(spark, tables_dir))

"""Training, scoring and retraining jobs over the labelled and production rows."""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import metrics
from shoplens.operators import models as ml
from shoplens.operators import profile
from shoplens.operators import registry as reg
from shoplens.operators.experiments import model_versions
from shoplens.operators.features import FEATURES, complete_rows, stratified_split
from shoplens.plans.common import table, tables
from shoplens.session import new_work_dir, written
from shoplens.sources.files import parquet_sink

SWEEP_CS = (0.01, 0.1, 1.0, 10.0)


def _held_out(rows: DataFrame) -> F.Column:
    """Held-out rows: every fifth key."""
    return (F.col("row_id") % 5) == 0


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on raw features; class-1 probability of held-out rows."""
    rows = complete_rows(table(spark, base_dir, "fit_rows"))
    model = ml.fit_logistic(rows.where(~_held_out(rows)), "target", C=1.0)
    scored = ml.score(model, rows.where(_held_out(rows)))
    p1 = F.col("probabilities")[1]
    return scored.select("row_id", (p1 > 0.5).cast("bigint").alias("prediction"), p1.alias("probability_1"))


def train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest of 100 trees (square-root features, seed 42); predictions of held-out rows."""
    rows = complete_rows(table(spark, base_dir, "fit_rows"))
    model = ml.fit_forest(rows.where(~_held_out(rows)), "target", trees=100, seed=42)
    return ml.score(model, rows.where(_held_out(rows))).select("row_id", "prediction")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much accuracy a random forest loses on test rows when one feature's values are exchanged among them."""
    split = written(stratified_split(complete_rows(table(spark, base_dir, "fit_rows")), "row_id", "target", 0.2, 42), "importance_split")
    model = ml.fit_forest(split.where("split = 'train'"), "target", trees=100, seed=42)
    return ml.feature_importance(model, split.where("split = 'test'"), "target")


def train_mlp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network with hidden layers 32 and 16 on standardised features; three-class held-out scores."""
    rows = complete_rows(table(spark, base_dir, "fit_rows"))
    model = ml.fit_mlp(rows.where(~_held_out(rows)), "label3", classes=3, hidden=(32, 16), seed=42)
    return ml.score(model, rows.where(_held_out(rows))).select("row_id", "probabilities", "prediction")


def score_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-class logistic model from the labelled rows applied to production rows, with class names."""
    fit, scored_rows, names = tables(spark, base_dir, "fit_rows", "scored_rows", "class_names")
    model = ml.fit_logistic(fit, "label3", C=1.0, family="multinomial")
    scored = ml.score(model, scored_rows).withColumn("prediction3", F.col("prediction"))
    named = metrics.decode_labels(scored, names, "prediction3")
    return named.select("row_id", "probabilities", F.col("prediction").cast("int").alias("predicted_class"),
                        "predicted_name")


def train_and_reload_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, fit scaler + three-class logistic model, report, save as one unit, reload and compare."""
    out = out_dir or new_work_dir(spark, "train_and_reload_classifier")
    rows = complete_rows(table(spark, base_dir, "fit_rows"))
    parquet_sink(profile.profile_shape(rows), f"{out}/reports/shape")
    parquet_sink(profile.value_counts(rows, "label3"), f"{out}/reports/class_counts")
    split = stratified_split(rows, "row_id", "label3", 0.2, 42)
    model = ml.fit_logistic(split.where(F.col("split") == "train"), "label3", C=1.0, family="multinomial",
                            scaled=True)
    model.write().overwrite().save(f"{out}/model")
    reloaded = PipelineModel.load(f"{out}/model")
    test = split.where(F.col("split") == "test")
    first = ml.score(model, test, keep=["label3", *FEATURES]).select(
        "row_id", "label3", *FEATURES, F.col("prediction").alias("first_prediction"))
    both = ml.score(reloaded, first, keep=["label3", "first_prediction"])
    result = both.select("row_id", "label3", F.col("first_prediction").alias("prediction"),
                         F.col("prediction").alias("reloaded_prediction"))
    parquet_sink(result, f"{out}/predictions")
    saved = spark.read.parquet(f"{out}/predictions")
    parquet_sink(metrics.macro_metrics(saved, "label3", "prediction"), f"{out}/reports/metrics")
    parquet_sink(metrics.confusion_matrix(saved, "label3", "prediction"), f"{out}/reports/confusion_matrix")
    return saved


def log_sweep(rows: DataFrame, root: str, experiment: str = "risk-logreg-sweep", model_name: str = "risk_logreg") -> DataFrame:
    """Fit scaled logistic regressions for C in 0.01, 0.1, 1, 10 on one split of ``rows`` and log each run.

    Every run appends a record (name, seven parameters, four metrics, model location) to ``<root>/runs`` and gets the
    next version of the model name.  Returns the four test metrics of each run.
    """
    spark = rows.sparkSession
    split = written(stratified_split(rows, "row_id", "target", 0.2, 42).select("row_id", "split", "target", *FEATURES), "sweep_split")
    test = split.where(F.col("split") == "test")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    scored, records = [], []
    for C, model in ml.fit_logistic_sweep(split.where(F.col("split") == "train"), "target", SWEEP_CS).items():
        run_name, run_id = f"logistic_regression_C_{float(C)}", uuid.uuid4().hex
        uri = reg.archive_model(model, root, run_name, reg.stamp(), run_id)
        scored.append(ml.score(model, test, keep=["target"]).select(
            F.lit(run_id).alias("run_id"), F.lit(run_name).alias("run_name"), F.lit(float(C)).alias("C"), "target", "prediction"))
        params = {"model": "LogisticRegression", "dataset": "fit_rows", "C": str(float(C)), "max_iter": "1000",
                  "solver": "lbfgs", "test_size": "0.2", "random_state": "42"}
        records.append((run_id, experiment, run_name, model_name, started, "FINISHED", params, uri))
    metric_rows = metrics.binary_metrics_by(functools.reduce(DataFrame.unionByName, scored), ["run_id", "run_name", "C"])
    result = written(metric_rows.drop("n_rows").coalesce(1), "sweep_metrics")
    metric_map = F.create_map(*[x for m in ("accuracy", "precision", "recall") for x in (F.lit(m), F.col(m))],
                              F.lit("f1_score"), F.col("f1"))
    meta = spark.createDataFrame(records, "run_id string, experiment string, run_name string, model_name string, started_at timestamp, "
                                          "status string, params map<string,string>, model_uri string")
    runs = meta.join(F.broadcast(result.select("run_id", metric_map.alias("metrics"))), "run_id") \
        .select(*[f.name for f in reg.RUNS_SCHEMA.fields]).coalesce(1)
    reg.append_rows(runs, f"{root}/runs")
    parquet_sink(model_versions(spark.read.parquet(f"{root}/runs")), f"{root}/versions")
    return result.select("run_name", "C", "accuracy", "precision", "recall", "f1")


def regularization_sweep(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Four logged regressions of different regularisation on one split, with their test metrics."""
    rows = complete_rows(table(spark, base_dir, "fit_rows"))
    return log_sweep(rows, root or new_work_dir(spark, "regularization_sweep"))


def best_run_scoring(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Log the four regressions, find the run with the best test accuracy and score the production rows with its saved model."""
    root = root or new_work_dir(spark, "best_run_scoring")
    fit, production = tables(spark, base_dir, "fit_rows", "scored_rows")
    log_sweep(complete_rows(fit), root, experiment="production-scoring")
    best = reg.best_run(spark.read.parquet(f"{root}/runs"), "production-scoring")
    p1 = F.col("probabilities")[1]
    return reg.score_with_saved_model(spark, best["model_uri"], production).select(
        "row_id", F.lit(best["run_name"]).alias("run_name"), p1.alias("probability_1"), (p1 > 0.5).cast("bigint").alias("prediction"))


DECISION_COLUMNS = ["run_id", "new_model_path", "new_accuracy", "old_accuracy", "decision", "promoted"]


def retrain(rows: DataFrame, root: str, run_id: str | None = None, model_name: str = "rf_model", seed: int = 42) -> DataFrame:
    """Train a forest on ``rows``, archive it, compare it with the production model on the same validation rows, promote it if better.

    Promotion needs the new accuracy, rounded half up to 4 places, strictly above the production model's; ``decision``
    compares unrounded values.  Each run leaves a report and one row in ``<root>/decisions``, which is returned.  A run_id
    that stands there already is not run again.
    """
    spark, when = rows.sparkSession, reg.stamp()
    run_id = run_id or f"run_{when}_{uuid.uuid4().hex[:12]}"
    known = reg.decided(spark, root, run_id)
    if known is not None:
        return known
    rows = complete_rows(rows).where("target is not null").select("row_id", "target", *FEATURES)
    split = written(stratified_split(rows, "row_id", "target", 0.2, seed), "retraining_split")
    train, validation = (split.where(F.col("split") == part) for part in ("train", "test"))
    model = ml.fit_forest(train, "target", trees=100, seed=seed)
    path = reg.archive_model(model, root, model_name, when, uuid.uuid4().hex)
    current = reg.production_model(spark, root)
    scored = ml.score(model, validation, keep=["target", *FEATURES]).drop("probabilities") \
        .withColumnRenamed("prediction", "new_prediction")
    if current is not None:
        scored = ml.score(current[1], scored, keep=["target", "new_prediction"]) \
            .withColumnRenamed("prediction", "old_prediction")
    else:
        scored = scored.withColumn("old_prediction", F.lit(None).cast("bigint"))
    found = scored.agg(F.count(F.lit(1)).alias("n"), *[
        F.avg((F.col(f"{side}_prediction") == F.col("target")).cast("double")).alias(side) for side in ("new", "old")]).first()
    new_acc, old_acc = found["new"], found["old"]
    promoted = old_acc is None or round_half_up(new_acc, 4) > round_half_up(old_acc, 4)
    decision = ("first" if old_acc is None else "better" if new_acc > old_acc
                else "equal" if new_acc == old_acc else "worse")
    record = spark.createDataFrame(
        [(run_id, path, new_acc, old_acc, decision, promoted, train.count(), found["n"],
          dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "run_id string, new_model_path string, new_accuracy double, old_accuracy double, decision string, "
        "promoted boolean, training_rows bigint, validation_rows bigint, decided_at timestamp")
    record.write.mode("overwrite").json(f"{root}/reports/validation_{run_id}")
    reg.append_rows(record, f"{root}/decisions")
    return reg.decided(spark, root, run_id)


def retrain_and_promote(spark: SparkSession, base_dir: str, root: str | None = None, run_id: str | None = None,
                        seed: int = 42) -> DataFrame:
    """Retrain on the labelled rows and decide whether the new model goes into production."""
    root = root or new_work_dir(spark, "retrain_and_promote")
    return retrain(table(spark, base_dir, "fit_rows"), root, run_id, seed=seed).select(*DECISION_COLUMNS)


def retraining_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Retrain twice on one registry, each time on another split: the second model must beat the one in production.

    Returns the decisions of all runs in the registry.
    """
    root = root or new_work_dir(spark, "retraining_history")
    for seed in (42, 43):
        retrain_and_promote(spark, base_dir, root=root, seed=seed)
    return spark.read.parquet(f"{root}/decisions").select(*DECISION_COLUMNS)


def retrain_against_production(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Put a model from the labelled rows into production, retrain on newer production rows and keep the better one."""
    root = root or new_work_dir(spark, "retrain_against_production")
    production, runs = None, None
    for number, rows in enumerate(tables(spark, base_dir, "fit_rows", "scored_rows"), 1):
        run = retrain(rows, root, f"run_{number}")
        production = number if run.first()["promoted"] else production
        run = run.select(F.lit(number).alias("run_no"), "training_rows", "validation_rows", "new_accuracy", "old_accuracy", "decision",
                         "promoted", F.lit(production).cast("int").alias("production_run"))
        runs = run if runs is None else runs.unionByName(run)
    return runs


def round_half_up(x: float, places: int) -> float:
    """Round half up on the decimal text of a double (as Spark's ``round`` does)."""
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))

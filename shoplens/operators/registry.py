"""A model registry kept as Parquet tables in a root folder.

* ``<root>/archive/<name>_<timestamp>_<run>`` – every trained model, never overwritten;
* ``<root>/decisions`` – one appended row per retraining run; the latest promoted one names the
  production model;
* ``<root>/runs`` – one appended row per experiment run (parameters, metrics, location).

A decision and its promotion are one appended row, so a failed write never leaves a promoted model
without its decision, nor the registry without a production model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, MapType, StringType, StructField, StructType, TimestampType)
from shoplens.session import path_exists

RUNS_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("experiment", StringType()),
    StructField("run_name", StringType()), StructField("model_name", StringType()),
    StructField("started_at", TimestampType()), StructField("status", StringType()),
    StructField("params", MapType(StringType(), StringType())),
    StructField("metrics", MapType(StringType(), DoubleType())), StructField("model_uri", StringType()),
])


def stamp(now: dt.datetime | None = None) -> str:
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")


def production_history(spark: SparkSession, root: str) -> DataFrame | None:
    """Every promotion recorded among the decisions: run_id, model_path, accuracy, promoted_at."""
    path = f"{root}/decisions"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where("promoted").select(
        "run_id", F.col("new_model_path").alias("model_path"), F.col("new_accuracy").alias("accuracy"),
        F.col("decided_at").alias("promoted_at"))


def current_production(spark: SparkSession, root: str):
    """The latest promotion row (run_id, model_path, accuracy, promoted_at), or None."""
    history = production_history(spark, root)
    if history is None:
        return None
    return history.orderBy(F.desc("promoted_at"), F.desc("run_id")).first()


def decided(spark: SparkSession, root: str, run_id: str) -> DataFrame | None:
    """The recorded decision of a run, if any."""
    path = f"{root}/decisions"
    if not path_exists(spark, path):
        return None
    rows = spark.read.parquet(path).where(F.col("run_id") == run_id)
    return rows if rows.limit(1).count() else None


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def resolve_model(runs: DataFrame, model_name: str, version: int | None = None,
                  run_id: str | None = None) -> DataFrame:
    """The registered location of a model: by run id, by version number, or the latest version.

    Returns one row (model_name, version, run_id, model_uri) or none.
    """
    from shoplens.operators.experiments import model_versions

    versions = model_versions(runs.where(F.col("model_name") == model_name))
    if run_id is not None:
        return versions.where(F.col("run_id") == run_id)
    if version is not None:
        return versions.where(F.col("version") == version)
    return versions.where(F.col("is_latest"))


def best_run(runs: DataFrame, experiment: str, metric: str = "accuracy"):
    """The experiment's best finished run (run_id, run_name, model_uri), or None."""
    from shoplens.operators.experiments import run_leaderboard

    best = run_leaderboard(runs.where(F.col("experiment") == experiment), metric).select("run_id", "run_name").first()
    if best is None:
        return None
    return runs.where(F.col("run_id") == best["run_id"]).select("run_id", "run_name", "model_uri").first()

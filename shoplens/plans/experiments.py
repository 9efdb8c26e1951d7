"""Jobs over experiment runs and retraining records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import experiments as ops
from shoplens.plans.common import table
from shoplens.session import new_work_dir, path_exists
from shoplens.sources.files import parquet_sink

RUN_LEADERBOARD_SQL = """
SELECT experiment, arg_min(run_id, (-metrics['accuracy'], run_id)) AS run_id,
       arg_min(run_name, (-metrics['accuracy'], run_id)) AS run_name, max(metrics['accuracy']) AS accuracy
FROM model_runs WHERE status = 'FINISHED' AND metrics['accuracy'] IS NOT NULL GROUP BY experiment
"""

MODEL_VERSIONS_SQL = """
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS INTEGER) AS version,
       run_id, model_uri,
       row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id)
         = count(*) OVER (PARTITION BY model_name) AS is_latest
FROM model_runs WHERE status = 'FINISHED' AND model_uri IS NOT NULL
"""

VERSION_LABELS_SQL = """
SELECT run_id, model_name, 'rf_model_' || strftime(timezone('UTC', compared_at), '%Y%m%d_%H%M%S') AS version_label
FROM model_comparisons
"""

PROMOTION_DECISIONS_SQL = """
SELECT run_id, model_name, new_accuracy, old_accuracy,
       old_accuracy IS NULL OR round(new_accuracy, 4) > round(old_accuracy, 4) AS promoted,
       CASE WHEN old_accuracy IS NULL THEN 'first'
            WHEN round(new_accuracy, 4) > round(old_accuracy, 4) THEN 'promoted' ELSE 'kept' END AS decision,
       CASE WHEN old_accuracy IS NULL THEN NULL WHEN new_accuracy > old_accuracy THEN 'better'
            WHEN new_accuracy = old_accuracy THEN 'equal' ELSE 'worse' END AS report_verdict
FROM (SELECT DISTINCT * FROM model_comparisons)
"""

PRODUCTION_MODEL_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT model_name, run_id, compared_at, new_accuracy FROM model_comparisons),
o AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY compared_at, run_id) AS k FROM r),
s AS (SELECT *, max({'r': round(new_accuracy, 4), 'n': -k, 'acc': new_accuracy, 'run': run_id})
                OVER (PARTITION BY model_name ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
             max({'r': round(new_accuracy, 4), 'n': -k, 'acc': new_accuracy, 'run': run_id})
                OVER (PARTITION BY model_name ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
      FROM o)
SELECT model_name, run_id, compared_at, prev.acc AS incumbent_accuracy,
       prev IS NULL OR round(new_accuracy, 4) > prev.r AS promoted, cur.run AS production_run_id
FROM s
"""


def run_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best finished run per experiment by accuracy, ties to the smaller run id."""
    return ops.run_leaderboard(table(spark, base_dir, "model_runs"))


def model_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered model versions numbered per model name by start time, latest flagged."""
    return ops.model_versions(table(spark, base_dir, "model_runs"))


def version_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each retraining record's model named by prefix and comparison time to the second."""
    return ops.version_labels(table(spark, base_dir, "model_comparisons"), "rf_model_")


def production_model_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay of each model's retraining records: promotions and the production run after each."""
    return ops.production_model_history(table(spark, base_dir, "model_comparisons"))


def record_decisions(decisions: DataFrame, location: str) -> DataFrame:
    """Append decisions of run_ids not yet in the decisions table at ``location``; return the table.

    A run decided before is skipped (anti-join on run_id), so rerunning a job never records
    a decision twice.  One writer per table is assumed.
    """
    spark = decisions.sparkSession
    if path_exists(spark, location):
        known = spark.read.parquet(location).select("run_id")
        new = decisions.join(known, "run_id", "left_anti")
        new.write.mode("append").parquet(location)
    else:
        parquet_sink(decisions, location)
    return spark.read.parquet(location)


def promotion_decisions(spark: SparkSession, base_dir: str, decisions_table: str | None = None) -> DataFrame:
    """Decide each retraining record and append the decisions to a decisions table."""
    decisions = ops.promotion_decisions(table(spark, base_dir, "model_comparisons"))
    where = decisions_table or f"{new_work_dir(spark, 'promotion_decisions')}/decisions"
    return record_decisions(decisions, where).select(*decisions.columns)

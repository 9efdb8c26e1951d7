"""Model monitoring jobs over production rows with predictions (and the labelled rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.arrays import argmax, array_max
from shoplens.operators import metrics as ops
from shoplens.plans.common import table, tables
from shoplens.session import new_work_dir

# Production rows scored before this instant form the 'historical' period.
PERIOD_SPLIT = dt.datetime(2026, 5, 16, tzinfo=dt.timezone.utc)

_BIN = """count(*) AS n, count(*) FILTER (WHERE prediction = 1 AND target = 1) AS tp,
          count(*) FILTER (WHERE prediction = 1 AND target <> 1) AS fp,
          count(*) FILTER (WHERE prediction <> 1 AND target = 1) AS fn,
          count(*) FILTER (WHERE prediction = target) AS correct"""

_SCORES = """correct / n AS accuracy,
   CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
   CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall"""

_F1 = "CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END"

ACCURACY_SQL = """
SELECT count(*) AS n_rows, avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored_rows WHERE target IS NOT NULL AND prediction IS NOT NULL
"""

BINARY_METRICS_SQL = f"""
SELECT accuracy, precision, recall, {_F1} AS f1 FROM (
  SELECT {_SCORES} FROM (SELECT {_BIN} FROM scored_rows WHERE target IS NOT NULL AND prediction IS NOT NULL))
"""

QUALITY_BY_MODEL_VERSION_SQL = f"""
SELECT model_version, n AS n_rows, accuracy, precision, recall, {_F1} AS f1 FROM (
  SELECT model_version, n, {_SCORES} FROM (
    SELECT model_version, {_BIN} FROM scored_rows WHERE target IS NOT NULL AND prediction IS NOT NULL
    GROUP BY model_version))
"""

COMPARE_QUALITY_SQL = f"""
SELECT dataset, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision, round(recall, 4) AS recall,
       round({_F1}, 4) AS f1 FROM (
  SELECT dataset, {_SCORES} FROM (
    SELECT CASE WHEN scored_at < TIMESTAMPTZ '2026-05-16 00:00:00+00' THEN 'historical' ELSE 'production' END
             AS dataset, {_BIN}
    FROM scored_rows WHERE target IS NOT NULL AND prediction IS NOT NULL GROUP BY 1))
"""

DAILY_QUALITY_TREND_SQL = """
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS n_rows,
       avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored_rows WHERE target IS NOT NULL AND prediction IS NOT NULL GROUP BY 1
"""

COMPARE_MODELS_SQL = """
SELECT n_rows, new_accuracy, old_accuracy,
       CASE WHEN n_rows = 0 THEN 'none' WHEN new_accuracy > old_accuracy THEN 'better'
            WHEN new_accuracy = old_accuracy THEN 'equal' ELSE 'worse' END AS verdict
FROM (SELECT count(*) AS n_rows, avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS new_accuracy,
             avg(CASE WHEN old_prediction = target THEN 1.0 ELSE 0.0 END) AS old_accuracy
      FROM scored_rows WHERE target IS NOT NULL AND prediction IS NOT NULL AND old_prediction IS NOT NULL)
"""

_PAIRS = """pairs AS (SELECT target3 AS actual, prediction3 AS predicted, count(*) AS n FROM scored_rows
            WHERE target3 IS NOT NULL AND prediction3 IS NOT NULL GROUP BY 1, 2),
classes AS (SELECT actual AS cls FROM pairs UNION SELECT predicted FROM pairs),
per AS (SELECT c.cls,
          coalesce((SELECT sum(n) FROM pairs WHERE actual = c.cls AND predicted = c.cls), 0) AS tp,
          coalesce((SELECT sum(n) FROM pairs WHERE actual = c.cls), 0) AS support,
          coalesce((SELECT sum(n) FROM pairs WHERE predicted = c.cls), 0) AS predicted_n
        FROM classes c),
scores AS (SELECT cls, tp, support,
             CASE WHEN predicted_n = 0 THEN 0.0 ELSE tp / predicted_n END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END
        AS f1 FROM scores)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_PAIRS}
SELECT a.cls AS actual, p.cls AS predicted, CAST(coalesce(pairs.n, 0) AS BIGINT) AS n
FROM classes a CROSS JOIN classes p LEFT JOIN pairs ON pairs.actual = a.cls AND pairs.predicted = p.cls
"""

MACRO_METRICS_SQL = f"""
WITH {_PAIRS}
SELECT sum(tp) / sum(support) AS accuracy, avg(precision) AS macro_precision, avg(recall) AS macro_recall,
       avg(f1) AS macro_f1 FROM f
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_PAIRS}
SELECT CAST(cls AS VARCHAR) AS label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support),
                 CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
"""

LOG_LOSS_SQL = """
SELECT count(*) AS n_rows,
       avg(-ln(greatest(coalesce(CASE WHEN target3 + 1 <= len(probs) AND target3 >= 0
                                      THEN probs[target3 + 1] END, 0.0), 1e-7))) AS log_loss
FROM scored_rows WHERE target3 IS NOT NULL AND probs IS NOT NULL
"""

PREDICTION_QUALITY_GATE_SQL = """
WITH l AS (SELECT * FROM scored_rows WHERE target3 IS NOT NULL),
a AS (SELECT CAST(count(prediction3) AS DOUBLE) AS e, CAST(count(*) - count(prediction3) AS DOUBLE) AS o,
             CAST(count(*) FILTER (WHERE prediction3 IS NOT NULL AND prediction3 NOT IN (0, 1, 2)) AS DOUBLE) AS r,
             avg(CASE WHEN prediction3 = target3 THEN 1.0 ELSE 0.0 END) AS acc FROM l)
SELECT 'predictions_exist' AS "check", e AS observed, e > 0 AS passed FROM a
UNION ALL SELECT 'one_per_label', o, o = 0 FROM a
UNION ALL SELECT 'in_class_range', r, r = 0 FROM a
UNION ALL SELECT 'accuracy_floor', acc, coalesce(acc >= 0.70, false) FROM a
"""

ARGMAX_CLASS_SQL = """
SELECT row_id, CASE WHEN len(probs) > 0 THEN CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) END
         AS predicted_class,
       list_max(probs) AS max_probability
FROM scored_rows
"""

EXPLODE_PROBABILITIES_SQL = """
SELECT row_id, CAST(i - 1 AS INTEGER) AS class_index, probs[i] AS probability
FROM (SELECT row_id, probs, generate_subscripts(probs, 1) AS i FROM scored_rows WHERE probs IS NOT NULL)
"""

DECODE_LABELS_SQL = """
SELECT s.row_id, s.prediction3, c.class_name AS predicted_name
FROM scored_rows s LEFT JOIN class_names c ON c.class_index = s.prediction3
"""


ROC_AUC_BY_VERSION_SQL = """
WITH r AS (SELECT model_version, target3, probs FROM scored_rows
           WHERE target3 IS NOT NULL AND len(probs) = 3 AND len(list_filter(probs, lambda p: p IS NULL OR isnan(p))) = 0),
c AS (SELECT model_version, k AS class_index, target3 = k AS own, probs[k + 1] AS p FROM r, (SELECT unnest([0, 1, 2]) AS k)),
ranked AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model_version, class_index, p) - 1) / 2.0 AS place
           FROM c WINDOW w AS (PARTITION BY model_version, class_index ORDER BY p))
SELECT model_version, class_index, count(*) FILTER (WHERE own) AS positives, count(*) FILTER (WHERE NOT own) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN
         (sum(place) FILTER (WHERE own) - positives * (positives + 1) / 2.0) / (CAST(positives AS DOUBLE) * negatives) END AS roc_auc
FROM ranked GROUP BY 1, 2
"""


def roc_auc_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each model version's probabilities separate every class from the others, whatever the threshold."""
    return ops.roc_auc_by(table(spark, base_dir, "scored_rows"), "model_version")


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of labelled production rows whose binary prediction equals the label."""
    return ops.accuracy(table(spark, base_dir, "scored_rows"))


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1, of the binary production predictions."""
    return ops.binary_metrics(table(spark, base_dir, "scored_rows"))


def quality_by_model_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary prediction quality per model version."""
    return ops.binary_metrics_by(table(spark, base_dir, "scored_rows"), ["model_version"])


def compare_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four metrics, rounded to 4 places, for the earlier and the later production period."""
    rows = table(spark, base_dir, "scored_rows")
    period = F.when(F.col("scored_at") < F.lit(PERIOD_SPLIT), F.lit("historical")) \
        .otherwise(F.lit("production")).alias("dataset")
    return ops.binary_metrics_by(rows, [period], places=4).drop("n_rows")


def daily_quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows and accuracy per UTC day of scoring."""
    rows = ops.labelled(table(spark, base_dir, "scored_rows"), "target", "prediction")
    return rows.groupBy(F.to_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the current and the previous model on the same labelled rows, with a verdict."""
    return ops.compare_models(table(spark, base_dir, "scored_rows"))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count per (actual, predicted) class of the three-class predictions, zero cells included."""
    return ops.confusion_matrix(table(spark, base_dir, "scored_rows"))


def macro_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and macro-averaged precision, recall and F1 of the three-class predictions."""
    return ops.macro_metrics(table(spark, base_dir, "scored_rows"))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    return ops.classification_report(table(spark, base_dir, "scored_rows"))


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cross-entropy of the class probabilities against the three-class labels."""
    return ops.log_loss(table(spark, base_dir, "scored_rows"))


def prediction_quality_gate(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The four gate checks as a table; the run is recorded as FAILED when any check fails.

    The checks go to ``<root>/checks`` and the run's record (``status``, ``failed_checks``,
    ``finished_at``) to ``<root>/run``.  :func:`enforce_prediction_quality_gate` also raises.
    """
    return recorded_gate(ops.quality_gate(table(spark, base_dir, "scored_rows")),
                         root or new_work_dir(spark, "quality_gate"))


def recorded_gate(gate: DataFrame, root: str) -> DataFrame:
    """Write a gate's checks and whether its run passed; returns the checks."""
    gate.write.parquet(f"{root}/checks")
    checks = gate.sparkSession.read.schema(gate.schema).parquet(f"{root}/checks")
    failed = F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("check"))))
    run = checks.agg(failed.alias("failed_checks")).select(
        F.when(F.size("failed_checks") > 0, "FAILED").otherwise("FINISHED").alias("status"), "failed_checks",
        F.current_timestamp().alias("finished_at"))
    run.write.parquet(f"{root}/run")
    return checks


def enforce_prediction_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the gate and raise :class:`~shoplens.operators.metrics.QualityGateFailed` on a failed check."""
    return ops.enforce_gate(prediction_quality_gate(spark, base_dir))


def quality_gate_enforced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate a release candidate on its test predictions: the checks if all pass, else an error that names those that fail."""
    gate = ops.quality_gate(table(spark, base_dir, "candidate_predictions"))
    return ops.enforce_gate(recorded_gate(gate, new_work_dir(spark, "candidate_gate")))


def argmax_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per production row: the first most probable class and its probability."""
    rows = table(spark, base_dir, "scored_rows")
    return rows.select("row_id", argmax("probs").alias("predicted_class"),
                       array_max("probs").alias("max_probability"))


def explode_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per production row and class with that class's probability."""
    rows = table(spark, base_dir, "scored_rows")
    return rows.select("row_id", F.posexplode("probs").alias("class_index", "probability")) \
        .select("row_id", F.col("class_index").cast("int"), "probability")


def decode_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each production row's three-class prediction with its class name (null when unknown)."""
    rows, names = tables(spark, base_dir, "scored_rows", "class_names")
    return ops.decode_labels(rows.select("row_id", "prediction3"), names)


def model_monitoring_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monitoring job: profile the training rows, test drift against production, compare quality.

    Each section is written as a Parquet report under ``out_dir``; the result stacks the
    key numbers of all sections as (section, item, metric, value), read back from the reports.
    """
    from shoplens.operators import drift as drift_ops
    from shoplens.operators import profile as profile_ops
    from shoplens.operators.features import FEATURES
    from shoplens.sources.files import parquet_sink

    out = out_dir or new_work_dir(spark, "model_monitoring_report")
    fit, scored = tables(spark, base_dir, "fit_rows", "scored_rows")
    pairs = [(c, c) for c in FEATURES]
    parquet_sink(profile_ops.profile_shape(fit), f"{out}/profile_shape")
    parquet_sink(profile_ops.null_counts(fit), f"{out}/null_counts")
    parquet_sink(profile_ops.describe_numeric(fit, FEATURES), f"{out}/describe")
    parquet_sink(drift_ops.column_drift(fit, scored, pairs, pairs, "auto", stage_dir=f"{out}/stage/drift"),
                 f"{out}/column_drift")
    column_drift = spark.read.parquet(f"{out}/column_drift")
    parquet_sink(drift_ops.dataset_drift(column_drift), f"{out}/dataset_drift")
    parquet_sink(compare_quality(spark, base_dir), f"{out}/quality")

    def stacked(name: str, item: str, metrics: list[str]) -> DataFrame:
        df = spark.read.parquet(f"{out}/{name}")
        item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
        return df.select(F.lit(name).alias("section"), item_col.alias("item"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m")
        ).select("section", "item", "m.metric", "m.value")

    return (stacked("profile_shape", "column_name", ["n_rows", "n_columns"])
            .unionByName(stacked("null_counts", "column_name", ["missing"]))
            .unionByName(stacked("describe", "feature", ["count", "mean", "std", "min", "q50", "max"]))
            .unionByName(stacked("column_drift", "feature", ["score", "threshold", "drifted"]))
            .unionByName(stacked("dataset_drift", None, ["n_features", "n_drifted", "drift_share", "dataset_drift"]))
            .unionByName(stacked("quality", "dataset", ["accuracy", "precision", "recall", "f1"])))

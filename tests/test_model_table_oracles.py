"""Monitoring, profiling, drift and experiment-record jobs against DuckDB oracles."""

import pytest

from shoplens.plans import drift, experiments, monitoring, profiling
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (monitoring.accuracy, monitoring.ACCURACY_SQL),
    (monitoring.binary_metrics, monitoring.BINARY_METRICS_SQL),
    (monitoring.quality_by_model_version, monitoring.QUALITY_BY_MODEL_VERSION_SQL),
    (monitoring.compare_quality, monitoring.COMPARE_QUALITY_SQL),
    (monitoring.daily_quality_trend, monitoring.DAILY_QUALITY_TREND_SQL),
    (monitoring.compare_models, monitoring.COMPARE_MODELS_SQL),
    (monitoring.confusion_matrix, monitoring.CONFUSION_MATRIX_SQL),
    (monitoring.macro_metrics, monitoring.MACRO_METRICS_SQL),
    (monitoring.classification_report, monitoring.CLASSIFICATION_REPORT_SQL),
    (monitoring.log_loss, monitoring.LOG_LOSS_SQL),
    (monitoring.prediction_quality_gate, monitoring.PREDICTION_QUALITY_GATE_SQL),
    (monitoring.roc_auc_by_version, monitoring.ROC_AUC_BY_VERSION_SQL),
    (monitoring.quality_gate_enforced, monitoring.PREDICTION_QUALITY_GATE_SQL.replace("scored_rows", "candidate_predictions")),
    (monitoring.argmax_class, monitoring.ARGMAX_CLASS_SQL),
    (monitoring.explode_probabilities, monitoring.EXPLODE_PROBABILITIES_SQL),
    (monitoring.decode_labels, monitoring.DECODE_LABELS_SQL),
    (experiments.run_leaderboard, experiments.RUN_LEADERBOARD_SQL),
    (experiments.model_versions, experiments.MODEL_VERSIONS_SQL),
    (experiments.version_labels, experiments.VERSION_LABELS_SQL),
    (experiments.promotion_decisions, experiments.PROMOTION_DECISIONS_SQL),
    (experiments.production_model_history, experiments.PRODUCTION_MODEL_HISTORY_SQL),
    (profiling.profile_shape, profiling.PROFILE_SHAPE_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    (profiling.training_summary, profiling.TRAINING_SUMMARY_SQL),
    (profiling.validation_holdout, profiling.VALIDATION_HOLDOUT_SQL),
    (profiling.standardize, profiling.STANDARDIZE_SQL),
    (drift.column_drift_ks, drift.COLUMN_DRIFT_KS_SQL),
    (drift.column_drift_wasserstein, drift.COLUMN_DRIFT_WASSERSTEIN_SQL),
    (drift.column_drift_jensen_shannon, drift.COLUMN_DRIFT_JENSEN_SHANNON_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, sf):
    base = data_dir(sf)
    assert_same(job(spark, base), duck(base), sql)

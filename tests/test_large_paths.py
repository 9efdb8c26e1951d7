"""The large-data paths (bucketed ranking, shuffle joins) give the same answers as the small ones."""

import pytest

from shoplens.operators import ranking
from shoplens.plans import drift, experiments, monitoring, profiling, sales
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    (profiling.validation_holdout, profiling.VALIDATION_HOLDOUT_SQL),
    (experiments.model_versions, experiments.MODEL_VERSIONS_SQL),
    (experiments.production_model_history, experiments.PRODUCTION_MODEL_HISTORY_SQL),
    (drift.column_drift_ks, drift.COLUMN_DRIFT_KS_SQL),
    (drift.column_drift_wasserstein, drift.COLUMN_DRIFT_WASSERSTEIN_SQL),
    (sales.join_categories, sales.JOIN_CATEGORIES_SQL),
    (sales.department_summary, sales.DEPARTMENT_SUMMARY_SQL),
    (monitoring.decode_labels, monitoring.DECODE_LABELS_SQL),
]


@pytest.fixture()
def large_paths(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BUCKET_ROWS", 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_large_path_matches_duckdb(spark, large_paths, job, sql):
    base = data_dir("sf0.001")
    assert_same(job(spark, base), duck(base), sql)


def test_split_quota_on_the_large_path(spark, large_paths):
    import math

    from pyspark.sql import functions as F
    out = profiling.stratified_split(spark, data_dir("sf0.001"))
    fit = spark.read.parquet(f"{data_dir('sf0.001')}/fit_rows.parquet")
    joined = out.join(fit, "row_id")
    for r in joined.groupBy("label3").agg(F.count("*").alias("n"),
                                          F.count_if(F.col("split") == "test").alias("t")).collect():
        assert r["t"] == math.floor(0.2 * r["n"] + 0.5)

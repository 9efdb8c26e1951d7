"""The monitoring report, and the removal of the folders that it works in."""

import math

import pytest
from pyspark.sql import functions as F

from shoplens.operators.features import FEATURES
from shoplens.plans import monitoring
from shoplens.session import new_work_dir, passing_work, path_exists
from tests.conftest import data_dir


def test_report_holds_the_numbers_of_all_sections(spark, scratch):
    base = data_dir("sf0.001")
    rows = monitoring.model_monitoring_report(spark, base, out_dir=f"{scratch}/report").collect()
    found = {(r["section"], r["item"], r["metric"]): r["value"] for r in rows}
    fit = spark.read.parquet(f"{base}/fit_rows.parquet")
    assert len(found) == len(rows) and found["profile_shape", "row_id", "n_rows"] == fit.count()
    for c in FEATURES:
        sound = fit.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
        n, mean = sound.agg(F.count("*"), F.avg(c)).first()
        assert found["describe", c, "count"] == n and math.isclose(found["describe", c, "mean"], mean, rel_tol=1e-9, abs_tol=1e-12)
        assert ("column_drift", c, "drifted") in found
    drifted = sum(found["column_drift", c, "drifted"] for c in FEATURES)
    assert found["dataset_drift", None, "n_drifted"] == drifted
    quality = {r["dataset"]: r["accuracy"] for r in monitoring.compare_quality(spark, base).collect()}
    assert all(found["quality", k, "accuracy"] == v for k, v in quality.items())


def test_only_folders_made_in_the_block_are_removed(spark):
    kept = new_work_dir(spark, "kept")
    spark.range(3).write.parquet(kept)
    with pytest.raises(ValueError), passing_work(spark):
        passing = new_work_dir(spark, "passing")
        spark.range(3).write.parquet(passing)
        raise ValueError
    assert path_exists(spark, kept) and not path_exists(spark, passing)

"""Model jobs: laws on held-out rows (no fixed numbers for fitted models)."""

import math

import pytest
from pyspark.sql import functions as F
from shoplens.plans import models
from tests.conftest import data_dir

BASE = "sf0.01"


@pytest.fixture(scope="module")
def fit(spark):
    return spark.read.parquet(f"{data_dir(BASE)}/fit_rows.parquet")


def _accuracy(df, fit, label):
    return df.join(fit, "row_id").agg(F.avg((F.col("prediction") == F.col(label)).cast("double"))).first()[0]


def test_logistic_laws(spark, fit):
    out = models.train_logistic(spark, data_dir(BASE)).cache()
    assert out.where((F.col("prediction") == 1) != (F.col("probability_1") > 0.5)).count() == 0
    assert out.where((F.col("row_id") % 5) != 0).count() == 0
    assert _accuracy(out, fit, "target") >= 0.85


def test_forest_laws(spark, fit):
    a = models.train_forest(spark, data_dir(BASE)).cache()
    assert _accuracy(a, fit, "target") >= 0.80
    b = models.train_forest(spark, data_dir(BASE))
    assert a.exceptAll(b).count() == 0


def test_mlp_laws(spark, fit):
    out = models.train_mlp(spark, data_dir(BASE)).collect()
    for r in out:
        p = r["probabilities"]
        assert len(p) == 3 and all(0 <= x <= 1 for x in p) and abs(sum(p) - 1) < 1e-6
        assert r["prediction"] == p.index(max(p))
    rows = {r["row_id"]: r["label3"] for r in fit.collect()}
    assert sum(rows[r["row_id"]] == r["prediction"] for r in out) / len(out) >= 0.70


def test_score_probabilities_laws(spark):
    base = data_dir(BASE)
    names = {r["class_index"]: r["class_name"] for r in spark.read.parquet(f"{base}/class_names.parquet").collect()}
    for r in models.score_probabilities(spark, base).collect():
        p = r["probabilities"]
        assert abs(sum(p) - 1) < 1e-6 and r["predicted_class"] == p.index(max(p))
        assert r["predicted_name"] == names[r["predicted_class"]]


def test_train_and_reload(spark, scratch):
    out = models.train_and_reload_classifier(spark, data_dir(BASE), out_dir=f"{scratch}/run")
    rows = out.collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] for r in rows)
    assert sum(r["prediction"] == r["label3"] for r in rows) / len(rows) >= 0.70
    assert spark.read.parquet(f"{scratch}/run/reports/confusion_matrix").count() >= 9


def test_regularization_sweep(spark, scratch):
    root = f"{scratch}/sweep"
    rows = {r["C"]: r for r in models.regularization_sweep(spark, data_dir(BASE), root=root).collect()}
    assert sorted(rows) == [0.01, 0.1, 1.0, 10.0]
    for C, r in rows.items():
        assert r["run_name"] == f"logistic_regression_C_{C}"
        p, q = r["precision"], r["recall"]
        assert math.isclose(r["f1"], 0 if p + q == 0 else 2 * p * q / (p + q))
        if C >= 0.1:
            assert r["accuracy"] >= 0.85
    runs = spark.read.parquet(f"{root}/runs")
    assert runs.count() == 4 and runs.where(F.size("params") == 7).count() == 4
    versions = spark.read.parquet(f"{root}/versions").orderBy("version").collect()
    assert [v["version"] for v in versions] == [1, 2, 3, 4] and versions[-1]["is_latest"]


def test_retrain_and_promote_outcomes(spark, scratch):
    root = f"{scratch}/registry"
    first = models.retrain_and_promote(spark, data_dir(BASE), root=root, run_id="a").first()
    assert first["decision"] == "first" and first["promoted"] and first["old_accuracy"] is None
    assert first["new_accuracy"] >= 0.80
    same = models.retrain_and_promote(spark, data_dir(BASE), root=root, run_id="b").first()
    assert same["decision"] == "equal" and not same["promoted"]
    assert same["old_accuracy"] == first["new_accuracy"]
    again = models.retrain_and_promote(spark, data_dir(BASE), root=root, run_id="a")
    assert again.count() == 1
    assert spark.read.parquet(f"{root}/decisions").count() == 2
    from shoplens.operators.registry import current_production
    assert current_production(spark, root)["run_id"] == "a"


def test_gate_records_whether_the_run_passed(spark, scratch):
    from shoplens.operators.metrics import QualityGateFailed, enforce_gate, quality_gate
    from shoplens.plans.monitoring import recorded_gate

    good = spark.createDataFrame([(1, 1), (2, 2), (0, 0)], "target3 long, prediction3 long")
    bad = spark.createDataFrame([(1, 1), (2, 3), (0, None)], "target3 long, prediction3 long")
    assert enforce_gate(recorded_gate(quality_gate(good), f"{scratch}/good")).count() == 4
    assert spark.read.parquet(f"{scratch}/good/run").first()["status"] == "FINISHED"
    checks = recorded_gate(quality_gate(bad), f"{scratch}/bad")
    run = spark.read.parquet(f"{scratch}/bad/run").first()
    assert run["status"] == "FAILED" and run["failed_checks"] == ["accuracy_floor", "in_class_range", "one_per_label"]
    with pytest.raises(QualityGateFailed):
        enforce_gate(checks)


def test_second_retraining_is_judged_against_production(spark, scratch):
    first, second = sorted(models.retraining_history(spark, data_dir("sf0.001"), root=f"{scratch}/history").collect(),
                           key=lambda r: r["decision"] != "first")
    assert first["promoted"] and first["old_accuracy"] is None and second["old_accuracy"] is not None
    assert not second["promoted"] or second["new_accuracy"] > second["old_accuracy"]
    assert first["new_model_path"] != second["new_model_path"]


def test_best_run_scores_production_rows(spark, scratch):
    out = models.best_run_scoring(spark, data_dir(BASE), root=f"{scratch}/runs").cache()
    runs = spark.read.parquet(f"{scratch}/runs/runs")
    best = runs.agg(F.max(F.col("metrics")["accuracy"])).first()[0]
    names = [r[0] for r in out.select("run_name").distinct().collect()]
    assert len(names) == 1 and runs.where(F.col("run_name") == names[0]).first()["metrics"]["accuracy"] == best
    assert out.where((F.col("prediction") == 1) != (F.col("probability_1") > 0.5)).count() == 0
    scored = spark.read.parquet(f"{data_dir(BASE)}/scored_rows.parquet").where("target is not null")
    assert _accuracy(out, scored.select("row_id", "target"), "target") >= 0.80


def test_newer_rows_are_judged_against_production(spark, scratch):
    first, second = models.retrain_against_production(spark, data_dir(BASE), root=f"{scratch}/registry").orderBy("run_no").collect()
    assert (first["decision"], first["promoted"], first["production_run"], first["old_accuracy"]) == ("first", True, 1, None)
    assert second["old_accuracy"] is not None and second["production_run"] == (2 if second["promoted"] else 1)
    assert min(first["new_accuracy"], second["new_accuracy"]) >= 0.70
    assert first["training_rows"] > 3 * first["validation_rows"]


def test_importance_finds_the_features_that_matter(spark):
    got = {r["feature"]: r for r in models.feature_importance(spark, data_dir(BASE)).collect()}
    assert set(got) == {f"feature_{i}" for i in range(5)} and len({(r["test_rows"], r["accuracy"]) for r in got.values()}) == 1
    assert got["feature_0"]["test_rows"] >= 300 and got["feature_0"]["accuracy"] >= 0.80
    assert min(got["feature_1"]["importance"], got["feature_2"]["importance"]) > got["feature_3"]["importance"]

"""Splits, holdout and scaling: laws that must hold on any data and partitioning."""

import math

from pyspark.sql import functions as F

from shoplens.operators.features import scaling_stats, standardize, stratified_split, validation_holdout
from tests.conftest import data_dir


def _fit(spark, sf="sf0.01"):
    return spark.read.parquet(f"{data_dir(sf)}/fit_rows.parquet")


def test_stratified_split_quota_per_class(spark):
    rows = _fit(spark).select("row_id", "label3")
    split = stratified_split(rows).cache()
    assert split.count() == rows.count()
    assert split.select("row_id").distinct().count() == rows.count()
    for r in split.groupBy("label3").agg(F.count("*").alias("n"),
                                          F.count_if(F.col("split") == "test").alias("t")).collect():
        assert r["t"] == math.floor(0.2 * r["n"] + 0.5)


def test_stratified_split_is_repeatable_across_partitioning(spark):
    rows = _fit(spark).select("row_id", "label3")
    a = {r["row_id"]: r["split"] for r in stratified_split(rows).collect()}
    b = {r["row_id"]: r["split"] for r in
         stratified_split(rows.repartition(11, "row_id")).collect()}
    assert a == b
    c = {r["row_id"]: r["split"] for r in stratified_split(rows, seed=7).collect()}
    assert c != a


def test_stratified_split_small_classes(spark):
    # made-up keys: class sizes 1, 2, 3, 7 and 12 (0.2·n at .2, .4, .6, .4 and .4 above an integer)
    rows = [(i, c) for c, n in ((0, 1), (1, 2), (2, 3), (3, 7), (4, 12)) for i in range(c * 100, c * 100 + n)]
    df = spark.createDataFrame(rows, "row_id long, label3 long")
    got = stratified_split(df).groupBy("label3").agg(
        F.count_if(F.col("split") == "test").alias("t")).collect()
    assert {r["label3"]: r["t"] for r in got} == {0: 0, 1: 0, 2: 1, 3: 1, 4: 2}


def test_validation_holdout_cut(spark):
    rows = _fit(spark, "odd").select("row_id")
    out = validation_holdout(rows).collect()
    n = len(out)
    train = sorted(r["row_id"] for r in out if r["split"] == "train")
    assert len(train) == (4 * n) // 5
    assert max(train) < min(r["row_id"] for r in out if r["split"] == "validation")


def test_standardize_keeps_null_and_nan(spark):
    # made-up rows: a constant column (deviation 0 counts as 1), a null and a NaN
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0), (float("nan"), 5.0)], "a double, b double")
    stats = scaling_stats(df, ["a", "b"])
    assert stats["a"] == (2.0, 1.0) and stats["b"] == (5.0, 1.0)
    z = standardize(df, stats).collect()
    assert [r["a"] for r in z[:2]] == [-1.0, 1.0]
    assert z[2]["a"] is None and math.isnan(z[3]["a"])

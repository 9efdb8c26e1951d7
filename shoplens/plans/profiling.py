"""Profiling and preparation jobs over the labelled training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import features as feat
from shoplens.operators import profile as ops
from shoplens.plans.common import table, tables

_FEATURES = feat.FEATURES
_FIT_COLUMNS = ["row_id", *_FEATURES, "target", "label3"]

PROFILE_SHAPE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, lower(data_type) AS data_type,
       (SELECT count(*) FROM fit_rows) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'fit_rows') AS INTEGER) AS n_columns
FROM information_schema.columns WHERE table_name = 'fit_rows'
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c.startswith("feature") else "") + ") AS missing FROM fit_rows"
    for c in _FIT_COLUMNS)

VALUE_COUNTS_SQL = """
SELECT label3, count(*) AS frequency FROM fit_rows WHERE label3 IS NOT NULL GROUP BY label3 ORDER BY frequency DESC
"""

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       max({c}) AS max FROM fit_rows WHERE {c} IS NOT NULL AND NOT isnan({c})""" for c in _FEATURES)

TRAINING_SUMMARY_SQL = """
SELECT 'LogisticRegression' AS model_type, 5 AS number_of_features, count(*) AS number_of_training_samples,
       list_sort(list_distinct(list(target))) AS classes FROM fit_rows
"""

VALIDATION_HOLDOUT_SQL = """
SELECT row_id, CASE WHEN row_number() OVER (ORDER BY row_id) <= (SELECT (count(*) * 4) // 5 FROM fit_rows)
                    THEN 'train' ELSE 'validation' END AS split
FROM fit_rows
"""

_STATS = ", ".join(
    f"avg({c}) FILTER (WHERE NOT isnan({c})) AS m_{c}, "
    f"CASE WHEN coalesce(stddev_pop({c}) FILTER (WHERE NOT isnan({c})), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop({c}) FILTER (WHERE NOT isnan({c})) END AS s_{c}" for c in _FEATURES)
_Z = ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in _FEATURES)

STANDARDIZE_SQL = f"""
WITH s AS (SELECT {_STATS} FROM fit_rows)
SELECT 'train' AS source, row_id, {_Z} FROM fit_rows, s
UNION ALL
SELECT 'other' AS source, row_id, {_Z} FROM scored_rows, s
"""


def profile_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape of the labelled training table: each column's position, name and type, with row and column counts."""
    return ops.profile_shape(table(spark, base_dir, "fit_rows"))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column of the training table."""
    return ops.null_counts(table(spark, base_dir, "fit_rows"))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each three-class label in the training table."""
    return ops.value_counts(table(spark, base_dir, "fit_rows"), "label3")


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: count, mean, sample deviation, min, exact interpolated quartiles, max."""
    return ops.describe_numeric(table(spark, base_dir, "fit_rows"), _FEATURES)


def describe_numeric_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature summary with quartiles from mergeable sketches (rank error under 1%)."""
    return ops.describe_numeric_approx(table(spark, base_dir, "fit_rows"), _FEATURES)


def training_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model type, feature count, training rows and class list of the classifier's training set."""
    return feat.training_summary(table(spark, base_dir, "fit_rows"), _FEATURES, "target", "LogisticRegression")


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 80/20 train-test split of the training rows that keeps each class's share."""
    rows = table(spark, base_dir, "fit_rows").select("row_id", "label3")
    return feat.stratified_split(rows, "row_id", "label3", 0.2, 42).select("row_id", "split")


def validation_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last fifth of the training rows by key as validation rows."""
    rows = table(spark, base_dir, "fit_rows").select("row_id")
    return feat.validation_holdout(rows, "row_id", 0.2)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both tables z-scored with the training mean and population deviation."""
    train, other = tables(spark, base_dir, "fit_rows", "scored_rows")
    stats = feat.scaling_stats(train, _FEATURES)
    cols = ["row_id", *_FEATURES]
    return (feat.standardize(train.select(F.lit("train").alias("source"), *cols), stats)
            .unionByName(feat.standardize(other.select(F.lit("other").alias("source"), *cols), stats)))

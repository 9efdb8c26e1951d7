"""Drift jobs: training rows (reference) against production rows (current)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import drift as ops
from shoplens.operators.features import FEATURES
from shoplens.plans.common import tables

FEATURE_PAIRS = [(c, c) for c in FEATURES]
# Class-label columns: training column and the production column holding the same label.
LABEL_PAIRS_REFERENCE = [("label3", "label3"), ("target", "target")]
LABEL_PAIRS_CURRENT = [("label3", "target3"), ("target", "target")]


def _long_sql(table: str, pairs) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS feature, CAST({col} AS DOUBLE) AS value FROM {table} "
        f"WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE))" for name, col in pairs)


_CDF = f"""
WITH r AS ({_long_sql('fit_rows', FEATURE_PAIRS)}),
c AS ({_long_sql('scored_rows', FEATURE_PAIRS)}),
v AS (SELECT feature, value, sum(a) AS c_ref, sum(b) AS c_cur FROM (
        SELECT feature, value, 1 AS a, 0 AS b FROM r UNION ALL SELECT feature, value, 0, 1 FROM c)
      GROUP BY feature, value),
cdf AS (SELECT feature, value,
          sum(c_ref) OVER w / sum(c_ref) OVER (PARTITION BY feature) AS f_ref,
          sum(c_cur) OVER w / sum(c_cur) OVER (PARTITION BY feature) AS f_cur,
          lead(value) OVER (PARTITION BY feature ORDER BY value) - value AS step,
          sum(c_ref) OVER (PARTITION BY feature) AS n, sum(c_cur) OVER (PARTITION BY feature) AS m
        FROM v WINDOW w AS (PARTITION BY feature ORDER BY value))"""

COLUMN_DRIFT_KS_SQL = f"""{_CDF}
SELECT feature, 'ks' AS method, max(abs(f_ref - f_cur)) AS score,
       1.358 * sqrt((any_value(n) + any_value(m)) / (any_value(n) * any_value(m))) AS threshold,
       max(abs(f_ref - f_cur)) > 1.358 * sqrt((any_value(n) + any_value(m)) / (any_value(n) * any_value(m)))
         AS drifted
FROM cdf GROUP BY feature
"""

COLUMN_DRIFT_WASSERSTEIN_SQL = f"""{_CDF},
sd AS (SELECT feature, stddev_pop(value) AS s FROM r GROUP BY feature),
w AS (SELECT feature, sum(abs(f_ref - f_cur) * coalesce(step, 0)) AS w1 FROM cdf GROUP BY feature)
SELECT w.feature, 'wasserstein' AS method, w1 / greatest(s, 0.001) AS score, 0.1 AS threshold,
       w1 / greatest(s, 0.001) >= 0.1 AS drifted
FROM w JOIN sd USING (feature)
"""

COLUMN_DRIFT_JENSEN_SHANNON_SQL = f"""
WITH r AS ({_long_sql('fit_rows', LABEL_PAIRS_REFERENCE)}),
c AS ({_long_sql('scored_rows', LABEL_PAIRS_CURRENT)}),
v AS (SELECT feature, value, sum(a) AS c_ref, sum(b) AS c_cur FROM (
        SELECT feature, value, 1 AS a, 0 AS b FROM r UNION ALL SELECT feature, value, 0, 1 FROM c)
      GROUP BY feature, value),
s AS (SELECT feature, c_ref / sum(c_ref) OVER (PARTITION BY feature) AS p,
             c_cur / sum(c_cur) OVER (PARTITION BY feature) AS q FROM v),
k AS (SELECT feature, sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                     + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2 AS js2 FROM s GROUP BY feature)
SELECT feature, 'jensenshannon' AS method, sqrt(greatest(js2, 0)) AS score, 0.1 AS threshold,
       sqrt(greatest(js2, 0)) >= 0.1 AS drifted FROM k
"""


def _drift(spark: SparkSession, base_dir: str, method: str, labels: bool = False) -> DataFrame:
    ref, cur = tables(spark, base_dir, "fit_rows", "scored_rows")
    if labels:
        return ops.column_drift(ref, cur, LABEL_PAIRS_REFERENCE, LABEL_PAIRS_CURRENT, method)
    return ops.column_drift(ref, cur, FEATURE_PAIRS, FEATURE_PAIRS, method)


def column_drift_ks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: Kolmogorov-Smirnov drift of production against training values at the 5% level."""
    return _drift(spark, base_dir, "ks")


def column_drift_wasserstein(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: Wasserstein distance over the training deviation, flagged at 0.1."""
    return _drift(spark, base_dir, "wasserstein")


def column_drift_chi_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label column: chi-squared drift of the class shares at the 5% level."""
    return _drift(spark, base_dir, "chisquare", labels=True)


def column_drift_jensen_shannon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label column: Jensen-Shannon distance of the class shares, flagged at 0.1."""
    return _drift(spark, base_dir, "jensenshannon", labels=True)


def column_drift_auto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: the drift test chosen by training-set size and distinct values."""
    return _drift(spark, base_dir, "auto")


def dataset_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of drifted features and the data-set verdict at a share of one half."""
    return ops.dataset_drift(column_drift_auto(spark, base_dir), 0.5)

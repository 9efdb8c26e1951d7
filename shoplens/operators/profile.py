"""Table profiling: shape, missing values, label frequencies and numeric summaries.

Everything is one or two aggregations over the table; exact quartiles take a few more
(:func:`shoplens.operators.selection.values_at`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shoplens.operators.selection import values_at
from shoplens.session import written

QUARTILES = (0.25, 0.5, 0.75)


def profile_shape(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, SQL type name, and the table's row and column counts."""
    fields = df.schema.fields
    meta = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type")) for i, f in enumerate(fields)])
    return (df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.inline(meta), "n_rows", F.lit(len(fields)).alias("n_columns")))


def missing(c: str, df: DataFrame) -> Column:
    """Null, or NaN for a floating column."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, from a single aggregation."""
    agg = df.agg(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                    F.count_if(missing(c, df)).alias("missing")) for c in df.columns]).alias("m"))
    return agg.select(F.inline("m"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy(F.desc("frequency"), F.asc(col)))


def long_values(df: DataFrame, cols: list[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Numeric columns as (name, value) rows, dropping null and NaN values."""
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                                            for c in cols])).alias("kv")).select("kv.*")
    return stacked.where(F.col(value).isNotNull() & ~F.isnan(value))


def exact_quantiles(values: DataFrame, totals: DataFrame, probs=QUARTILES) -> DataFrame:
    """Linear-interpolated quantiles per feature: the value at position p·(n−1) of the sorted values.

    ``totals`` has every feature's number of values, ``count``.
    """
    position = F.transform(F.array(*map(F.lit, probs)), lambda p: p * (F.col("count") - 1))
    targets = totals.select("feature", F.posexplode(position).alias("q", "pos")).select(
        "feature", "q", "pos", F.explode(F.array(F.floor("pos"), F.ceil("pos"))).alias("rank"))
    at = targets.join(values_at(values, targets, "feature"), ["feature", "rank"]).groupBy("feature", "q", "pos").agg(
        F.min("value").alias("low"), F.max("value").alias("high"))
    q = F.col("low") + (F.col("pos") - F.floor("pos")) * (F.col("high") - F.col("low"))
    return at.groupBy("feature").agg(*[F.max(F.when(F.col("q") == i, q)).alias(f"q{int(p * 100)}")
                                       for i, p in enumerate(probs)])


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column, without a sort."""
    values = long_values(df, cols)
    stats = written(values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max")), "describe_numeric")
    return stats.join(exact_quantiles(values, stats), "feature", "left").select(
        "feature", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_numeric_approx(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Like :func:`describe_numeric`, quartiles from mergeable sketches: rank error ≤ n/accuracy."""
    values = long_values(df, cols)
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    stats = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), q.alias("q"), F.max("value").alias("max"))
    return stats.select("feature", "count", "mean", "std", "min", F.col("q")[0].alias("q25"),
                        F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")

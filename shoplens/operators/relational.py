"""SQL text over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and run SQL text over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text)

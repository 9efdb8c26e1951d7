"""Shared setup for the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import use_utc
from shoplens.sources.tables import read_table


def tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Pin UTC and scan the named tables from ``base_dir``."""
    use_utc(spark)
    return [read_table(spark, base_dir, n) for n in names]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Pin UTC and scan one table from ``base_dir``."""
    return tables(spark, base_dir, name)[0]

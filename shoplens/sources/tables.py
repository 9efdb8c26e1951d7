"""Reading the shop's Parquet tables from a folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its stored schema; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))

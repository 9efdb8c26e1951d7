"""The warehouse table: event rows with a typed time and amount, in one folder per day.

A report over some days reads only their folders.  Rows also stand in the folder of the batch that
brought them, so writing a batch again replaces its rows and adds none.  A full load is one batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.money import to_money
from shoplens.functions.text import parse_event_time_ntz

WAREHOUSE_SCHEMA = ("event_time timestamp_ntz, user_id string, category string, amount decimal(18,2), status string, "
                    "day date, batch_id bigint")
FULL_LOAD = -1  # batch id of a full load; the batches of a stream count from 0


def warehouse_rows(events: DataFrame) -> DataFrame:
    """Type the raw rows: wall-clock time (zone-less, null when malformed), decimal amount."""
    return events.select(
        parse_event_time_ntz("event_time").alias("event_time"), "user_id", "category",
        to_money("amount", 18, 2).alias("amount"), "status")


def _placed(rows: DataFrame, batch_id: int) -> DataFrame:
    """Rows with their day and batch, dealt out by day; Spark cuts the rows of a busy day into several files."""
    placed = rows.withColumns({"day": F.to_date("event_time"), "batch_id": F.lit(batch_id).cast("bigint")})
    return placed.hint("rebalance", "day")


def warehouse_load(events: DataFrame, location: str | None = None, table: str | None = None) -> None:
    """Replace the warehouse table with the typed rows: a Parquet folder, or a catalog table by name."""
    writer = _placed(warehouse_rows(events), FULL_LOAD).write.mode("overwrite").partitionBy("day", "batch_id")
    if table:
        writer.format("parquet").saveAsTable(table)
    else:
        writer.option("partitionOverwriteMode", "static").parquet(location)


def warehouse_add(rows: DataFrame, location: str, batch_id: int) -> None:
    """Add a batch of typed rows (``event_time``, ``user_id``, ``category``, ``amount``, ``status``) to the table.

    A batch delivered again, with the same rows and id, replaces itself.  One table takes the batches of one stream.
    """
    (_placed(rows, batch_id).write.mode("overwrite").partitionBy("day", "batch_id")
     .option("partitionOverwriteMode", "dynamic").parquet(location))


def warehouse_scan(spark: SparkSession, location: str | None = None, table: str | None = None,
                   first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Read the warehouse table for analysis, from its folder or the catalog; with ``first`` or ``last``, only those days."""
    rows = spark.table(table) if table else spark.read.schema(WAREHOUSE_SCHEMA).parquet(location)
    if first is not None:
        rows = rows.where(F.col("day") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("day") <= F.lit(last))
    return rows.drop("day", "batch_id")

"""Warehouse reports over loaded transactions: revenue, trends and KPI cards.

"Paid" is an exact, case-sensitive status match, as the warehouse stores the text as loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import rounded_mean_decimal

PAID = "paid"


def is_paid(status: str = "status") -> Column:
    return F.col(status) == F.lit(PAID)


def paid_transactions(tx: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'paid'; the predicate reaches the Parquet scan."""
    return tx.where(is_paid())


def _day_bounds(first: dt.date, last: dt.date) -> tuple[Column, Column]:
    """Midnight (UTC) of the first day and of the day after the last, as timestamp literals."""
    utc = dt.timezone.utc
    start = F.lit(dt.datetime.combine(first, dt.time(), tzinfo=utc))
    end = F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), tzinfo=utc))
    return start, end


def filter_date_range(tx: DataFrame, first: dt.date, last: dt.date, ts: str = "event_time") -> DataFrame:
    """Rows whose time falls on the calendar days first..last, both whole (UTC session).

    Compares the bare timestamp with two constants, so the range is pushed into the scan.
    """
    start, end = _day_bounds(first, last)
    return tx.where((F.col(ts) >= start) & (F.col(ts) < end))


def revenue_by_category(tx: DataFrame) -> DataFrame:
    """Paid rows and revenue per category; highest revenue first."""
    return (paid_transactions(tx).groupBy("category").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("category")))


def daily_trend(tx: DataFrame, ts: str = "event_time") -> DataFrame:
    """Paid rows and revenue per calendar day; empty days are not filled."""
    return (paid_transactions(tx).groupBy(F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("revenue")).orderBy("day"))


def revenue_by_day_and_category(tx: DataFrame, ts: str = "event_time") -> DataFrame:
    """Paid rows and revenue per calendar day and category; a null category is its own."""
    return paid_transactions(tx).groupBy(F.to_date(ts).alias("day"), "category").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").cast("decimal(22,2)").alias("revenue"))


def weekly_trend(tx: DataFrame, ts: str = "event_time") -> DataFrame:
    """Paid rows and revenue per calendar week starting on Monday."""
    week = F.date_trunc("week", F.col(ts)).cast("date").alias("week_start")
    return (paid_transactions(tx).groupBy(week).agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("revenue")).orderBy("week_start"))


def kpi_total_revenue(tx: DataFrame) -> DataFrame:
    """Sum of paid amounts, negative amounts included; null without any."""
    return tx.agg(F.sum(F.when(is_paid(), F.col("amount"))).alias("total_revenue"))


def kpi_avg_transaction(tx: DataFrame) -> DataFrame:
    """Mean paid amount, computed exactly and rounded half up to cents."""
    paid_amount = F.when(is_paid(), F.col("amount"))
    return tx.agg(rounded_mean_decimal(F.sum(paid_amount), F.count(paid_amount), 2, "decimal(16,2)")
                  .alias("avg_transaction_value"))


def dashboard_filter_choices(tx: DataFrame) -> DataFrame:
    """The dashboard's figures for every choice of its day, category and status filters, from one scan.

    A filter is unset (null) or set to one value of the table; a null in the data matches only an
    unset filter.  Choices that match nothing have no row.
    """
    filters = {"day": F.to_date("event_time"), "category": F.col("category"), "status": F.col("status")}
    rows = tx.select(*[c.alias(f"{name}_filter") for name, c in filters.items()], "amount")
    names = [f"{name}_filter" for name in filters]
    cube = rows.cube(*names).agg(
        *[F.grouping(n).alias(f"_{n}") for n in names], F.count(F.lit(1)).alias("events"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
        rounded_mean_decimal(F.sum("amount"), F.count("amount")).alias("avg_transaction_value"))
    for n in names:
        cube = cube.where((F.col(f"_{n}") == 1) | F.col(n).isNotNull())
    return cube.select(*names, "events", "revenue", "avg_transaction_value")


def kpi_paid_share(tx: DataFrame) -> DataFrame:
    """Paid rows as a percentage of all rows; null for an empty table."""
    return tx.agg(F.try_divide(F.count_if(is_paid()) * F.lit(100.0), F.count(F.lit(1)))
                  .cast("double").alias("paid_share"))


def revenue_dashboard(tx: DataFrame, first: dt.date, last: dt.date, ts: str = "event_time") -> DataFrame:
    """Linked dashboard cards under one shared date filter, as (card, key, metric, value).

    All cards come from one scan and one aggregation with grouping sets (category), (day)
    and (): Spark expands each row three ways before the partial aggregation, so the
    shuffle carries only a few rows per group and task.
    """
    paid = is_paid()
    filtered = filter_date_range(tx, first, last, ts).select(
        "category", F.date_format(F.to_date(ts), "yyyy-MM-dd").alias("day"),
        paid.alias("_paid"), F.col("amount"))
    paid_amount = F.when(F.col("_paid"), F.col("amount"))
    grouped = filtered.groupingSets([["category"], ["day"], []], "category", "day").agg(
        F.grouping_id().alias("_gid"),
        F.count_if(F.col("_paid")).alias("_paid_rows"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(paid_amount).alias("_revenue"),
        F.count(paid_amount).alias("_n_amount"),
    )
    # grouping_id over (category, day): 1 -> grouped by category, 2 -> by day, 3 -> grand total.
    card = (F.when(F.col("_gid") == 1, F.lit("revenue_by_category"))
            .when(F.col("_gid") == 2, F.lit("daily_trend")).otherwise(F.lit("kpi")))
    key = F.when(F.col("_gid") == 1, F.col("category")).when(F.col("_gid") == 2, F.col("day"))
    avg = rounded_mean_decimal(F.col("_revenue"), F.col("_n_amount"), 2, "decimal(16,2)")
    share = F.try_divide(F.col("_paid_rows") * F.lit(100.0), F.col("_rows"))
    keep = (F.col("_gid") == 3) | (F.col("_paid_rows") > 0)
    metrics = F.when(F.col("_gid") == 3, F.array(
        F.struct(F.lit("total_revenue").alias("metric"), F.col("_revenue").cast("double").alias("value")),
        F.struct(F.lit("avg_transaction_value").alias("metric"), avg.cast("double").alias("value")),
        F.struct(F.lit("paid_share").alias("metric"), share.cast("double").alias("value")),
    )).otherwise(F.array(
        F.struct(F.lit("events").alias("metric"), F.col("_paid_rows").cast("double").alias("value")),
        F.struct(F.lit("revenue").alias("metric"), F.col("_revenue").cast("double").alias("value")),
    ))
    # The KPI card exists even for an empty window: a zero row for it is added to the few
    # aggregated rows and summed in, which changes nothing when the card has data.
    fields = {f.name: f.dataType.simpleString() for f in grouped.schema.fields}
    zero_kpi = tx.sparkSession.range(1).select(
        F.lit(None).cast(fields["category"]).alias("category"), F.lit(None).cast("string").alias("day"),
        F.lit(3).cast(fields["_gid"]).alias("_gid"), F.lit(0).cast("bigint").alias("_paid_rows"),
        F.lit(0).cast("bigint").alias("_rows"), F.lit(None).cast(fields["_revenue"]).alias("_revenue"),
        F.lit(0).cast("bigint").alias("_n_amount"))
    rows = (grouped.unionByName(zero_kpi).groupBy("_gid", "category", "day")
            .agg(*[F.sum(c).alias(c) for c in ("_paid_rows", "_rows", "_revenue", "_n_amount")]))
    rows = rows.select("category", "day", "_gid", F.col("_paid_rows").cast("bigint").alias("_paid_rows"),
                       F.col("_rows").cast("bigint").alias("_rows"),
                       F.col("_revenue").cast(fields["_revenue"]).alias("_revenue"),
                       F.col("_n_amount").cast("bigint").alias("_n_amount"))
    return (rows.where(keep).select(card.alias("card"), key.alias("key"), F.explode(metrics).alias("m"))
            .select("card", "key", "m.metric", "m.value"))

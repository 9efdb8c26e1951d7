"""Reports over the feed of order changes, which arrives late, twice and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import normalize_text
from shoplens.session import written


def clean_order_events(events: DataFrame) -> DataFrame:
    """Each event once, category and status normalised; events with a null or negative amount are left out."""
    return events.where("amount >= 0").dropDuplicates(["event_id"]).withColumns(
        {c: normalize_text(c) for c in ("category", "status")})


def current_orders(events: DataFrame) -> DataFrame:
    """Per order, its latest event (of equal times, the one with the largest id) and how many events it has; table or stream."""
    now = F.max_by(F.struct("event_id", "event_time", "user_id", "category", "amount", "status"), F.struct("event_time", "event_id"))
    return clean_order_events(events).groupBy("order_id").agg(now.alias("now"), F.count(F.lit(1)).alias("events")).select(
        "order_id", "now.*", "events")


def order_backlog_by_day(events: DataFrame) -> DataFrame:
    """Per day and status: how many orders stand in it at the end of the day, and for how much money.

    An order counts on the day its latest event of a day puts it into a status, and is taken off again where a later day
    changes it; summed up over the days, that is the backlog.  Work grows with the changes, not with orders times days.
    """
    latest = F.max_by(F.struct("status", "amount"), F.struct("event_time", "event_id")).alias("now")
    daily = clean_order_events(events).groupBy("order_id", F.to_date("event_time").alias("day")).agg(latest)
    daily = daily.withColumn("was", F.lag("now").over(Window.partitionBy("order_id").orderBy("day")))
    change = lambda state, sign: F.struct("day", F.col(f"{state}.status").alias("status"), F.lit(sign).alias("n"),
                                          (F.col(f"{state}.amount") * sign).cast("decimal(22,2)").alias("money"))
    changes = F.when(F.col("was").isNull(), F.array(change("now", 1))).otherwise(F.array(change("now", 1), change("was", -1)))
    moved = written(daily.select(F.inline(changes)).groupBy("day", "status").agg(F.sum("n").alias("n"), F.sum("money").alias("money")), "backlog")
    first, last = moved.agg(F.min("day"), F.max("day")).first()
    days = moved.select("status").distinct().select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"), "status", F.lit(0).alias("n"), F.lit(0).alias("money"))
    upto = Window.partitionBy("status").orderBy("day")
    return moved.unionByName(days).groupBy("day", "status").agg(F.sum("n").alias("n"), F.sum("money").alias("money")).select(
        "day", "status", F.sum("n").over(upto).alias("orders"), F.sum("money").over(upto).cast("decimal(22,2)").alias("total_amount")).where("orders > 0")

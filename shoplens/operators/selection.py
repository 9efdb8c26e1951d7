"""The values that stand at given ranks of a column, found without sorting it.

A pass counts the values of every group into equal steps between its smallest and largest; the step
that holds a wanted rank is cut into steps again, until only one distinct value is left in it.  Each
pass reads the table and aggregates it to at most ``STEPS`` rows for each wanted rank, so a group
that holds the whole table is no harder than many small ones.  Two or three passes are usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import written

STEPS = 4096


def step_of(value: Column, low: Column, high: Column, whole: bool) -> Column:
    """Which of ``STEPS`` equal steps from ``low`` to ``high`` a value is in: never falling, and the ends are apart."""
    if whole:
        value, low, high = (c.cast("decimal(20,0)") for c in (value, low, high))
        return F.call_function("div", (value - low) * F.lit(STEPS), high - low + 1).cast("int")
    # Quarters keep the difference of two large values finite; infinite values share the outer steps.
    value, low, high = (F.least(F.greatest(c, F.lit(-1.7e308)), F.lit(1.7e308)) / 4 for c in (value, low, high))
    return F.least(F.floor((value - low) / (high - low) * STEPS), F.lit(STEPS - 1)).cast("int")


def values_at(values: DataFrame, wanted: DataFrame, group: str, value: str = "value") -> DataFrame:
    """The value at each wanted rank: ``wanted`` (``group``, zero-based ``rank``) with a column ``value``.

    ``value`` is a whole or floating number, never null or NaN.  Ranks outside a group have no row.  A null group is one
    of its own.  Repeated values hold as many ranks as they have rows.
    """
    whole = dict(values.dtypes)[value] not in ("double", "float")
    values = values.select(F.col(group).alias("g"), F.col(value).alias("v"))
    span = values.groupBy("g").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n"))
    wanted = wanted.select(F.col(group).alias("w"), F.col("rank").cast("bigint").alias("rank")).distinct()
    # ``before``: how many values of the group are smaller than ``low``.
    open_ = written(wanted.join(span, wanted["w"].eqNullSafe(span["g"])).where("rank >= 0 and rank < n").select(
        "g", "rank", "low", "high", F.lit(0).cast("bigint").alias("before")), "ranks")
    found = open_.where("low = high")
    while (open_ := open_.where("low < high")).count():
        parts = open_.select(F.col("g").alias("p"), "low", "high").distinct()
        inside = values["g"].eqNullSafe(parts["p"]) & values["v"].between(parts["low"], parts["high"])
        steps = values.join(parts, inside).groupBy(F.col("p").alias("s"), F.col("low").alias("start"), step_of(
            F.col("v"), F.col("low"), F.col("high"), whole).alias("step")).agg(
            F.min("v").alias("_low"), F.max("v").alias("_high"), F.count(F.lit(1)).alias("n"))
        earlier = Window.partitionBy("s", "start").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        steps = steps.withColumn("skipped", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        here = open_["g"].eqNullSafe(steps["s"]) & (open_["low"] == steps["start"])
        first = F.col("before") + F.col("skipped")
        open_ = written(open_.join(steps, here).where((first <= F.col("rank")) & (F.col("rank") < first + F.col("n"))).select(
            "g", "rank", F.col("_low").alias("low"), F.col("_high").alias("high"), first.alias("before")), "ranks")
        found = found.unionByName(open_.where("low = high"))
    return found.select(F.col("g").alias(group), "rank", F.col("low").alias("value"), "before")

"""Exact running sums and ranks within groups, without putting a group into one task.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one task; with
a hot group that task holds a third of the table.  Here the rows are range-partitioned
on (group, order) into many buckets, so one group spreads over many tasks:

1. ``repartitionByRange`` assigns each row a bucket (``spark_partition_id``).  Range
   bounds come from sampling, so the assignment is frozen by writing the narrow rows to
   the shared folder once; every later step reads the same assignment.
2. Per (group, bucket): the totals of the weights and the first order value – a table of
   at most buckets + groups rows.
3. A window over that small table gives each bucket the sum of all earlier buckets of
   its group (its offset) and the first value of the next bucket.
4. A window per (group, bucket) gives each row the running sum inside its bucket; adding
   the offset gives the exact running sum over the whole group.

The order must be unique within a group (add a tie-break column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import new_work_dir

# Rows that one bucket, and so one task, holds on average.
BUCKET_ROWS = 250_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    out = left.join(right, cond, "inner")
    for k in keys:
        out = out.drop(right[k])
    return out


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str],
                 weights: dict[str, Column] | None = None, next_of: str | None = None,
                 buckets: int | None = None, stage_dir: str | None = None) -> DataFrame:
    """Add, per weight ``w``: ``w_before`` (sum over earlier rows of the group) and ``w_total``.

    ``weights`` maps names to weight expressions (default ``{"rank": 1}``, so ``rank_before``
    is the zero-based rank).  With ``next_of``, also adds ``next_<col>``: that column's value
    on the next row of the group in order (null on the last).

    Without ``buckets`` there is one for every ``BUCKET_ROWS`` rows.
    """
    spark = df.sparkSession
    weights = weights or {"rank": F.lit(1)}
    wnames = list(weights)
    base = df.select("*", *[expr.cast("bigint").alias(f"_w_{name}") for name, expr in weights.items()])
    keys = [*group_cols, *order_cols]
    ranged = base.repartitionByRange(buckets or 1 + df.count() // BUCKET_ROWS, *keys)
    ranged = ranged.withColumn("_bucket", F.spark_partition_id())
    path = stage_dir or new_work_dir(spark, "running_sums")
    ranged.write.mode("overwrite").parquet(path)
    frozen = spark.read.parquet(path)

    per_bucket = frozen.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(f"_w_{w}").alias(f"_t_{w}") for w in wnames],
        *([F.min(next_of).alias("_first")] if next_of else []))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    ordered = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = per_bucket.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_t_{w}").over(earlier), F.lit(0)).alias(f"_o_{w}") for w in wnames],
        *[F.sum(f"_t_{w}").over(whole).alias(f"{w}_total") for w in wnames],
        *([F.lead("_first").over(ordered).alias("_next_first")] if next_of else []))

    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    local = frozen.select(
        "*",
        *[F.coalesce(F.sum(f"_w_{w}").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
          .alias(f"_l_{w}") for w in wnames],
        *([F.lead(next_of).over(inside).alias("_next_local")] if next_of else []))
    joined = _null_safe_join(local, offsets, list(group_cols) + ["_bucket"])
    out_cols = [c for c in df.columns]
    extra = [(F.col(f"_o_{w}") + F.col(f"_l_{w}")).alias(f"{w}_before") for w in wnames]
    extra += [F.col(f"{w}_total") for w in wnames]
    if next_of:
        extra.append(F.coalesce(F.col("_next_local"), F.col("_next_first")).alias(f"next_{next_of}"))
    return joined.select(*out_cols, *extra)

"""Tables written once in the shared folder, and components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import new_work_dir


def write_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: later steps neither repeat its
    work nor depend on the executors that did it."""
    path = new_work_dir(df.sparkSession, f"llm/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """Connected components of undirected ``links`` (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node reachable.  Every pass points the neighbours of each node
    at the smallest of them, first the larger ones, then the smaller ones, so that chains shrink
    by half and every component ends as a star around its smallest node.  A pass is two joins on
    the node; nothing is gathered per component.
    """
    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m"))

    def signature(edges: DataFrame) -> tuple:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return tuple(row)

    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    edges = write_once(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    before = signature(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        down = down.distinct()
        near = least(down)
        star = down.join(near, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = write_once(star.union(near.select("a", F.col("m").alias("b"))).distinct(), job)
        after = signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def pair_units(df: DataFrame, group: str, item: str, size: str, limit: int, shared: int) -> DataFrame:
    """Deal the rows of groups out so that every pair within a group meets in exactly one unit of work.

    A group of at most ``limit`` rows (column ``size``) is one unit.  A larger one is cut by a hash
    of ``item`` into chunks of about ``limit`` rows, and every two chunks are a unit.  Adds ``unit``,
    ``side`` (0 or 1: which chunk; a unit of one chunk has only 0) and ``bin``: the key to shuffle
    by, which packs the small groups into ``shared`` tasks' worth of rows.
    """
    chunks = F.ceil(F.col(size) / F.lit(limit)).cast("int")
    own = F.pmod(F.xxhash64(F.col(item), F.lit(7)), F.col("_chunks")).cast("int")
    out = df.withColumn("_chunks", chunks).withColumn("_own", own)
    out = out.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    unit = F.xxhash64(F.col(group), F.least("_own", "_other"), F.greatest("_own", "_other"))
    return (out.withColumn("unit", unit)
            .withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
            .withColumn("bin", F.when(F.col("_chunks") == 1, F.pmod("unit", F.lit(shared))).otherwise(F.col("unit")))
            .drop("_chunks", "_own", "_other"))


def running_total(df: DataFrame, group: list[str], order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that come earlier in the same group.

    Rows of a group stand in a pseudorandom but fixed order: by a hash of ``order``, then by
    ``order``.  The hash deals every group out to as many tasks as the table needs (about 100,000
    rows each), so a group that holds a third of the table is no harder than the rest.  ``df`` is
    read three times: pass a written table.
    """
    buckets = 16 + df.count() // 100_000
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order, F.lit(3)), F.lit(buckets)))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, "_bucket"]
    offsets = (dealt.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
               .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = dealt.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    same = [rows[k].eqNullSafe(offsets[k]) for k in keys]
    return rows.join(offsets, same).select(*[rows[c] for c in df.columns], (F.col("_offset") + F.col("_inside")).alias(name))


def small_batches(spark: SparkSession) -> None:
    """Let long texts go to Python tasks in batches of at most 1,024 rows or about 4 MB for the rest of the
    session, so that a task's memory does not depend on the lengths of the texts."""
    for name, most in (("maxRecordsPerBatch", 1024), ("maxBytesPerBatch", 4 << 20)):
        spark.conf.set(f"spark.sql.execution.arrow.{name}", str(most))

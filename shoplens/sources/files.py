"""File sinks and readers: Parquet and CSV tables, JSON lines exports, text files.

Writers replace earlier output (``mode("overwrite")``): writing twice leaves one copy.
All writes run on the executors; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options that keep text exactly as stored: no trimming of outer blanks, quotes doubled inside quotes.
_CSV_EXACT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table at ``path``, replacing any earlier one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    return spark.read.parquet(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header, replacing earlier output."""
    (df.write.mode("overwrite").option("header", "true").option("encoding", "UTF-8")
     .options(**_CSV_EXACT).csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`csv_sink` back under the schema it was written with."""
    return spark.read.schema(schema).option("header", "true").options(**_CSV_EXACT).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read header CSV files; types are inferred (an extra pass) unless a schema is given."""
    reader = spark.read.option("header", "true").options(**_CSV_EXACT)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def json_sink(df: DataFrame, path: str) -> None:
    """Export as JSON lines files, replacing earlier output."""
    df.write.mode("overwrite").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines back under a known schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines: ``file_name``, ``line_no`` (1-based), ``line``.

    The scan stays splittable, so a large file is read by many tasks.  Line numbers come
    from the position of each row within its file split plus the line count of all earlier
    splits of the file (a small table of one row per split).  Lines end at a newline; a
    carriage return before it belongs to the line end.  Files sit in ``file_name=<name>``
    folders or are named by their own file name.
    """
    raw = spark.read.text(path, lineSep="\n")
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    rows = raw.select(name.alias("file_name"), F.col("_metadata.file_path").alias("_path"),
                      F.col("_metadata.file_block_start").alias("_start"),
                      F.monotonically_increasing_id().alias("_id"), F.col("value"))
    blocks = rows.groupBy("_path", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_start", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, ["_path", "_start"])
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    return numbered.select("file_name", line_no.alias("line_no"),
                           F.regexp_replace("value", "\r$", "").alias("line"))

"""Runtime settings and shared folders.

Jobs write reports, sinks, checkpoints and models below one shared folder: the
``spark.checkpoint.dir`` the cluster names.  When a session has none (a local
test session, say), the SQL warehouse folder is used instead and also set as the
checkpoint folder, so that ``DataFrame.checkpoint`` works.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


_made: list[str] = []  # folders of this process, in the order of their making


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: event times and calendar days are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _filesystem(spark: SparkSession, path: str):
    hpath = _hadoop_path(spark, path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on any Hadoop file system."""
    return bool(_filesystem(spark, path).exists(_hadoop_path(spark, path)))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this application's outputs (checkpoint folder of the cluster)."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    active = sc.getCheckpointDir()
    if active:
        return active.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_shoplens_checkpoints"
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder, unique to this run, for one job's outputs."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    _made.append(f"{shared_root(spark)}/shoplens/{job}/{stamp}-{uuid.uuid4().hex[:12]}")
    return _made[-1]


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that jobs make for themselves inside the block when it ends.

    Results read from those folders: write what is to stay to a path of your own before the block ends.
    """
    before = len(_made)
    try:
        yield
    finally:
        while len(_made) > before:
            path = _made.pop()
            _filesystem(spark, path).delete(_hadoop_path(spark, path), True)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back, for work that reads it many times."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

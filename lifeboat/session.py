"""Where jobs keep the tables and models they write.

The session names the shared folder in ``spark.checkpoint.dir``. A local session
may leave it unset: its jobs then share one temporary folder for as long as the
session lives. Any other session without it fails, since executors on other
machines could not read what a job writes to a local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class NoSharedFolder(RuntimeError):
    """A cluster session does not say where its executors can share files."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root
    context = spark.sparkContext
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise NoSharedFolder(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors can reach")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lifeboat-"))
    return context.getCheckpointDir()


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, named by the caller (stable across runs)."""
    return os.path.join(shared_root(spark), *parts)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared root for tables that only one step reads; it goes when the step ends."""
    path = run_folder(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Queries that end in here leave no shuffle files.

    Otherwise Spark keeps the files until the driver happens to collect garbage, so a job of many steps holds the
    shuffles of all of them on disk. For writes, whose rows are read from the table afterwards.
    """
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_CONF)
        else:
            spark.conf.set(CLEANUP_CONF, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps neither recompute it nor lose it."""
    path = run_folder(df.sparkSession, name)
    with shuffles_released(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

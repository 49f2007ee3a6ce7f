"""Small helpers around the cluster's file system and shared scratch folder.

Only metadata calls run on the driver (existence checks, path qualification);
data always moves through Spark readers and writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within its file system; ``target`` must not exist."""
    fs, hpath = _hadoop_path(spark, source)
    if path_exists(spark, target) or not fs.rename(hpath, _hadoop_path(spark, target)[1]):
        raise FileExistsError(f"could not move {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, if it is there."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (e.g. ``file:/data/logs``), without a trailing slash."""
    fs, hpath = _hadoop_path(spark, path)
    return str(fs.makeQualified(hpath).toUri().toString()).rstrip("/")


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder), which on a cluster is storage every executor can
    reach. The folder is not created here; writers create it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{base.rstrip('/')}/logsift/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``df`` once, as Parquet in the shared scratch folder, and read it from there.

    A lost executor then never forces what is behind ``df`` to be recomputed, and
    readers of some columns or partitions read no others.
    """
    path = shared_scratch(df.sparkSession, "materialized")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

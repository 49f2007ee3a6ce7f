"""Load the input tables of a table folder.

A table folder holds one Parquet dataset per table (``<root>/<name>.parquet``):

* ``access_lines`` — raw lines as a log shipper delivers them
  (log_file, line_no, line, shipped_at);
* ``log_files`` — one row per rotated log file (log_file, server, ...);
* ``requests`` — a typed request table stored earlier
  (host, timestamp, path, status, content_size).

Only the columns a query uses are read: Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES = "access_lines"
LOG_FILES = "log_files"
REQUESTS = "requests"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def access_lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, ACCESS_LINES)


def log_files(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, LOG_FILES)


def requests(spark: SparkSession, root: str) -> DataFrame:
    """The typed request table, with the request columns in their stored types."""
    return load(spark, root, REQUESTS).select(
        "host", "timestamp", "path", "status", "content_size"
    )

"""Report files written from the stored request table of a table folder.

Each function takes ``(spark, root)``, writes into a new folder under the
cluster's shared checkpoint location (never a machine-local temp folder) and
returns what it wrote, read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import reports as rep
from logsift.plans.job import report_requests
from logsift.plans.tables import requests
from logsift.sources import bundle as bnd
from logsift.sources.storage import shared_scratch


def report_roundtrip(
    spark: SparkSession, report: DataFrame, name: str, key: str, out: str | None = None
) -> DataFrame:
    """Write one frequency report as a single headed CSV file and read it back."""
    out = out or shared_scratch(spark, name)
    ordered = report.orderBy(F.desc("count"), F.asc(key))
    bnd.write_report(ordered, out, bnd.REPORT_SEPARATORS[name], order=bnd.report_order(name))
    return bnd.read_report(spark, out, name)


def csv_report_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Frequent hosts through a comma-separated file and back."""
    return report_roundtrip(spark, rep.frequent_hosts(requests(spark, root)), bnd.HOSTS, "host")


def caret_report_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Frequent paths through a caret-separated file and back."""
    return report_roundtrip(spark, rep.frequent_paths(requests(spark, root)), bnd.PATHS, "path")


def report_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Write the four-report bundle of the request table; one row per report."""
    run = report_requests(spark, requests(spark, root), shared_scratch(spark, "bundle"))
    return run.row_counts

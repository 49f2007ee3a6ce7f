"""Current reports read from the changelogs of the running aggregates.

Each function reads the latest totals of one running aggregate
(:mod:`logsift.streaming.running`) and shapes them exactly as the batch
report of the same name, so a stream that has consumed a whole log gives
the batch job's answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.reports import DEFAULT_HOST_THRESHOLD, DEFAULT_PATH_THRESHOLD, check_threshold
from logsift.operators.rollup import compact_rollup, rollup_reports
from logsift.sources import bundle as bnd
from logsift.sources.storage import materialize, path_exists
from logsift.streaming import running as run


def current_status_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Lines per status so far (NULL status as a group)."""
    return run.latest_totals(spark, sink, ["status"], run.STATUS_SCHEMA)


def current_frequent_paths(spark: SparkSession, sink: str, min_count: int = DEFAULT_PATH_THRESHOLD) -> DataFrame:
    """Paths with at least ``min_count`` lines so far."""
    check_threshold(min_count)
    totals = run.latest_totals(spark, sink, ["path"], run.PATH_SCHEMA)
    return totals.where(F.col("count") >= min_count)


def current_frequent_hosts(spark: SparkSession, sink: str, min_count: int = DEFAULT_HOST_THRESHOLD) -> DataFrame:
    """Hosts with at least ``min_count`` lines so far."""
    check_threshold(min_count)
    totals = run.latest_totals(spark, sink, ["host"], run.HOST_SCHEMA)
    return totals.where(F.col("count") >= min_count).select("host", "count")


def current_traffic_summary(spark: SparkSession, sink: str) -> DataFrame:
    """Average, Max, Min and exact distinct hosts from the per-host totals."""
    totals = run.latest_totals(spark, sink, ["host"], run.HOST_SCHEMA)
    size_n = F.sum("size_n")
    return totals.agg(
        F.when(size_n > 0, F.sum("size_sum") / size_n).cast("double").alias("Average"),
        F.max("size_max").cast("bigint").alias("Max"),
        F.min("size_min").cast("bigint").alias("Min"),
        F.count(F.lit(1)).cast("bigint").alias("unique_host"),
    )


def current_hourly_status_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Lines per (one-hour event-time window, status) so far."""
    return run.latest_totals(spark, sink, ["window_start", "status"], run.HOURLY_SCHEMA)


def current_rollup(spark: SparkSession, sink: str) -> DataFrame:
    """The report rollup so far: host, path and status groups with size partials."""
    return run.latest_totals(spark, sink, run.ROLLUP_KEYS, run.ROLLUP_SCHEMA)


def publish_bundle(spark: SparkSession, sink: str, out: str, run_id: str | None = None, single_file: bool = True) -> DataFrame:
    """Write the four reports of the running rollup as a new bundle.

    First folds the changelog into a snapshot, so the next call reads only that
    and the batches after it.

    Returns one (report, row_count) row per report, read back from the files.
    """
    run_id = run_id or bnd.new_run_id()
    if path_exists(spark, f"{out.rstrip('/')}/{run_id}"):
        raise FileExistsError(f"run folder already exists: {out}/{run_id}")
    run.snapshot_totals(spark, sink, run.ROLLUP_KEYS, run.ROLLUP_SCHEMA)
    rollup = materialize(compact_rollup(current_rollup(spark, sink)), "grouping")
    bnd.write_bundle(spark, rollup_reports(rollup), out, run_id, single_file)
    return bnd.bundle_contents(bnd.read_bundle(spark, out, run_id)).select("report", "row_count")

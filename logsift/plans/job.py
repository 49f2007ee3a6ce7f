"""End-to-end jobs: log folder to report bundle, ingest, and dashboard data.

``run_reports`` is the main job. Its plan is one scan of the log folder, one
parse projection, one grouping-sets aggregate (see
:mod:`logsift.operators.rollup`) and four tiny writes off the checkpointed
aggregate. The checkpoint lives in the cluster's shared checkpoint folder, so
losing an executor after the aggregate never forces a rescan of the logs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.fields import offset_seconds_of
from logsift.operators import reports as rep
from logsift.operators.parse import annotated_lines, non_blank, parse_access_log, parse_lines, request_columns
from logsift.operators.rollup import (
    HOST_SET,
    PATH_SET,
    STATUS_SET,
    compact_rollup,
    report_rollup,
    rollup_reports,
    rollup_summary,
)
from logsift.operators.timeseries import wall_seconds
from logsift.sources import bundle as bnd
from logsift.sources.logs import read_log_lines
from logsift.sources.storage import materialize, path_exists

log = logging.getLogger(__name__)


@dataclass
class ReportRun:
    """What one run of the report job produced."""

    run_id: str
    lines: int
    parsed: int
    row_counts: DataFrame  # report STRING, row_count BIGINT


def _row_counts(rollup: DataFrame, host_threshold: int, path_threshold: int) -> DataFrame:
    grouping, count = F.col("grouping"), F.col("count")
    counts = rollup.agg(
        F.count(F.when(grouping == STATUS_SET, 1)).alias(bnd.STATUS),
        F.count(F.when((grouping == HOST_SET) & (count >= host_threshold), 1)).alias(bnd.HOSTS),
        F.count(F.when((grouping == PATH_SET) & (count >= path_threshold), 1)).alias(bnd.PATHS),
    ).withColumn(bnd.STATS, F.lit(1).cast("bigint"))
    return counts.unpivot(
        ids=[], values=bnd.REPORTS, variableColumnName="report", valueColumnName="row_count"
    )


def report_requests(
    spark: SparkSession,
    requests: DataFrame,
    out: str,
    run_id: str | None = None,
    host_threshold: int = rep.DEFAULT_HOST_THRESHOLD,
    path_threshold: int = rep.DEFAULT_PATH_THRESHOLD,
    single_file: bool = True,
) -> ReportRun:
    """Write the four-report bundle of a typed request table.

    Refuses, before computing anything, to reuse an existing run folder or
    to take a negative threshold. Each report is one file, or several in
    order with ``single_file=False``, for reports too large for one task.
    """
    rep.check_threshold(host_threshold)
    rep.check_threshold(path_threshold)
    run_id = run_id or bnd.new_run_id()
    run_dir = f"{out.rstrip('/')}/{run_id}"
    if path_exists(spark, run_dir):
        raise FileExistsError(f"run folder already exists: {run_dir}")
    grouped = report_rollup(requests.select("host", "path", "status", "content_size"))
    rollup = materialize(compact_rollup(grouped, path_threshold), "grouping")
    lines = rollup_summary(rollup).select("lines").first()["lines"]
    log.info("parsed request rows: %d", lines)
    bnd.write_bundle(spark, rollup_reports(rollup, host_threshold, path_threshold), out, run_id, single_file)
    counts = _row_counts(rollup, host_threshold, path_threshold)
    return ReportRun(run_id=run_id, lines=lines, parsed=lines, row_counts=counts)


def run_reports(
    spark: SparkSession,
    input_root: str,
    out: str,
    run_id: str | None = None,
    host_threshold: int = rep.DEFAULT_HOST_THRESHOLD,
    path_threshold: int = rep.DEFAULT_PATH_THRESHOLD,
    single_file: bool = True,
    partitions: int | None = None,
) -> ReportRun:
    """The main job: every plain or gzip log file under ``input_root`` to one bundle.

    Blank lines are skipped and every other line is parsed, none dropped; the
    line count and the parsed row count are the same figure and are logged.
    ``single_file`` is as for :func:`report_requests`, ``partitions`` as for
    :func:`~logsift.sources.logs.read_log_lines`.
    """
    lines = read_log_lines(spark, input_root, partitions=partitions)
    requests = parse_access_log(lines, column="value")
    result = report_requests(spark, requests, out, run_id, host_threshold, path_threshold, single_file)
    log.info("non-blank log lines: %d", result.lines)
    return result


def ingest_requests(spark: SparkSession, input_root: str, table_path: str) -> DataFrame:
    """Read a log folder once and store every non-blank line as a typed request row.

    The table is Parquet with ``log_file`` (relative path without ``.gz``) in
    front of the five request columns. Fails if the target already exists,
    so a rerun never appends the same logs twice. Returns the stored table.
    """
    if path_exists(spark, table_path):
        raise FileExistsError(f"request table already exists: {table_path}")
    lines = read_log_lines(spark, input_root, with_file=True)
    parsed = parse_access_log(lines, column="value", keep=["log_file"])
    parsed.write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)


def ingest_with_quarantine(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    column: str = "line",
    keep: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Store every non-blank line as a request row and quarantine the malformed ones.

    One scan of the input: the request table ``<out>/requests`` gets every
    parsed line, malformed or not, with ``bad_fields`` and (for malformed
    lines only) the raw ``line``. The quarantine table ``<out>/quarantine``
    is then written from the stored table's malformed rows, a filter pushed
    into the Parquet scan. Fails if either table exists. Returns both tables.
    """
    keep = keep or []
    table, quarantine = f"{out.rstrip('/')}/requests", f"{out.rstrip('/')}/quarantine"
    for path in (table, quarantine):
        if path_exists(spark, path):
            raise FileExistsError(f"table already exists: {path}")
    annotated_lines(lines, column, keep).write.mode("errorifexists").parquet(table)
    stored = spark.read.parquet(table)
    (
        stored.where(F.col("bad_fields") != "")
        .select(*keep, "line", "bad_fields")
        .write.mode("errorifexists")
        .parquet(quarantine)
    )
    return stored, spark.read.parquet(quarantine)


def merge_server_logs(spark: SparkSession, lines: DataFrame, files: DataFrame, table_path: str) -> DataFrame:
    """Store the lines of all servers as one request table on a common UTC clock.

    ``requested_at`` is the instant that a line's stamp and its offset name. Copies of a line
    (same file, number and text) are stored once, blank lines not at all. ``server``
    is NULL for a file that ``files`` doesn't list. Fails if the table exists.
    """
    if path_exists(spark, table_path):
        raise FileExistsError(f"request table already exists: {table_path}")
    line = F.col("line")
    once = non_blank(lines.select("log_file", "line_no", "line")).distinct()
    parsed = once.select("log_file", "line_no", *request_columns(line), offset_seconds_of(line).alias("offset"))
    instant = F.timestamp_seconds(wall_seconds(F.col("timestamp")) - F.col("offset"))
    merged = parsed.join(files.select("log_file", "server"), "log_file", "left").select(
        "log_file", "line_no", "server", instant.alias("requested_at"), "host", "path", "status", "content_size"
    )
    merged.write.mode("errorifexists").parquet(table_path)
    return spark.read.schema(merged.schema).parquet(table_path)


def dashboard(bundle: dict[str, DataFrame], k: int = rep.DEFAULT_TOP_K) -> DataFrame:
    """The dashboard's data from a bundle read back from its files.

    Columns: panel, position, label, value. Panels: top_hosts, top_paths,
    status_by_frequency and summary (the four labelled summary figures).
    """
    hosts = rep.ranked(bundle[bnd.HOSTS], "host", k).select(
        F.lit("top_hosts").alias("panel"), "position", F.col("host").alias("label"), "count"
    )
    paths = rep.ranked(bundle[bnd.PATHS], "path", k).select(
        F.lit("top_paths").alias("panel"), "position", F.col("path").alias("label"), "count"
    )
    statuses = rep.ranked(bundle[bnd.STATUS], "status", None).select(
        F.lit("status_by_frequency").alias("panel"),
        "position",
        F.col("status").cast("string").alias("label"),
        "count",
    )
    labelled = rep.summary_labelled(bundle[bnd.STATS])
    summary = labelled.select(
        F.lit("summary").alias("panel"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(name).alias("label"),
                        F.col(name).cast("double").alias("value"),
                    )
                    for i, name in enumerate(rep.SUMMARY_LABELS.values())
                ]
            )
        ),
    )
    ranked = hosts.unionByName(paths).unionByName(statuses)
    ranked = ranked.select("panel", "position", "label", F.col("count").cast("double").alias("value"))
    return ranked.unionByName(summary)


def read_dashboard(spark: SparkSession, out: str, run_id: str, k: int = rep.DEFAULT_TOP_K) -> DataFrame:
    """Find one run's four reports, read each with its separator, build the dashboard."""
    return dashboard(bnd.read_bundle(spark, out, run_id), k)


__all__ = [
    "ReportRun",
    "dashboard",
    "ingest_requests",
    "ingest_with_quarantine",
    "materialize",
    "merge_server_logs",
    "parse_lines",
    "read_dashboard",
    "report_requests",
    "run_reports",
]

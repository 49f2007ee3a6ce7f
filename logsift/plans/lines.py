"""Parsing and reports straight from the raw line table of a table folder.

Each function takes ``(spark, root)`` and reads ``<root>/access_lines.parquet``
(and ``log_files.parquet`` where the server is needed). Lines are parsed by
one projection; a report that reads one field evaluates one pattern.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import breakdowns as brk
from logsift.operators import delivery as dlv
from logsift.operators import incidents as inc
from logsift.operators import origins as org
from logsift.operators import parse as prs
from logsift.operators import reports as rep
from logsift.operators import servers as srv
from logsift.operators import sharing as shr
from logsift.plans.job import ingest_with_quarantine, merge_server_logs
from logsift.plans.tables import access_lines, log_files
from logsift.sources.storage import shared_scratch

POSITION = ["log_file", "line_no"]


def _lines(spark: SparkSession, root: str, columns: tuple[str, ...] = ("log_file", "line_no", "line")) -> DataFrame:
    """The raw lines, pruned to ``columns``."""
    return access_lines(spark, root).select(*columns)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank lines parsed into request rows (the report jobs' input)."""
    return prs.parse_lines(_lines(spark, root, ("line",)))


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Every line, blank ones included, as a typed request row with its position."""
    return prs.parse_access_log(_lines(spark, root), keep=POSITION)


def extract_host(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its client host ('' when unreadable), blank lines included."""
    return prs.extract_field(_lines(spark, root), "host", keep=POSITION)


def extract_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its wall-clock request time (NULL when unreadable)."""
    return prs.extract_field(_lines(spark, root), "timestamp", keep=POSITION)


def extract_path(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its method-plus-target path ('' when unreadable)."""
    return prs.extract_field(_lines(spark, root), "path", keep=POSITION)


def extract_status(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its HTTP status (NULL when unreadable)."""
    return prs.extract_field(_lines(spark, root), "status", keep=POSITION)


def extract_content_size(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its response size in bytes (NULL for '-' or missing)."""
    return prs.extract_field(_lines(spark, root), "content_size", keep=POSITION)


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: store the parsed lines and, in their own table, the non-blank
    lines with an unreadable host, time, path or status; returns the quarantine."""
    out = shared_scratch(spark, "quarantine")
    _, quarantine = ingest_with_quarantine(spark, _lines(spark, root), out, keep=POSITION)
    return quarantine.select("log_file", "line_no", "line", "bad_fields")


def parse_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per field, how many non-blank lines leave it unread."""
    return prs.parse_failure_counts(_lines(spark, root, ("line",)))


def line_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of non-blank lines."""
    return prs.line_count(_lines(spark, root, ("line",)))


def parsed_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of parsed request rows (equal to the non-blank lines)."""
    return prs.parsed_count(_lines(spark, root, ("line",)))


def line_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status histogram of the non-blank lines."""
    return rep.status_counts(_parsed(spark, root))


def line_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size Average, Max, Min and distinct hosts of the non-blank lines."""
    return rep.traffic_summary(_parsed(spark, root))


def line_frequent_hosts(spark: SparkSession, root: str, min_count: int = rep.DEFAULT_HOST_THRESHOLD) -> DataFrame:
    """Hosts with at least five non-blank lines."""
    return rep.frequent_hosts(_parsed(spark, root), min_count)


def line_frequent_paths(spark: SparkSession, root: str, min_count: int = rep.DEFAULT_PATH_THRESHOLD) -> DataFrame:
    """Paths requested at least 100 times."""
    return rep.frequent_paths(_parsed(spark, root), min_count)


def line_frequent_error_paths(
    spark: SparkSession, root: str, min_count: int = rep.DEFAULT_PATH_THRESHOLD
) -> DataFrame:
    """Paths answered with a non-200 status at least 100 times."""
    return rep.frequent_error_paths(_parsed(spark, root), min_count)


def line_status_filter(spark: SparkSession, root: str, code: int = rep.DEFAULT_STATUS_CODE) -> DataFrame:
    """Parsed rows with the given status and their source positions."""
    parsed = prs.parse_access_log(_lines(spark, root), keep=POSITION)
    return rep.status_filter(parsed, code)


def per_file_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank and blank lines per listed log file."""
    return srv.per_file_line_counts(_lines(spark, root, ("log_file", "line")), log_files(spark, root))


def per_server_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status histogram per web server."""
    return srv.per_server_status_counts(_lines(spark, root, ("log_file", "line")), log_files(spark, root))


def per_server_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, size statistics and distinct hosts per web server."""
    return srv.per_server_traffic_summary(_lines(spark, root, ("log_file", "line")), log_files(spark, root))


def late_lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: lines stamped earlier than the line before them."""
    return dlv.late_lines_per_file(_lines(spark, root), log_files(spark, root))


def redelivered_lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: rows delivered, distinct lines and redelivered copies."""
    return dlv.redelivered_lines_per_file(_lines(spark, root), log_files(spark, root))


def top_error_paths_by_server(spark: SparkSession, root: str) -> DataFrame:
    """Per server: the five paths most often answered with an error status."""
    parsed = prs.parse_lines(_lines(spark, root, ("log_file", "line")), keep=["log_file"])
    return brk.top_error_paths_by_server(parsed, log_files(spark, root))


def broken_link_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often each linking page led to each missing page."""
    return org.broken_link_sources(_lines(spark, root, ("line",)))


def agent_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct hosts and bytes per user agent."""
    return org.agent_traffic(_lines(spark, root, ("line",)))


def unified_request_log(spark: SparkSession, root: str) -> DataFrame:
    """All servers' lines in one new request table on a common UTC clock, copies stored once."""
    return merge_server_logs(spark, _lines(spark, root), log_files(spark, root), shared_scratch(spark, "merged-log"))


def error_bursts(spark: SparkSession, root: str, min_level: int = 5) -> DataFrame:
    """When each web server began and stopped answering mostly with errors."""
    return inc.error_bursts(unified_request_log(spark, root), min_level)


def undated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines without a readable time, with the times between which they were written."""
    return inc.undated_lines(_lines(spark, root))


def shareable_requests(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """A new request table for outsiders, with pseudonyms and without rare paths.

    Without a ``secret`` a new one is drawn, so clients can't be compared with those of other runs.
    """
    table = shared_scratch(spark, "shareable-requests")
    shr.shareable_requests(_parsed(spark, root), secret or secrets.token_hex()).write.parquet(table)
    return spark.read.parquet(table)

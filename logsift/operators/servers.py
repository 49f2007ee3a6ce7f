"""Reports that attach each raw line to the server that wrote its file.

Lines are aggregated per ``log_file`` *before* they meet the file table, so
the join sees one row per (file, key) instead of one per line. The file table
grows with the data (one row per rotated file), so it is never broadcast
blindly: the planner joins by shuffle and adaptive execution turns the join
into a broadcast at run time only when the measured side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.fields import is_blank
from logsift.operators.parse import parse_lines


def per_file_line_counts(lines: DataFrame, files: DataFrame, column: str = "line") -> DataFrame:
    """Non-blank and blank lines per listed log file; 0 for files without lines."""
    blank = is_blank(F.col(column))
    per_file = lines.groupBy("log_file").agg(
        F.count(F.when(~blank, 1)).alias("lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
    )
    return files.select("log_file", "server").join(per_file, "log_file", "left").select(
        "log_file",
        "server",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("blank_lines", F.lit(0)).cast("bigint").alias("blank_lines"),
    )


def _with_server(per_file: DataFrame, files: DataFrame) -> DataFrame:
    return per_file.join(files.select("log_file", "server"), "log_file", "left")


def per_server_status_counts(lines: DataFrame, files: DataFrame, column: str = "line") -> DataFrame:
    """Non-blank lines per (server, status); server NULL for unlisted files."""
    parsed = parse_lines(lines, column, keep=["log_file"])
    per_file = parsed.groupBy("log_file", "status").agg(F.count(F.lit(1)).alias("count"))
    return (
        _with_server(per_file, files)
        .groupBy("server", "status")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def per_server_traffic_summary(lines: DataFrame, files: DataFrame, column: str = "line") -> DataFrame:
    """Per server: lines, size Average/Max/Min and exact distinct hosts.

    Lines are first folded to one row per (file, host) with size partials;
    the server-level figures combine those partials exactly.
    """
    parsed = parse_lines(lines, column, keep=["log_file"])
    size = F.col("content_size")
    per_file_host = parsed.groupBy("log_file", "host").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(size.cast("double")).alias("size_sum"),
        F.count(size).alias("size_n"),
        F.max(size).alias("size_max"),
        F.min(size).alias("size_min"),
    )
    size_n = F.sum("size_n")
    return (
        _with_server(per_file_host, files)
        .groupBy("server")
        .agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.when(size_n > 0, F.sum("size_sum") / size_n).cast("double").alias("Average"),
            F.max("size_max").cast("bigint").alias("Max"),
            F.min("size_min").cast("bigint").alias("Min"),
            F.count_distinct("host").alias("unique_host"),
        )
    )

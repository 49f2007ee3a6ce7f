"""Breakdowns of the request table: method mix, hourly status shares, and the
most failing paths of each server.

All of them aggregate first and rank or divide only the small aggregated
result, so no window ever sees raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.fields import WS
from logsift.operators.reports import DEFAULT_TOP_K, is_error
from logsift.operators.timeseries import hour_of


def method_of(path) -> F.Column:
    """The request method: the upper-case word that starts the path, '' if none."""
    return F.regexp_extract(path, rf"^([A-Z]+){WS}", 1)


def request_method_counts(df: DataFrame) -> DataFrame:
    """Requests per method; unreadable requests form the '' method."""
    return (
        df.select(method_of(F.col("path")).alias("method"))
        .groupBy("method")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def status_share_by_hour(df: DataFrame) -> DataFrame:
    """Per wall-clock hour and status: count and its share of the hour's requests.

    NULL hour and NULL status are groups of their own. The window runs over
    the (hour, status) counts, a few dozen rows per hour.
    """
    counts = (
        df.select(hour_of(F.col("timestamp")).alias("hour"), "status")
        .groupBy("hour", "status")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    hour_total = F.sum("count").over(Window.partitionBy("hour"))
    return counts.select("hour", "status", "count", (F.col("count") / hour_total).alias("share"))


def status_class_counts(df: DataFrame) -> DataFrame:
    """Requests per status class ('2xx', '3xx', ...); NULL status is the NULL class."""
    status_class = F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx"))
    return (
        df.select(status_class.alias("status_class"))
        .groupBy("status_class")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def bytes_served() -> F.Column:
    """The sum of known sizes, 0 when none is known; a decimal, as sizes may add up to more than 64 bits."""
    return F.coalesce(F.sum(F.col("content_size").cast("decimal(19,0)")), F.lit(0)).cast("decimal(38,0)").alias("bytes")


def hourly_bytes(df: DataFrame) -> DataFrame:
    """Per wall-clock hour (NULL hour included): requests and bytes served
    (the sum of known sizes, 0 when none is known)."""
    return (
        df.select(hour_of(F.col("timestamp")).alias("hour"), "content_size")
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            bytes_served(),
        )
    )


def top_bandwidth_paths(df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k paths that served the most bytes, ties by path; with their requests.

    ``orderBy().limit(k)`` keeps k rows per task before the final merge.
    """
    if k <= 0:
        raise ValueError(f"k must be positive, got {k}")
    per_path = df.groupBy("path").agg(
        bytes_served(),
        F.count(F.lit(1)).alias("requests"),
    )
    order = [F.desc("bytes"), F.asc("path")]
    top = per_path.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("position"), "path", "bytes", "requests")


def top_k_per_group(counts: DataFrame, group: str, key: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k highest ``count`` rows per ``group``, ties by ``key`` ascending, exactly.

    A group may hold millions of keys (one server's distinct paths). The
    filter on ``row_number() <= k`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle: every task keeps only its own k
    best rows per group, so the task ranking a group receives at most k rows
    from each upstream task, never the whole group.
    """
    if k <= 0:
        raise ValueError(f"k must be positive, got {k}")
    order = [F.desc("count"), F.asc(key)]
    position = F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int")
    return (
        counts.withColumn("position", position)
        .where(F.col("position") <= k)
        .select(group, "position", key, "count")
    )


def top_error_paths_by_server(parsed: DataFrame, files: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Per server, the k paths most often answered with an error status.

    ``parsed`` holds parsed lines with ``log_file``; errors are counted per
    (file, path) before the file table is joined in.
    """
    per_file = (
        parsed.where(is_error(F.col("status")))
        .groupBy("log_file", "path")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    per_server = (
        per_file.join(files.select("log_file", "server"), "log_file", "left")
        .groupBy("server", "path")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )
    return top_k_per_group(per_server, "server", "path", k)

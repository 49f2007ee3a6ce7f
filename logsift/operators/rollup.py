"""The four standard reports from one aggregation.

The report job needs a status histogram, host counts, path counts and a
traffic summary. Instead of scanning and parsing the input once per report,
one ``GROUPING SETS ((host), (path), (status))`` aggregate produces every
group in a single scan and a single shuffle: each parsed row is expanded three
ways and folded by partial aggregation before it leaves its task, so a hot
host or path never concentrates on one reducer.

The result is small (distinct hosts + distinct paths + statuses) and carries
enough to derive all four reports:

* status groups give the histogram and the size statistics (sum, count,
  max and min per status combine exactly into the overall values);
* host groups give the frequent hosts and, by counting them, the exact
  number of distinct hosts;
* path groups give the frequent paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.reports import (
    DEFAULT_HOST_THRESHOLD,
    DEFAULT_PATH_THRESHOLD,
    check_threshold,
)

# grouping_id() bit order follows the grouping columns (host, path, status):
# a set that groups only by host leaves path and status aggregated (0b011).
HOST_SET = 0b011
PATH_SET = 0b101
STATUS_SET = 0b110


def report_rollup(requests: DataFrame) -> DataFrame:
    """Counts and size partials per host, per path and per status in one pass."""
    size = F.col("content_size")
    return requests.groupingSets(
        [["host"], ["path"], ["status"]], "host", "path", "status"
    ).agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.count(F.lit(1)).alias("count"),
        F.sum(size.cast("double")).alias("size_sum"),
        F.count(size).alias("size_n"),
        F.max(size).alias("size_max"),
        F.min(size).alias("size_min"),
    )


def compact_rollup(rollup: DataFrame, path_threshold: int = DEFAULT_PATH_THRESHOLD) -> DataFrame:
    """Drop the path rows below the path threshold before the rollup is stored.

    Query strings make distinct paths nearly as many as the requests, so
    those rows are the bulk of a full rollup, yet the reports read only the
    frequent ones. Status and host rows are all kept: counting the host rows
    gives the exact number of distinct hosts. A filter on the aggregate
    output, so the input is still scanned once.
    """
    check_threshold(path_threshold)
    grouping = F.col("grouping")
    return rollup.where((grouping != PATH_SET) | (F.col("count") >= path_threshold))


def _set(rollup: DataFrame, grouping: int) -> DataFrame:
    return rollup.where(F.col("grouping") == grouping)


def rollup_status_counts(rollup: DataFrame) -> DataFrame:
    """status, count in report order (status ascending, NULL first)."""
    return (
        _set(rollup, STATUS_SET)
        .select("status", "count")
        .orderBy(F.asc_nulls_first("status"))
    )


def rollup_frequent(rollup: DataFrame, key: str, min_count: int) -> DataFrame:
    """key, count with count >= min_count, in report order (count descending)."""
    check_threshold(min_count)
    grouping = HOST_SET if key == "host" else PATH_SET
    return (
        _set(rollup, grouping)
        .where(F.col("count") >= min_count)
        .select(key, "count")
        .orderBy(F.desc("count"), F.asc(key))
    )


def rollup_summary(rollup: DataFrame) -> DataFrame:
    """Average, Max, Min and unique_host, plus the total row count as ``lines``.

    Works on a full or a compacted rollup: both keep every host row.
    """
    is_status = F.col("grouping") == STATUS_SET
    size_sum = F.sum(F.when(is_status, F.col("size_sum")))
    size_n = F.sum(F.when(is_status, F.col("size_n")))
    return rollup.agg(
        F.when(size_n > 0, size_sum / size_n).cast("double").alias("Average"),
        F.max(F.when(is_status, F.col("size_max"))).cast("bigint").alias("Max"),
        F.min(F.when(is_status, F.col("size_min"))).cast("bigint").alias("Min"),
        F.count(F.when(F.col("grouping") == HOST_SET, 1)).cast("bigint").alias("unique_host"),
        F.coalesce(F.sum(F.when(is_status, F.col("count"))), F.lit(0)).cast("bigint").alias("lines"),
    )


def rollup_reports(
    rollup: DataFrame,
    host_threshold: int = DEFAULT_HOST_THRESHOLD,
    path_threshold: int = DEFAULT_PATH_THRESHOLD,
) -> dict[str, DataFrame]:
    """The four bundle reports, keyed by their folder names."""
    return {
        "stats": rollup_summary(rollup).drop("lines"),
        "httpStatusStats": rollup_status_counts(rollup),
        "frequentHosts": rollup_frequent(rollup, "host", host_threshold),
        "frequentPath": rollup_frequent(rollup, "path", path_threshold),
    }

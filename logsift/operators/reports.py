"""Reports over a typed request table (host, timestamp, path, status, content_size).

Each function is ``DataFrame -> DataFrame`` and composes with
``DataFrame.transform``. Grouped reports rely on Spark's partial (map-side)
aggregation: a hot key such as a crawler sending a third of all requests is
folded to one row per task before the shuffle, so no salting is needed.
Nothing here collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HOST_THRESHOLD = 5
DEFAULT_PATH_THRESHOLD = 100
DEFAULT_STATUS_CODE = 404
DEFAULT_TOP_K = 5

# Column labels used by the dashboard for the traffic summary.
SUMMARY_LABELS = {
    "Average": "Average_content_size",
    "Max": "Max_package_size",
    "Min": "Min_package_size",
    "unique_host": "num_unique_hosts",
}


def check_threshold(min_count: int) -> None:
    """Frequency thresholds are inclusive counts: zero keeps every group, negative is an error."""
    if min_count is None or min_count < 0:
        raise ValueError(f"threshold must be zero or positive, got {min_count}")


def size_aggregates(size: str = "content_size") -> list[Column]:
    """Mean, largest and smallest non-NULL size; NULLs are skipped, zeros count."""
    return [
        F.avg(size).cast("double").alias("Average"),
        F.max(size).cast("bigint").alias("Max"),
        F.min(size).cast("bigint").alias("Min"),
    ]


def is_error(status: Column) -> Column:
    """The project's notion of an error: a known status other than 200."""
    return status.isNotNull() & (status != 200)


def count_by(df: DataFrame, key: str, min_count: int = 0) -> DataFrame:
    """Rows per exact key value with an inclusive minimum count."""
    check_threshold(min_count)
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return grouped.where(F.col("count") >= min_count) if min_count > 0 else grouped


def content_size_stats(df: DataFrame) -> DataFrame:
    """One row: Average, Max, Min of content_size (all NULL when no size exists)."""
    return df.agg(*size_aggregates())


def status_counts(df: DataFrame) -> DataFrame:
    """Histogram of status, NULL as its own group."""
    return count_by(df, "status")


def status_counts_ordered(df: DataFrame) -> DataFrame:
    """The status histogram in report order: status ascending, NULL first."""
    return status_counts(df).orderBy(F.asc_nulls_first("status"))


def content_size_stats_by_status(df: DataFrame) -> DataFrame:
    """Per status: request count plus size mean, maximum and minimum."""
    return df.groupBy("status").agg(F.count(F.lit(1)).alias("requests"), *size_aggregates())


def frequent_hosts(df: DataFrame, min_count: int = DEFAULT_HOST_THRESHOLD) -> DataFrame:
    """Hosts with at least ``min_count`` requests; '' is a host like any other."""
    return count_by(df, "host", min_count)


def frequent_paths(df: DataFrame, min_count: int = DEFAULT_PATH_THRESHOLD) -> DataFrame:
    """Paths (method plus target) requested at least ``min_count`` times."""
    return count_by(df, "path", min_count)


def non_200_requests(df: DataFrame) -> DataFrame:
    """Whole rows whose status is known and not 200 (redirects included)."""
    return df.where(is_error(F.col("status")))


def status_filter(df: DataFrame, code: int = DEFAULT_STATUS_CODE) -> DataFrame:
    """Whole rows with ``status = code``; NULL status never matches."""
    return df.where(F.col("status") == F.lit(code))


def frequent_error_paths(df: DataFrame, min_count: int = DEFAULT_PATH_THRESHOLD) -> DataFrame:
    """Paths answered with an error status at least ``min_count`` times."""
    return frequent_paths(non_200_requests(df), min_count)


def frequent_error_hosts(df: DataFrame, min_count: int = DEFAULT_HOST_THRESHOLD) -> DataFrame:
    """Hosts that received an error status at least ``min_count`` times."""
    return frequent_hosts(non_200_requests(df), min_count)


def not_found_paths(df: DataFrame, code: int = DEFAULT_STATUS_CODE) -> DataFrame:
    """Every path answered with ``code`` (404 by default) and how often."""
    return count_by(status_filter(df, code), "path")


def unique_hosts(df: DataFrame) -> DataFrame:
    """Exact number of distinct host strings, '' included."""
    return df.agg(F.count_distinct("host").alias("unique_host"))


def distinct_path_count(df: DataFrame) -> DataFrame:
    """Exact number of distinct path strings, '' included."""
    return df.agg(F.count_distinct("path").alias("paths"))


def traffic_summary(df: DataFrame) -> DataFrame:
    """One row: size Average, Max, Min and the exact number of distinct hosts.

    A single aggregate, so the table is scanned once.
    """
    return df.agg(*size_aggregates(), F.count_distinct("host").alias("unique_host"))


def summary_labelled(summary: DataFrame) -> DataFrame:
    """Rename a traffic summary's columns to the dashboard's labels."""
    return summary.withColumnsRenamed(SUMMARY_LABELS)


def ranked(df: DataFrame, key: str, k: int | None) -> DataFrame:
    """Rank rows by count descending, ties by key ascending; keep the first k.

    ``orderBy().limit(k)`` plans as a TakeOrderedAndProject: each task keeps
    its own k best rows, so only k rows per task reach the final merge.
    The position is numbered over those at most k rows. ``k=None`` ranks
    every row in one window partition, which is meant for small inputs such
    as the status histogram.
    """
    order = [F.desc("count"), F.asc_nulls_first(key)]
    if k is not None:
        if k < 0:
            raise ValueError(f"k must be zero or positive, got {k}")
        df = df.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return df.select(position.alias("position"), key, "count")


def top_hosts(df: DataFrame, k: int = DEFAULT_TOP_K, min_count: int = DEFAULT_HOST_THRESHOLD) -> DataFrame:
    """The k busiest hosts among the frequent hosts, with their rank."""
    return ranked(frequent_hosts(df, min_count), "host", k)


def top_paths(df: DataFrame, k: int = DEFAULT_TOP_K, min_count: int = DEFAULT_PATH_THRESHOLD) -> DataFrame:
    """The k most requested paths among the frequent paths, with their rank."""
    return ranked(frequent_paths(df, min_count), "path", k)


def status_by_frequency(df: DataFrame) -> DataFrame:
    """Every status group ranked by count descending, ties by status (NULL first).

    The status histogram has a few dozen rows at most, so the window over it
    runs in one small task.
    """
    return ranked(status_counts(df), "status", None)

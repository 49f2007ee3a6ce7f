"""Reports over the stored typed request table of a table folder.

Each function takes ``(spark, root)``, reads ``<root>/requests.parquet`` and
returns the report as a lazy DataFrame. Only the columns a report needs reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import approx as apx
from logsift.operators import breakdowns as brk
from logsift.operators import caching as cch
from logsift.operators import networks as net
from logsift.operators import reports as rep
from logsift.operators import sequences as seq
from logsift.operators import summaries as smr
from logsift.operators import templates as tpl
from logsift.operators import timeseries as ts
from logsift.plans.tables import requests
from logsift.sources.storage import shared_scratch


def content_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average, Max and Min response size."""
    return rep.content_size_stats(requests(spark, root))


def content_size_stats_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Requests and size statistics per status."""
    return rep.content_size_stats_by_status(requests(spark, root)).select(
        "status", "requests", "Average", "Max", "Min"
    )


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status histogram, NULL status as its own group."""
    return rep.status_counts(requests(spark, root))


def frequent_hosts(spark: SparkSession, root: str, min_count: int = rep.DEFAULT_HOST_THRESHOLD) -> DataFrame:
    """Hosts with at least five requests."""
    return rep.frequent_hosts(requests(spark, root), min_count)


def frequent_paths(spark: SparkSession, root: str, min_count: int = rep.DEFAULT_PATH_THRESHOLD) -> DataFrame:
    """Paths with at least 100 requests."""
    return rep.frequent_paths(requests(spark, root), min_count)


def frequent_error_paths(
    spark: SparkSession, root: str, min_count: int = rep.DEFAULT_PATH_THRESHOLD
) -> DataFrame:
    """Paths answered with a non-200 status at least 100 times."""
    return rep.frequent_error_paths(requests(spark, root), min_count)


def frequent_error_hosts(
    spark: SparkSession, root: str, min_count: int = rep.DEFAULT_HOST_THRESHOLD
) -> DataFrame:
    """Hosts that received a non-200 status at least five times."""
    return rep.frequent_error_hosts(requests(spark, root), min_count)


def not_found_paths(spark: SparkSession, root: str, code: int = rep.DEFAULT_STATUS_CODE) -> DataFrame:
    """Every path answered 404, with its count."""
    return rep.not_found_paths(requests(spark, root), code)


def unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct hosts."""
    return rep.unique_hosts(requests(spark, root))


def distinct_path_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct paths."""
    return rep.distinct_path_count(requests(spark, root))


def traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average, Max, Min response size and distinct hosts in one row."""
    return rep.traffic_summary(requests(spark, root))


def summary_labelled(spark: SparkSession, root: str) -> DataFrame:
    """The traffic summary with the dashboard's labels."""
    return rep.summary_labelled(rep.traffic_summary(requests(spark, root)))


def status_filter(spark: SparkSession, root: str, code: int = rep.DEFAULT_STATUS_CODE) -> DataFrame:
    """Whole request rows with the given status (404 by default)."""
    return rep.status_filter(requests(spark, root), code)


def non_200_requests(spark: SparkSession, root: str) -> DataFrame:
    """Whole request rows whose status is known and not 200."""
    return rep.non_200_requests(requests(spark, root))


def top_hosts(spark: SparkSession, root: str, k: int = rep.DEFAULT_TOP_K) -> DataFrame:
    """The five busiest frequent hosts with their rank."""
    return rep.top_hosts(requests(spark, root), k)


def top_paths(spark: SparkSession, root: str, k: int = rep.DEFAULT_TOP_K) -> DataFrame:
    """The five most requested frequent paths with their rank."""
    return rep.top_paths(requests(spark, root), k)


def status_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """All statuses ranked by frequency."""
    return rep.status_by_frequency(requests(spark, root))


def hourly_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per wall-clock hour and status."""
    return ts.hourly_status_counts(requests(spark, root))


def hourly_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct hosts and requests per wall-clock hour."""
    return ts.hourly_unique_hosts(requests(spark, root))


def daily_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """The traffic summary per calendar day."""
    return ts.daily_traffic_summary(requests(spark, root))


def approx_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hosts (HyperLogLog++)."""
    return apx.approx_unique_hosts(requests(spark, root))


def approx_hourly_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hosts per wall-clock hour."""
    return apx.approx_hourly_unique_hosts(requests(spark, root))


def approx_top_hosts(spark: SparkSession, root: str, k: int = rep.DEFAULT_TOP_K) -> DataFrame:
    """Estimated five busiest hosts (frequent-items sketch)."""
    return apx.approx_top_hosts(requests(spark, root), k)


def approx_frequent_paths(spark: SparkSession, root: str) -> DataFrame:
    """Frequent paths with estimated counts."""
    return apx.approx_frequent_paths(requests(spark, root))


def request_method_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per HTTP method, unreadable requests as ''."""
    return brk.request_method_counts(requests(spark, root))


def status_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per wall-clock hour and status: count and share of the hour's requests."""
    return brk.status_share_by_hour(requests(spark, root))


def status_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per status class (2xx, 3xx, 4xx, 5xx, ...)."""
    return brk.status_class_counts(requests(spark, root))


def hourly_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes served per wall-clock hour."""
    return brk.hourly_bytes(requests(spark, root))


def top_bandwidth_paths(spark: SparkSession, root: str, k: int = rep.DEFAULT_TOP_K) -> DataFrame:
    """The five paths that served the most bytes."""
    return brk.top_bandwidth_paths(requests(spark, root), k)


def daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Client sessions (30 minutes without a request ends one) started per day."""
    return ts.daily_sessions(requests(spark, root))


def slow_growth_paths(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per day, the paths whose request count rose most since the day before."""
    return ts.slow_growth_paths(requests(spark, root), k)


def host_retention(spark: SparkSession, root: str) -> DataFrame:
    """For the hosts first seen on each day, how many were active so many days later."""
    return ts.host_retention(requests(spark, root))


def host_peak_rate(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Each host's largest number of requests within a minute, and when that burst starts."""
    return ts.host_peak_rate(requests(spark, root), seconds)


def response_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and extreme response sizes per hour and day, from one stored sketch per hour."""
    store = shared_scratch(spark, "hourly-sizes")
    smr.store_hourly_sizes(requests(spark, root), store)
    return smr.response_size_percentiles(spark, store)


def weekly_visitors(spark: SparkSession, root: str) -> DataFrame:
    """For each day, the week's hosts, those who came back and those who didn't, from one stored sketch per day."""
    store = shared_scratch(spark, "daily-hosts")
    smr.store_daily_hosts(requests(spark, root), store)
    return smr.weekly_visitors(spark, store)


def heavy_networks(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """The IPv4 networks of any size that send much of the traffic beyond their own heavy parts."""
    return net.heavy_networks(requests(spark, root), share)


def path_templates(spark: SparkSession, root: str, max_values: int = tpl.MAX_VALUES) -> DataFrame:
    """Requests and distinct paths per kind of page, with ids and other varying parts folded."""
    return tpl.path_templates(requests(spark, root), max_values)


def cache_hit_curve(spark: SparkSession, root: str) -> DataFrame:
    """How many requests a web cache of each size would have answered."""
    return cch.cache_hit_curve(requests(spark, root))


def click_sequences(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Kinds of pages that clients often open one after another within a visit."""
    return seq.click_sequences(requests(spark, root), min_share)

"""Response sizes and visitors from small stored summaries, so that old requests needn't be kept.

A summary is a sketch of bounded size. Sketches of hours or days are merged into those of longer
times without reading requests again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.timeseries import day_of, hour_of

#: Accuracy of the size sketches: ranks are off by less than 0.1 percentage points as a rule.
SIZE_SKETCH_K = 4096
#: Accuracy of the visitor sketches: up to 2^14 hosts are counted exactly, more with about 0.8% error.
HOST_SKETCH_BITS = 14
WEEK = 7


def store_hourly_sizes(df: DataFrame, store: str) -> None:
    """Write one sketch of the known response sizes per wall-clock hour to the new folder ``store``."""
    known = df.where("timestamp is not null and content_size is not null")
    sketch = F.kll_sketch_agg_bigint("content_size", F.lit(SIZE_SKETCH_K))
    known.groupBy(hour_of(F.col("timestamp")).alias("hour")).agg(sketch.alias("sizes")).write.parquet(store)


def response_size_percentiles(spark: SparkSession, store: str) -> DataFrame:
    """Number and estimated percentiles of the response sizes per hour and per day.

    Columns: period (``hour`` or ``day``), start, sizes, p50, p95 and p99. Every percentile is a size
    that occurred. Days are merged from the stored hours.
    """
    hours = spark.read.parquet(store)
    midnight = F.make_timestamp_ntz(F.year("hour"), F.month("hour"), F.dayofmonth("hour"), F.lit(0), F.lit(0), F.lit(0))
    days = hours.groupBy(midnight.alias("start")).agg(F.kll_merge_agg_bigint("sizes", F.lit(SIZE_SKETCH_K)).alias("sizes"))
    both = hours.select(F.lit("hour").alias("period"), F.col("hour").alias("start"), "sizes").unionByName(days.withColumn("period", F.lit("day")))

    def percentile(share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("sizes", F.lit(share))

    return both.select(
        "period", "start", F.kll_sketch_get_n_bigint("sizes").alias("sizes"),
        percentile(0.5).alias("p50"), percentile(0.95).alias("p95"), percentile(0.99).alias("p99"),
    )


def store_daily_hosts(df: DataFrame, store: str) -> None:
    """Write one sketch of the distinct client hosts per calendar day to the new folder ``store``."""
    # Sketches pass over empty strings, but '' is a host.
    sketch = F.theta_sketch_agg(F.concat(F.lit("host "), "host"), F.lit(HOST_SKETCH_BITS))
    df.where("timestamp is not null").groupBy(day_of(F.col("timestamp")).alias("day")).agg(sketch.alias("hosts")).write.parquet(store)


def weekly_visitors(spark: SparkSession, store: str) -> DataFrame:
    """For each day with requests, estimates of the hosts of its week, and how they compare with the week before.

    ``active_hosts`` came in the seven days up to the day, ``returning_hosts`` also in the
    seven days before, and ``lost_hosts`` only then. Each stored day is handed to the
    fourteen days whose weeks it belongs to.
    """
    days = spark.read.parquet(store).select("hosts", "day", F.explode(F.sequence(F.lit(0), F.lit(2 * WEEK - 1))).alias("age"))

    def union(condition: Column) -> Column:
        return F.theta_union_agg(F.when(condition, F.col("hosts")), F.lit(HOST_SKETCH_BITS))

    weeks = days.groupBy(F.date_add("day", F.col("age")).alias("day")).agg(
        union(F.col("age") < WEEK).alias("current"), union(F.col("age") >= WEEK).alias("previous"), F.min("age").alias("newest")
    )
    return weeks.where("newest = 0").select(
        "day",
        F.theta_sketch_estimate("current").cast("double").alias("active_hosts"),
        F.theta_sketch_estimate(F.theta_intersection("current", "previous")).cast("double").alias("returning_hosts"),
        F.theta_sketch_estimate(F.theta_difference("previous", "current")).cast("double").alias("lost_hosts"),
    )

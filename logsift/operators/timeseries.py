"""Reports bucketed by wall-clock hour or calendar day.

Request times are zone-free (TIMESTAMP_NTZ), so truncating them never consults
the session time zone: a request stamped 02:30 on a daylight-saving night stays
in the 02:00 hour. Rows with a NULL time form their own NULL bucket. Late rows
simply land in the bucket their own stamp names; a batch job needs no
watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.reports import size_aggregates


def hour_of(ts: Column) -> Column:
    """Start of the wall-clock hour, still TIMESTAMP_NTZ.

    Built from the zone-free date and hour fields; ``date_trunc`` would pass
    through the session time zone and shift hours on daylight-saving nights.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def wall_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-free timestamp, by its fields.

    Differences of these are true wall-clock gaps; ``timestamp_diff`` and
    ``unix_seconds`` would read TIMESTAMP_NTZ through the session time zone.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-free timestamp, by its fields."""
    return (wall_seconds(ts) - F.second(ts)) * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def day_of(ts: Column) -> Column:
    """Calendar date of a zone-free timestamp."""
    return F.to_date(ts)


def hourly_status_counts(df: DataFrame) -> DataFrame:
    """Rows per (hour, status); NULL hour and NULL status are values of their own."""
    return (
        df.select(hour_of(F.col("timestamp")).alias("hour"), "status")
        .groupBy("hour", "status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def hourly_unique_hosts(df: DataFrame) -> DataFrame:
    """Exact distinct hosts and request count per wall-clock hour."""
    return (
        df.select(hour_of(F.col("timestamp")).alias("hour"), "host")
        .groupBy("hour")
        .agg(
            F.count_distinct("host").alias("unique_host"),
            F.count(F.lit(1)).alias("requests"),
        )
    )


def daily_traffic_summary(df: DataFrame) -> DataFrame:
    """The traffic summary per calendar day, with the day's request count."""
    return (
        df.select(day_of(F.col("timestamp")).alias("day"), "host", "content_size")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            *size_aggregates(),
            F.count_distinct("host").alias("unique_host"),
        )
    )


# A client's visit ends after this many seconds without a request.
SESSION_GAP_SECONDS = 30 * 60


def daily_sessions(df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Client sessions started per calendar day, and the hosts that started them.

    A host's request starts a session when the host's previous request is
    more than ``gap_seconds`` earlier (or there is none); rows with a NULL
    time are left out. The day is the start request's wall-clock date.

    Exact without ordering a host's requests: times are cut into slots of
    ``gap_seconds``. Two requests in one slot are closer than the gap, so
    only a slot's first request can start a session, and it does exactly
    when the previous slot's last request is more than the gap before it
    (an empty previous slot means the gap is larger still). So each (host, slot)
    aggregate is handed to its own slot and to the next, and grouped again; a host
    sending a third of all requests is spread over its slots and folded by
    partial aggregation, never sorted in one task.
    """
    if gap_seconds <= 0:
        raise ValueError(f"gap must be positive, got {gap_seconds}")
    t = wall_seconds(F.col("timestamp"))
    slots = (
        df.where(F.col("timestamp").isNotNull())
        .select("host", "timestamp", t.alias("t"), F.floor(t / gap_seconds).alias("slot"))
        .groupBy("host", "slot")
        .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.min("timestamp").alias("first_ts"))
    )
    both = slots.select("host", "slot", "first_t", "last_t", "first_ts", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    own = F.col("later") == 0
    starts = (
        both.groupBy("host", (F.col("slot") + F.col("later")).alias("slot"))
        .agg(
            F.max(F.when(own, F.col("first_t"))).alias("first_t"),
            F.max(F.when(own, F.col("first_ts"))).alias("first_ts"),
            F.max(F.when(~own, F.col("last_t"))).alias("prev_t"),
        )
        .where(F.col("first_t").isNotNull())
        .where(F.col("prev_t").isNull() | (F.col("first_t") - F.col("prev_t") > gap_seconds))
    )
    return starts.groupBy(day_of(F.col("first_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("host").alias("hosts"),
    )


def host_peak_rate(df: DataFrame, seconds: int = 60) -> DataFrame:
    """Each host's largest number of requests within ``seconds``, and when that burst starts.

    A window starts at a request and includes it; of equal bursts the earliest is given.
    Rows with a NULL time are left out. Requests are first counted per host and
    time. Time is then cut into blocks of 60 windows, and the first window of a block
    is repeated in the block before it, so no task orders all of one host's requests.
    """
    if seconds <= 0:
        raise ValueError(f"window must be positive, got {seconds}")
    width, block = seconds * 1_000_000, seconds * 60_000_000
    moment, t = F.col("timestamp"), F.col("t")

    def block_of(time: Column) -> Column:
        return time - F.pmod(time, F.lit(block))

    counted = df.where(moment.isNotNull()).groupBy("host", "timestamp").agg(F.count("*").alias("n"))
    blocks = counted.withColumn("t", wall_micros(moment)).select(
        "*", block_of(t).alias("own"), F.explode(F.array_distinct(F.array(block_of(t), block_of(t - width)))).alias("block")
    )
    following = Window.partitionBy("host", "block").orderBy("t").rangeBetween(0, width - 1)
    bursts = blocks.withColumn("requests", F.sum("n").over(following)).where("block = own")
    return bursts.groupBy("host").agg(
        F.max("requests").alias("peak_requests"),
        F.max_by("timestamp", F.struct("requests", -F.col("t"))).alias("peak_start"),
    )


def slow_growth_paths(df: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` paths whose request count rose most since the day before.

    A path without requests on a day counts 0 there; only rises above 0 are listed,
    ties by path. The first day has no day before it and is left out. Daily counts
    are handed to their own day and to the next, so one scan serves both.
    """
    daily = df.where(F.col("timestamp").isNotNull()).groupBy(day_of(F.col("timestamp")).alias("day"), "path").agg(F.count("*").alias("n"))
    both = daily.select("day", "path", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    changes = both.groupBy(F.date_add("day", F.col("later")).alias("day"), "path").agg(
        F.sum(F.when(F.col("later") == 1, F.col("n")).otherwise(0)).alias("previous_count"),
        F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("count"),
    )
    rises = changes.withColumn("rise", F.col("count") - F.col("previous_count")).where("rise > 0")
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "path"))
    top = rises.withColumn("position", place).where(F.col("position") <= k)
    # On the first day every path rises from 0, so that day is always among these few rows.
    return top.withColumn("first_day", F.min("day").over(Window.partitionBy())).where("day > first_day").select(
        "day", "position", "path", "previous_count", "count", "rise"
    )


def host_retention(df: DataFrame) -> DataFrame:
    """For the hosts first seen on each day, how many were active so many days later.

    A host's days are one small set, however many requests it sent.
    """
    days = (
        df.where(F.col("timestamp").isNotNull())
        .groupBy("host")
        .agg(F.collect_set(day_of(F.col("timestamp"))).alias("days"))
        .select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    )
    return days.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("hosts"))

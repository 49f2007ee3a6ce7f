"""A daily traffic summary that each log delivery brings up to date.

A delivery is what the log shipper sent on one UTC date. Its lines are read once and folded
to one row per day and host, stored under the delivery's date. The summary adds up these
rows, so no earlier log is read again, hosts count once a day however many deliveries
name them, and late lines count in the day that they name.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.parse import parse_lines
from logsift.operators.timeseries import day_of
from logsift.sources.storage import move_folder, path_exists, remove_own_folder

TOTALS = "day DATE, host STRING, requests BIGINT, size_sum DECIMAL(38,0), sizes BIGINT, size_max BIGINT, size_min BIGINT"


def add_delivery(spark: SparkSession, lines: DataFrame, date: dt.date, store: str) -> bool:
    """Add the rows of ``lines`` (``line``, ``shipped_at``) that were shipped on ``date`` to the store.

    A delivery that is stored already stays as it is and isn't read; the result tells
    whether it was added. It is stored whole or not at all.
    """
    target = f"{store.rstrip('/')}/delivery={date.isoformat()}"
    if path_exists(spark, target):
        return False
    start = dt.datetime(date.year, date.month, date.day, tzinfo=dt.timezone.utc)
    shipped = lines.where((F.col("shipped_at") >= F.lit(start)) & (F.col("shipped_at") < F.lit(start + dt.timedelta(days=1))))
    size = F.col("content_size")
    totals = (
        parse_lines(shipped)
        .groupBy(day_of(F.col("timestamp")).alias("day"), "host")
        .agg(
            F.count("*").alias("requests"),
            F.sum(size.cast("decimal(19,0)")).cast("decimal(38,0)").alias("size_sum"),
            F.count(size).alias("sizes"),
            F.max(size).alias("size_max"),
            F.min(size).alias("size_min"),
        )
    )
    unfinished = f"{store.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    try:
        totals.write.parquet(unfinished)
        move_folder(spark, unfinished, target)
    except BaseException:
        remove_own_folder(spark, unfinished)
        raise
    return True


def delivery_dates(lines: DataFrame) -> list[dt.date]:
    """The UTC dates on which lines were shipped, in order."""
    days = lines.select(F.floor(F.unix_seconds("shipped_at") / 86400).cast("int").alias("day")).distinct()
    return sorted(dt.date(1970, 1, 1) + dt.timedelta(days=row.day) for row in days.collect())


def daily_summary(spark: SparkSession, store: str) -> DataFrame:
    """The traffic summary per calendar day over all stored deliveries."""
    totals = spark.read.schema(TOTALS).parquet(store)
    return totals.groupBy("day").agg(
        F.sum("requests").alias("requests"),
        (F.sum("size_sum").cast("double") / F.nullif(F.sum("sizes"), F.lit(0))).alias("Average"),
        F.max("size_max").alias("Max"),
        F.min("size_min").alias("Min"),
        F.count_distinct("host").alias("unique_host"),
    )

"""Client visits, grouped while log lines stream in.

A visit is a session window over a host's requests. Its state is dropped once the watermark has
passed it, so the running state holds open visits alone, however long the stream runs. Lines that
arrive too late to be placed in a visit are stored by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions.fields import STAMP_PATTERN, host_of, seconds_of_offset, wall_clock_of_stamp
from logsift.operators.parse import computed_once, non_blank
from logsift.operators.timeseries import SESSION_GAP_SECONDS, wall_seconds

#: A line that is delivered later than this after its own time belongs to no visit.
LATE_SECONDS = 3600
VISITS = "host STRING, visit_start TIMESTAMP, visit_end TIMESTAMP, requests BIGINT"


def _with_instants(lines: DataFrame) -> DataFrame:
    """Add ``host`` and ``requested_at``, the instant that a line names; lines without one are left out."""
    stamped = non_blank(lines).withColumn("stamp", F.regexp_extract("line", STAMP_PATTERN, 0))
    # A stamp with its brackets, as in '[22/Mar/2024:00:00:20 +0100]', has fixed places.
    clocked = stamped.withColumn("timestamp", wall_clock_of_stamp(F.substring("stamp", 2, 20)))
    instant = F.timestamp_seconds(wall_seconds(F.col("timestamp")) - seconds_of_offset(F.substring("stamp", 23, 5)))
    timed = computed_once(clocked, instant, "requested_at").where("requested_at is not null")
    return timed.withColumn("host", host_of(F.col("line")))


def _is_late() -> Column:
    return F.col("shipped_at") > F.timestamp_seconds(F.unix_seconds("requested_at") + LATE_SECONDS)


def late_lines(lines: DataFrame) -> DataFrame:
    """The lines (log_file, line_no, line, shipped_at, requested_at) that were delivered too late for a visit."""
    return _with_instants(lines).where(_is_late()).select("log_file", "line_no", "line", "shipped_at", "requested_at")


def finished_visits(lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits of a stream of lines: host, visit_start, visit_end and requests.

    A host's request begins a new visit if the one before was ``gap_seconds`` earlier or more.
    Lines must arrive in the order of ``shipped_at`` and name no time after it. A visit comes out once no
    line that isn't late can still belong to it.
    """
    in_time = _with_instants(lines).where(~_is_late()).withWatermark("requested_at", f"{LATE_SECONDS} seconds")
    window = F.session_window("requested_at", f"{gap_seconds * 1_000_000 - 1} microseconds")
    return in_time.groupBy("host", window).agg(F.max("requested_at").alias("visit_end"), F.count("*").alias("requests")).select(
        "host", F.col("session_window.start").alias("visit_start"), "visit_end", "requests"
    )


def start_table(rows: DataFrame, table: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Append the rows of a stream to a Parquet table, each once also across restarts.

    Without ``processing_time``, what has arrived is worked off and the query stops.
    """
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.option("path", table).trigger(**trigger).start()


def open_visits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The visits that a stopped query still held open, read from its checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("value.host", F.col("value.session_window.start").alias("visit_start"), F.col("value.max").alias("visit_end"), F.col("value.count").alias("requests"))


def all_visits(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """Finished and open visits up to where the stopped query got."""
    return spark.read.schema(VISITS).parquet(table).unionByName(open_visits(spark, checkpoint))

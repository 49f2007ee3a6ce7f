"""Running reports over a stream of shipped log lines.

Every running report is one stateful streaming aggregate. Spark keeps the
per-key totals in its state store, checkpointed with the source offsets, so a
stopped query resumes exactly where it stopped and counts no line twice.

Each micro-batch emits only the keys whose totals changed (``update`` mode).
``foreachBatch`` appends them to a *changelog*: one Parquet folder per batch,
``<sink>/batch_id=<n>``. A batch that is replayed after a failure replaces its
folder, so the changelog is idempotent. The current report is the latest row of every key,
which :func:`latest_totals` reads back; the work per batch is proportional to
the batch, not to the history.

Totals only grow, so a key that crosses a threshold (five requests for a host)
appears in the report from that batch on.

The hourly report groups by a one-hour event-time window on the zone-free
request time without a watermark: lines written late, however late, still
land in the hour they name. Its state is one row per (hour, status), a few
tens of thousands of rows per year, so it needs no eviction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.operators.parse import computed_once, parse_lines
from logsift.operators.rollup import report_rollup
from logsift.sources.logs import true_path
from logsift.sources.storage import path_exists

LINES_SCHEMA = "log_file STRING, line_no BIGINT, line STRING, shipped_at TIMESTAMP"


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shipped lines from Parquet files arriving in ``folder``, oldest file first."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines from plain or gzip text files landing under ``folder``.

    Columns ``log_file`` (the file's full path) and ``line``. Text files carry
    no line numbers, so this feeds the running reports, not the request table.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.text(folder)
    return raw.select(true_path(F.col("_metadata.file_path")).alias("log_file"), F.col("value").alias("line"))


def _size_partials() -> list:
    size = F.col("content_size")
    return [
        F.count(F.lit(1)).alias("count"),
        F.sum(size.cast("double")).alias("size_sum"),
        F.count(size).alias("size_n"),
        F.max(size).alias("size_max"),
        F.min(size).alias("size_min"),
    ]


def status_totals(lines: DataFrame) -> DataFrame:
    """Running lines per status (NULL as a group) of the non-blank lines."""
    return parse_lines(lines).groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def host_totals(lines: DataFrame) -> DataFrame:
    """Running lines and size partials per host: frequent hosts and the summary."""
    return parse_lines(lines).groupBy("host").agg(*_size_partials())


def path_totals(lines: DataFrame) -> DataFrame:
    """Running lines per path."""
    return parse_lines(lines).groupBy("path").agg(F.count(F.lit(1)).alias("count"))


def hourly_status_totals(lines: DataFrame) -> DataFrame:
    """Running lines per one-hour event-time window and status; no watermark.

    Lines without a time are in no window.
    """
    timed = computed_once(parse_lines(lines), F.col("timestamp"), "requested_at")
    return (
        timed.groupBy(F.window("requested_at", "1 hour"), "status")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"), "status", "count")
    )


def rollup_totals(lines: DataFrame) -> DataFrame:
    """The report job's grouping-sets rollup, maintained continuously."""
    return report_rollup(parse_lines(lines))


def changelog_writer(spark: SparkSession, sink: str):
    """A ``foreachBatch`` function storing each batch's changed keys once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return write_batch


def start_changelog(
    totals: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a running aggregate that appends its changed keys to ``sink``.

    ``available_now`` consumes what has arrived and stops (a restartable
    batch-style run); otherwise the query triggers every ``processing_time``.
    A changelog belongs to one checkpoint: batch numbers start anew with a new
    checkpoint, so one over an existing changelog is refused.
    """
    if path_exists(totals.sparkSession, sink) and not path_exists(totals.sparkSession, f"{checkpoint.rstrip('/')}/offsets"):
        raise ValueError(f"{sink} was written with another checkpoint than {checkpoint}; use a new folder")
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(totals.sparkSession, sink))
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# Column layout of each running aggregate's changelog rows.
STATUS_SCHEMA = "status INT, count BIGINT"
PATH_SCHEMA = "path STRING, count BIGINT"
SIZE_PARTIALS = "count BIGINT, size_sum DOUBLE, size_n BIGINT, size_max BIGINT, size_min BIGINT"
HOST_SCHEMA = f"host STRING, {SIZE_PARTIALS}"
HOURLY_SCHEMA = "window_start TIMESTAMP_NTZ, status INT, count BIGINT"
ROLLUP_SCHEMA = f"host STRING, path STRING, status INT, grouping INT, {SIZE_PARTIALS}"
ROLLUP_KEYS = ["host", "path", "status", "grouping"]


def _snapshots(sink: str) -> str:
    return f"{sink.rstrip('/')}_snapshots"


def _newest_snapshot(spark: SparkSession, sink: str) -> int | None:
    """Batch id covered by the newest complete snapshot of a changelog, if any."""
    folder = _snapshots(sink)
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    covered = [
        int(st.getPath().getName()[len("upto="):])
        for st in fs.listStatus(hpath)
        if st.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return max(covered) if covered else None


def _totals(
    spark: SparkSession, sink: str, keys: list[str], schema: str, upto: int | None = None
) -> DataFrame:
    """Fold the newest snapshot and the batches after it (up to ``upto``) into
    one row per key: the row of the latest batch."""
    snapshot = _newest_snapshot(spark, sink)
    parts = []
    if snapshot is not None:
        snap = spark.read.schema(schema).parquet(f"{_snapshots(sink)}/upto={snapshot}")
        parts.append(snap.withColumn("batch_id", F.lit(snapshot).cast("bigint")))
    if path_exists(spark, sink):
        log = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(sink)
        if snapshot is not None:
            log = log.where(F.col("batch_id") > snapshot)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        parts.append(log)
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in values])


def latest_totals(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """The current totals: for every key, its row from the latest batch.

    ``schema`` is the DDL of the aggregate's columns (keys and values). The
    newest snapshot (see :func:`snapshot_totals`) stands in for all batches
    it covers, so only later batch folders are read (partition pruning on
    ``batch_id``). An empty changelog (no batch yet) gives no rows.
    """
    return _totals(spark, sink, keys, schema)


def snapshot_totals(spark: SparkSession, sink: str, keys: list[str], schema: str) -> int | None:
    """Fold the changelog into a snapshot of the current totals.

    Writes ``<sink>_snapshots/upto=<n>`` for the newest complete batch n;
    later reads start from it. Safe to run from a maintenance job while the
    stream runs: micro-batches are written one after another, so only the
    newest batch folder can be incomplete, and it is left out until its
    ``_SUCCESS`` marker exists. Old batch folders and snapshots stay in
    place; removing them is the operator's retention policy. Returns n, or
    None when there is nothing new to fold.
    """
    if not path_exists(spark, sink):
        return None
    log = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(sink)
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    if not path_exists(spark, f"{sink.rstrip('/')}/batch_id={newest}/_SUCCESS"):
        newest -= 1
    previous = _newest_snapshot(spark, sink)
    if newest < 0 or (previous is not None and newest <= previous):
        return None
    _totals(spark, sink, keys, schema, upto=newest).write.mode("errorifexists").parquet(
        f"{_snapshots(sink)}/upto={newest}"
    )
    return newest


def start_request_table(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Parse non-blank lines and append them to a Parquet request table.

    Spark's file sink records every committed batch in the table's
    ``_spark_metadata`` log, so a batch replayed after a restart is never
    appended twice; readers of the table see only committed batches.
    """
    parsed = parse_lines(lines, keep=["log_file", "line_no"])
    writer = (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

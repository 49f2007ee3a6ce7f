"""CSV reports and the run-stamped report bundle.

A bundle is one folder ``<out>/analysis<yy_MM_dd_HH_mm_ss>`` (or a caller's
run id) holding four report folders, each with a single headed CSV file:

=================  =======================================================  =====
folder             columns                                                  sep
=================  =======================================================  =====
stats              Average DOUBLE, Max BIGINT, Min BIGINT, unique_host BIGINT  ,
httpStatusStats    status INT, count BIGINT (status ascending, NULL first)   ,
frequentHosts      host STRING, count BIGINT (count descending)              ,
frequentPath       path STRING, count BIGINT (count descending)              ^
=================  =======================================================  =====

Files are written with RFC-4180 quoting (a quote inside a value is doubled),
so backslashes, quotes, separators and non-ASCII text in paths survive a round
trip; whitespace is never trimmed. Reports are read with ``multiLine`` so a
quoted value may hold CR or LF. Empty strings come back from Spark's CSV
reader as NULL, so the string key columns are restored to ''.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources.storage import move_folder, path_exists, remove_own_folder

STATS = "stats"
STATUS = "httpStatusStats"
HOSTS = "frequentHosts"
PATHS = "frequentPath"
REPORTS = [STATS, STATUS, HOSTS, PATHS]

# Per report: its column schema, its separator, and its string key (never NULL).
REPORT_SCHEMAS = {
    STATS: "Average DOUBLE, Max BIGINT, Min BIGINT, unique_host BIGINT",
    STATUS: "status INT, count BIGINT",
    HOSTS: "host STRING, count BIGINT",
    PATHS: "path STRING, count BIGINT",
}
REPORT_SEPARATORS = {STATS: ",", STATUS: ",", HOSTS: ",", PATHS: "^"}
REPORT_KEYS = {HOSTS: "host", PATHS: "path"}

# The run stamp: the local time of this zone, written as yy_MM_dd_HH_mm_ss.
RUN_ZONE = "Europe/Rome"
RUN_FORMAT = "analysis%y_%m_%d_%H_%M_%S"


def _csv_options(sep: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def new_run_id(now: _dt.datetime | None = None) -> str:
    """``analysis<yy_MM_dd_HH_mm_ss>`` stamped in Rome's local time."""
    now = now or _dt.datetime.now(tz=ZoneInfo(RUN_ZONE))
    return now.astimezone(ZoneInfo(RUN_ZONE)).strftime(RUN_FORMAT)


def report_order(report: str) -> list[Column]:
    """The order of a report's rows: statuses ascending, frequent values by falling count."""
    if report == STATUS:
        return [F.asc_nulls_first("status")]
    return [F.desc("count"), F.asc(REPORT_KEYS[report])] if report in REPORT_KEYS else []


def write_report(
    df: DataFrame, path: str, sep: str = ",", single_file: bool = True, order: list[Column] | None = None
) -> None:
    """Write ``df`` as headed CSV, sorted by ``order``; fails if ``path`` already exists.

    A single file is sorted by the task that writes it. Otherwise the files are
    sorted ranges, in the order of their names.
    """
    if single_file:
        out = df.repartition(1).sortWithinPartitions(*order) if order else df.coalesce(1)
    else:
        out = df.orderBy(*order) if order else df
    out.write.mode("errorifexists").options(**_csv_options(sep)).csv(path)


def read_report(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Read one report folder with its separator and types; '' keys stay ''."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"report {report!r} is missing at {path}")
    df = (
        spark.read.options(**_csv_options(REPORT_SEPARATORS[report]))
        .option("multiLine", "true")
        .schema(REPORT_SCHEMAS[report])
        .csv(path)
    )
    key = REPORT_KEYS.get(report)
    return df.fillna("", subset=[key]) if key else df


def bundle_paths(out: str, run_id: str) -> dict[str, str]:
    """Folder of each report of one run."""
    base = f"{out.rstrip('/')}/{run_id}"
    return {name: f"{base}/{name}" for name in REPORTS}


def write_bundle(
    spark: SparkSession,
    reports: dict[str, DataFrame],
    out: str,
    run_id: str | None = None,
    single_file: bool = True,
) -> str:
    """Write the four ordered report DataFrames under one new run folder.

    Fails before writing anything when the run folder already exists. The run
    folder appears only when all reports are complete; a failed run leaves none.
    Returns the run id.
    """
    run_id = run_id or new_run_id()
    run_dir = f"{out.rstrip('/')}/{run_id}"
    if path_exists(spark, run_dir):
        raise FileExistsError(f"run folder already exists: {run_dir}")
    missing = [name for name in REPORTS if name not in reports]
    if missing:
        raise ValueError(f"reports missing from the bundle: {missing}")
    unfinished = f"_writing-{run_id}-{uuid.uuid4().hex}"
    try:
        for name, path in bundle_paths(out, unfinished).items():
            write_report(reports[name], path, REPORT_SEPARATORS[name], single_file, report_order(name))
        move_folder(spark, f"{out.rstrip('/')}/{unfinished}", run_dir)
    except BaseException:
        remove_own_folder(spark, f"{out.rstrip('/')}/{unfinished}")
        raise
    return run_id


def read_bundle(spark: SparkSession, out: str, run_id: str) -> dict[str, DataFrame]:
    """Load all four reports of a run; raises if any is missing."""
    return {name: read_report(spark, path, name) for name, path in bundle_paths(out, run_id).items()}


def bundle_contents(bundle: dict[str, DataFrame]) -> DataFrame:
    """One row per report: its row count and the sum of its count column
    (``unique_host`` for stats). Each report is scanned once."""
    parts = []
    for name in REPORTS:
        measure = "unique_host" if name == STATS else "count"
        parts.append(
            bundle[name].agg(
                F.lit(name).alias("report"),
                F.count(F.lit(1)).alias("row_count"),
                F.sum(measure).cast("bigint").alias("count_sum"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _labelled_values(bundle: dict[str, DataFrame]) -> DataFrame:
    """Every figure of a bundle as ``report``, ``label`` and ``value``."""
    figures = bundle[STATS].select(F.col("Average"), *[F.col(c).cast("double") for c in ("Max", "Min", "unique_host")])
    values = figures.unpivot([], figures.columns, "label", "value").select(F.lit(STATS).alias("report"), "label", "value")
    for name, key in {STATUS: "status", **REPORT_KEYS}.items():
        values = values.unionByName(
            bundle[name].select(
                F.lit(name).alias("report"), F.col(key).cast("string").alias("label"), F.col("count").cast("double").alias("value")
            )
        )
    return values


def compare_bundles(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """The figures of two runs side by side: ``report``, ``label``, ``old_value``, ``new_value``.

    A label is a status, a host, a path or the name of a summary figure. A value is NULL
    where that run's report lacks the label, which may only be below the report's threshold.
    """
    both = _labelled_values(old).withColumn("is_new", F.lit(False)).unionByName(_labelled_values(new).withColumn("is_new", F.lit(True)))
    return both.groupBy("report", "label").agg(
        F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"),
        F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_value"),
    )


def frequencies(bundle: dict[str, DataFrame]) -> DataFrame:
    """The rows of both frequency reports as ``report``, ``label`` and ``count``."""
    hosts, paths = (
        bundle[name].select(F.lit(name).alias("report"), F.col(key).alias("label"), "count") for name, key in REPORT_KEYS.items()
    )
    return hosts.unionByName(paths)

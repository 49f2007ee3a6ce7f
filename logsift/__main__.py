"""Command line for the report job.

    spark-submit --py-files logsift.zip logsift/__main__.py <input_folder> <output_folder> [--run-id ID]
    python -m logsift <input_folder> <output_folder> [--run-id ID]

Reads every plain or gzip log file under the input folder, prints the line
count and the parsed row count, and writes the four-report bundle under
``<output_folder>/analysis<yy_MM_dd_HH_mm_ss>`` (Rome time) or the given run id.
The master and resources come from spark-submit or the Spark defaults.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession

from logsift.operators.reports import DEFAULT_HOST_THRESHOLD, DEFAULT_PATH_THRESHOLD
from logsift.plans.job import run_reports


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logsift", description="Access-log report job")
    parser.add_argument("input", help="folder of raw access-log files (plain or .gz)")
    parser.add_argument("output", help="folder that receives the run's report bundle")
    parser.add_argument("--run-id", default=None, help="bundle folder name (default: analysis<Rome time>)")
    parser.add_argument("--host-threshold", type=int, default=DEFAULT_HOST_THRESHOLD)
    parser.add_argument("--path-threshold", type=int, default=DEFAULT_PATH_THRESHOLD)
    parser.add_argument("--many-files", action="store_true", help="write each report as several ordered files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("logsift-reports").getOrCreate()
    started = time.perf_counter()
    run = run_reports(
        spark, args.input, args.output, args.run_id, args.host_threshold, args.path_threshold,
        single_file=not args.many_files,
    )
    print(f"non-blank log lines: {run.lines}")
    print(f"parsed request rows: {run.parsed}")
    for row in run.row_counts.collect():
        print(f"{row['report']}: {row['row_count']} rows")
    print(f"bundle: {args.output.rstrip('/')}/{run.run_id}")
    print(f"seconds: {time.perf_counter() - started:.1f}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

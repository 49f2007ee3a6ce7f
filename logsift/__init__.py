"""logsift: access-log analytics on Spark.

Raw Common and Combined Log Format lines become a typed request table
(host, timestamp, path, status, content_size); reports over it (traffic
summary, status histogram, frequent hosts and paths, time buckets, per-server
views, one-pass estimates) are plain ``DataFrame -> DataFrame`` functions built
from Spark's own expressions. The main job writes four reports as a
run-stamped CSV bundle; streaming jobs keep the same reports current.
"""

from logsift.operators.parse import parse_access_log, parse_lines
from logsift.plans.job import (
    dashboard,
    ingest_requests,
    ingest_with_quarantine,
    read_dashboard,
    report_requests,
    run_reports,
)
from logsift.sources.bundle import read_bundle, write_bundle

__all__ = [
    "dashboard",
    "ingest_requests",
    "ingest_with_quarantine",
    "parse_access_log",
    "parse_lines",
    "read_bundle",
    "read_dashboard",
    "report_requests",
    "run_reports",
    "write_bundle",
]

"""Reports on one small made-up log and request table, with every expected row written out."""

import datetime as dt
from collections import Counter

import pytest

from logsift.operators import breakdowns as brk
from logsift.operators import parse as prs
from logsift.operators import reports as rep
from logsift.operators import servers as srv
from logsift.operators import timeseries as ts

DAY = dt.date(2024, 3, 8)
TEN, ELEVEN = dt.datetime(2024, 3, 8, 10), dt.datetime(2024, 3, 8, 11)

REQUESTS = [
    ("a", TEN.replace(minute=30), "GET /a", 404, 5),
    ("a", TEN.replace(minute=30), "GET /a", 404, 5),
    ("", TEN.replace(minute=59), "", None, None),
    ("b", ELEVEN, "GET /b", 200, 8),
    ("c", None, "POST /c", 500, 0),
]

MISSING = 'h - - [08/Mar/2024:10:59:59 +0100] "GET /a HTTP/1.1" 404 10'
FOUND = 'g - - [08/Mar/2024:11:00:00 +0100] "GET /b HTTP/1.1" 200 -'
LINES = [("f", 1, MISSING), ("f", 1, MISSING), ("f", 2, FOUND), ("f", 3, " "), ("g", 1, "junk"), ("unlisted", 1, " junk")]
FILES = [("f", "web"), ("g", "api"), ("empty", "api")]

FROM_REQUESTS = {
    rep.status_filter: [REQUESTS[0], REQUESTS[1]],
    rep.content_size_stats_by_status: [(404, 2, 5, 5, 5), (None, 1, None, None, None), (200, 1, 8, 8, 8), (500, 1, 0, 0, 0)],
    rep.not_found_paths: [("GET /a", 2)],
    rep.distinct_path_count: [(4,)],
    ts.hourly_unique_hosts: [(TEN, 2, 3), (ELEVEN, 1, 1), (None, 1, 1)],
    ts.daily_traffic_summary: [(DAY, 4, 6, 8, 5, 3), (None, 1, 0, 0, 0, 1)],
    brk.status_class_counts: [("4xx", 2), (None, 1), ("2xx", 1), ("5xx", 1)],
    brk.hourly_bytes: [(TEN, 3, 10), (ELEVEN, 1, 8), (None, 1, 0)],
    brk.top_bandwidth_paths: [(1, "GET /a", 10, 2), (2, "GET /b", 8, 1), (3, "", 0, 1), (4, "POST /c", 0, 1)],
}

FROM_LINES = {
    prs.line_count: [(5,)],
    prs.parsed_count: [(5,)],
    prs.parse_failure_counts: [("host", 2, 5), ("timestamp", 2, 5), ("path", 2, 5), ("status", 2, 5), ("content_size", 3, 5)],
}

FROM_LINES_AND_FILES = {
    srv.per_file_line_counts: [("f", "web", 3, 1), ("g", "api", 1, 0), ("empty", "api", 0, 0)],
    srv.per_server_status_counts: [("web", 404, 2), ("web", 200, 1), ("api", None, 1), (None, None, 1)],
    srv.per_server_traffic_summary: [("web", 3, 10, 10, 10, 2), ("api", 1, None, None, None, 1), (None, 1, None, None, None, 1)],
}


def _same(result, expected):
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, "host string, timestamp timestamp_ntz, path string, status int, content_size long")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "log_file string, line_no long, line string")


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "log_file string, server string")


@pytest.mark.parametrize("report", FROM_REQUESTS, ids=lambda report: report.__name__)
def test_request_report(requests, report):
    _same(report(requests), FROM_REQUESTS[report])


@pytest.mark.parametrize("report", FROM_LINES, ids=lambda report: report.__name__)
def test_line_report(lines, report):
    _same(report(lines), FROM_LINES[report])


@pytest.mark.parametrize("report", FROM_LINES_AND_FILES, ids=lambda report: report.__name__)
def test_server_report(lines, files, report):
    _same(report(lines, files), FROM_LINES_AND_FILES[report])


def test_error_reports(requests, lines, files):
    _same(rep.frequent_error_hosts(requests, 2), [("a", 2)])
    _same(rep.frequent_error_hosts(requests, 1), [("a", 2), ("c", 1)])
    parsed = prs.parse_lines(lines, keep=["log_file"])
    _same(brk.top_error_paths_by_server(parsed, files), [("web", 1, "GET /a", 2)])

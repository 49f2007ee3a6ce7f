"""Reports on made-up log lines and requests, with written-out results."""

import datetime as dt
from decimal import Decimal

import pytest

from logsift.operators.origins import agent_traffic, broken_link_sources
from logsift.operators.timeseries import host_peak_rate
from logsift.plans.deliveries import add_delivery, daily_summary, delivery_dates
from logsift.plans.job import merge_server_logs, report_requests
from logsift.sources import bundle as bnd

UTC = dt.timezone.utc


def _line(host="h", stamp="08/Mar/2024:00:30:00 +0100", path="/a", end='404 10 "http://x/" "bot"'):
    return f'{host} - - [{stamp}] "GET {path} HTTP/1.1" {end}'


def _lines(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_broken_link_sources(spark):
    ends = ['404 10 "http://x/" "bot"', '404 - "http://x/"', '404 10 "-" "bot"', '404 10 "" "bot"', "404 10", '200 10 "http://x/" "b"']
    # An escaped quote stays part of the referrer, and an unclosed field names nothing.
    ends += [r'404 7 "a\"b" "bot"', '404 7 "open', '404 x "http://y/" "bot" 404 1 "http://z/"', '404 10 "bad" 404 5 "late"']
    got = sorted(tuple(r) for r in broken_link_sources(_lines(spark, [_line(end=e) for e in ends] + ["", "junk"])).collect())
    assert got == [(r'a\"b', "GET /a", 1), ("bad", "GET /a", 1), ("http://x/", "GET /a", 2)]


def test_agent_traffic(spark):
    rows = [_line(), _line(), _line("g"), _line(end='200 - "-" ""'), _line(end='200 5 "-" "-" "x"'), _line(end="200 7"), "junk", " ", ""]
    got = {r.agent: (r.requests, r.unique_host, r.bytes) for r in agent_traffic(_lines(spark, rows)).collect()}
    assert got == {
        "bot": (3, 2, Decimal(30)),
        "": (1, 1, Decimal(0)),
        "-": (1, 1, Decimal(5)),
        None: (2, 2, Decimal(7)),  # "junk" has no host, which is a host of its own
    }


def test_host_peak_rate(spark):
    midnight = dt.datetime(2024, 3, 8)
    at = [("a", -30), ("a", 0), ("a", 0), ("a", 29), ("a", 30), ("a", 3600), ("", 5), ("b", 0), ("b", 60), ("b", 60.5), ("b", 120.4)]
    rows = [(host, midnight + dt.timedelta(seconds=s)) for host, s in at] + [("c", None)]
    got = host_peak_rate(spark.createDataFrame(rows, "host string, timestamp timestamp_ntz")).collect()
    assert {r.host: (r.peak_requests, (r.peak_start - midnight).total_seconds()) for r in got} == {
        "a": (4, -30),  # up to 29; the window from 0 has as many, but starts later
        "": (1, 5),
        "b": (2, 60),
    }


def test_merged_log_has_one_clock_and_no_copies(spark, scratch):
    first, second = _line(), _line(stamp="07/Mar/2024:18:00:00 -0530")
    rows = [("f", 1, first), ("f", 1, first), ("f", 1, second), ("g", 1, "junk"), ("g", 2, " ")]
    lines = spark.createDataFrame(rows, "log_file string, line_no long, line string")
    files = spark.createDataFrame([("f", "web")], "log_file string, server string")
    got = merge_server_logs(spark, lines, files, f"{scratch}/t").selectExpr(
        "log_file", "line_no", "server", "unix_seconds(requested_at)", "host", "status"
    )
    instants = [int(dt.datetime(2024, 3, 7, 23, 30, tzinfo=UTC).timestamp())] * 2
    assert sorted(map(tuple, got.collect())) == [
        ("f", 1, "web", instants[0], "h", 404),
        ("f", 1, "web", instants[1], "h", 404),
        ("g", 1, None, None, "", None),
    ]
    with pytest.raises(FileExistsError):
        merge_server_logs(spark, lines, files, f"{scratch}/t")


def test_daily_summary_takes_each_delivery_once_in_any_order(spark, scratch):
    late = _line(end="200 30", stamp="07/Mar/2024:10:00:00 +0000")
    shipped = [
        (_line(), dt.datetime(2024, 3, 8, 0, 0, tzinfo=UTC)),
        (_line("g", end="200 -"), dt.datetime(2024, 3, 8, 23, 59, 59, 999999, tzinfo=UTC)),
        (_line(), dt.datetime(2024, 3, 9, 0, 0, tzinfo=UTC)),
        (late, dt.datetime(2024, 3, 9, 1, 0, tzinfo=UTC)),
        ("junk", dt.datetime(2024, 3, 9, 1, 0, tzinfo=UTC)),
        ("", dt.datetime(2024, 3, 9, 1, 0, tzinfo=UTC)),
    ]
    lines = spark.createDataFrame(shipped, "line string, shipped_at timestamp")
    dates = delivery_dates(lines)
    assert dates == [dt.date(2024, 3, 8), dt.date(2024, 3, 9)]
    assert [add_delivery(spark, lines, date, scratch) for date in [*reversed(dates), *dates]] == [True, True, False, False]
    assert {tuple(r) for r in daily_summary(spark, scratch).collect()} == {
        (dt.date(2024, 3, 8), 3, 10.0, 10, 10, 2),
        (dt.date(2024, 3, 7), 1, 30.0, 30, 30, 1),
        (None, 1, None, None, None, 1),
    }


def test_compared_runs_and_full_frequencies(spark, scratch):
    schema = "host string, timestamp timestamp_ntz, path string, status int, content_size long"
    old = spark.createDataFrame([("a", None, "GET /^,", 200, 4), ("", None, "", None, None)], schema)
    new = spark.createDataFrame([("a", None, "GET /^,", 404, 6), ("a", None, "", None, None)], schema)
    for run_id, rows in (("old", old), ("new", new)):
        report_requests(spark, rows, scratch, run_id, host_threshold=0, path_threshold=0, single_file=False)
    runs = [bnd.read_bundle(spark, scratch, run_id) for run_id in ("old", "new")]
    assert {tuple(r) for r in bnd.frequencies(runs[1]).collect()} == {
        ("frequentHosts", "a", 2), ("frequentPath", "GET /^,", 1), ("frequentPath", "", 1)
    }
    assert {tuple(r) for r in bnd.compare_bundles(*runs).collect()} == {
        ("stats", "Average", 4, 6), ("stats", "Max", 4, 6), ("stats", "Min", 4, 6), ("stats", "unique_host", 2, 1),
        ("httpStatusStats", "200", 1, None), ("httpStatusStats", "404", None, 1), ("httpStatusStats", None, 1, 1),
        ("frequentHosts", "a", 1, 2), ("frequentHosts", "", 1, None),
        ("frequentPath", "GET /^,", 1, 1), ("frequentPath", "", 1, 1),
    }

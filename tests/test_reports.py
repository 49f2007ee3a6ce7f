"""Report semantics on small hand-built tables (all rows are made up)."""

import datetime as dt

import pytest

from logsift.operators import reports as rep
from logsift.operators import timeseries as ts
from logsift.operators.parse import parse_lines
from logsift.operators.rollup import report_rollup, rollup_reports
from tests.edge_lines import EDGE_LINES

SCHEMA = "host string, timestamp timestamp_ntz, path string, status int, content_size bigint"


def _edge_requests(spark):
    lines = spark.createDataFrame([(r[0],) for r in EDGE_LINES], "line string")
    return parse_lines(lines)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_blank_lines_are_skipped_and_nothing_else(spark):
    parsed = _edge_requests(spark)
    assert parsed.count() == len(EDGE_LINES) - 2


def test_status_counts_null_is_a_group(spark):
    counts = dict(_rows(rep.status_counts(_edge_requests(spark))))
    assert counts[None] == sum(1 for r in EDGE_LINES[:-2] if r[4] is None)
    assert sum(counts.values()) == len(EDGE_LINES) - 2


def test_thresholds_are_inclusive_and_validated(spark):
    rows = [("h", None, "GET /a", 200, 1)] * 100 + [("h", None, "GET /b", 200, 1)] * 99
    rows += [("h", None, "GET /c", 200, 1)] * 101
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r["path"] for r in rep.frequent_paths(df).collect()} == {"GET /a", "GET /c"}
    assert rep.frequent_paths(df, 0).count() == 3
    with pytest.raises(ValueError):
        rep.frequent_paths(df, -1)
    with pytest.raises(ValueError):
        rep.frequent_hosts(df, -1)


def test_error_paths_count_only_error_rows(spark):
    rows = [("h", None, "GET /x", 200, 1)] * 60 + [("h", None, "GET /x", 404, 1)] * 60
    rows += [("h", None, "GET /y", 304, 1)] * 100 + [("h", None, "GET /y", None, 1)] * 5
    df = spark.createDataFrame(rows, SCHEMA)
    assert _rows(rep.frequent_paths(df)) == [("GET /x", 120), ("GET /y", 105)]
    assert _rows(rep.frequent_error_paths(df)) == [("GET /y", 100)]


def test_empty_table_summary(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert _rows(rep.traffic_summary(df)) == [(None, None, None, 0)]
    assert rep.frequent_hosts(df).count() == 0


def test_edge_summary(spark):
    ((avg, mx, mn, hosts),) = _rows(rep.traffic_summary(_edge_requests(spark)))
    sizes = [r[5] for r in EDGE_LINES if r[5] is not None]
    assert avg == pytest.approx(sum(sizes) / len(sizes))
    assert (mx, mn) == (3000000000, 0)
    assert hosts == len({r[1] for r in EDGE_LINES[:-2]})


def test_top_k_breaks_ties_on_key(spark):
    rows = [("b", None, "p", 200, 1)] * 6 + [("a", None, "p", 200, 1)] * 6 + [("c", None, "p", 200, 1)] * 7
    rows += [("d", None, "p", 200, 1)] * 4
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in rep.top_hosts(df, k=2).collect()] == [(1, "c", 7), (2, "a", 6)]
    assert rep.top_hosts(df).count() == 3
    plan = rep.top_hosts(df, k=2)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_status_by_frequency_null_first_on_ties(spark):
    rows = [("h", None, "p", None, 1)] * 2 + [("h", None, "p", 200, 1)] * 2 + [("h", None, "p", 404, 1)] * 3
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in rep.status_by_frequency(df).collect()] == [(1, 404, 3), (2, None, 2), (3, 200, 2)]


def test_rollup_gives_the_same_reports(spark):
    df = _edge_requests(spark)
    reports = rollup_reports(report_rollup(df), 0, 0)
    assert _rows(reports["httpStatusStats"]) == _rows(rep.status_counts(df))
    assert _rows(reports["frequentHosts"]) == _rows(rep.frequent_hosts(df, 0))
    assert _rows(reports["frequentPath"]) == _rows(rep.frequent_paths(df, 0))
    got = _rows(reports["stats"])[0]
    want = _rows(rep.traffic_summary(df))[0]
    assert got[0] == pytest.approx(want[0]) and got[1:] == want[1:]
    ordered = [r["status"] for r in reports["httpStatusStats"].collect()]
    assert ordered[0] is None and ordered[1:] == sorted(ordered[1:])


def test_traffic_summary_scans_once(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/requests.parquet")
    plan = rep.traffic_summary(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1


@pytest.mark.parametrize("zone", ["UTC", "Europe/Rome"])
def test_hours_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [("h", dt.datetime(2024, 3, 31, 2, 30), "p", 200, 1), ("h", None, "p", 200, 1)]
        df = spark.createDataFrame(rows, SCHEMA)
        got = _rows(ts.hourly_status_counts(df))
        assert got == sorted([(dt.datetime(2024, 3, 31, 2, 0), 200, 1), (None, 200, 1)], key=repr)
        days = _rows(ts.daily_traffic_summary(df).select("day", "requests"))
        assert days == sorted([(dt.date(2024, 3, 31), 1), (None, 1)], key=repr)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_only_needed_columns_reach_the_scan(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/requests.parquet")
    plan = rep.frequent_hosts(df)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<host:string>" in plan


def test_filters_reach_the_scan(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/requests.parquet")
    plan = rep.not_found_paths(df)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,404)]" in plan


def test_compacted_rollup_keeps_every_report(spark):
    from logsift.operators.rollup import compact_rollup

    rows = [("h1", None, "GET /a", 200, 5)] * 3 + [("h2", None, "GET /b", 404, None)] * 2
    rows += [("h3", None, "GET /c", None, 7)]
    df = spark.createDataFrame(rows, SCHEMA)
    full = rollup_reports(report_rollup(df), 0, 2)
    compacted_rollup = compact_rollup(report_rollup(df), 2)
    compacted = rollup_reports(compacted_rollup, 0, 2)
    for name in full:
        assert _rows(compacted[name]) == _rows(full[name]), name
    assert compacted_rollup.where("grouping = 5").count() == 2


def test_top_paths_keep_k_rows_per_task(spark):
    rows = [("h", None, f"GET /{i % 7}", 200, 1) for i in range(700)]
    df = spark.createDataFrame(rows, SCHEMA)
    plan = rep.top_paths(df, k=3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert [r["position"] for r in rep.top_paths(df, k=3).collect()] == [1, 2, 3]

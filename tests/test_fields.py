import datetime as dt

import pytest

from logsift.operators.parse import parse_access_log
from tests.edge_lines import EDGE_LINES


def _expected(row):
    line, host, ts, path, status, size = row
    stamp = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S") if ts else None
    return (line, host, stamp, path, status, size)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Rome", "America/Los_Angeles"])
def test_edge_lines_parse_the_same_in_every_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        lines = spark.createDataFrame([(r[0],) for r in EDGE_LINES], "line string")
        parsed = parse_access_log(lines, keep=["line"])
        got = {r["line"]: tuple(r) for r in parsed.collect()}
        for row in EDGE_LINES:
            assert got[row[0]] == _expected(row), row[0]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_schema(spark):
    lines = spark.createDataFrame([("x",)], "line string")
    parsed = parse_access_log(lines)
    assert parsed.schema.simpleString() == (
        "struct<host:string,timestamp:timestamp_ntz,path:string,status:int,content_size:bigint>"
    )


def test_very_long_target_does_not_overflow(spark):
    target = "/" + "a" * 100_000
    line = f'192.0.2.1 - - [05/Mar/2024:10:00:01 +0000] "GET {target} HTTP/1.1" 200 5 "-" "x" "-"'
    cut = f'192.0.2.1 - - [05/Mar/2024:10:00:01 +0000] "GET {target} ' + "b " * 30_000
    df = spark.createDataFrame([(line,), (cut,)], "line string")
    rows = parse_access_log(df, keep=["line"]).collect()
    assert rows[0]["path"] == "GET " + target and rows[0]["status"] == 200
    assert rows[1]["path"] == "" and rows[1]["status"] is None


def test_no_python_in_plan(spark):
    lines = spark.createDataFrame([("x",)], "line string")
    plan = parse_access_log(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan

"""Day-to-day reports on small made-up requests, with written-out results."""

import datetime as dt

from logsift.operators.timeseries import daily_sessions, host_retention, slow_growth_paths

DAY = {n: dt.date(2024, 3, n) for n in range(1, 6)}


def _requests(spark, rows):
    stamped = [(host, day and dt.datetime(2024, 3, day, 12), path) for host, day, path in rows]
    return spark.createDataFrame(stamped, "host string, timestamp timestamp_ntz, path string")


def test_slow_growth_paths(spark):
    rows = [("h", 1, "/a")] * 3 + [("h", 2, "/a")] * 5 + [("h", 2, "")] * 2 + [("h", 2, "/b")]
    # Nothing on the 3rd, so the paths of the 4th rise from 0; a row without a time doesn't count.
    rows += [("h", 4, "/a"), ("h", 4, "/c"), ("h", None, "/c")]
    got = [tuple(r) for r in slow_growth_paths(_requests(spark, rows), 2).orderBy("day", "position").collect()]
    assert got == [
        (DAY[2], 1, "", 0, 2, 2),
        (DAY[2], 2, "/a", 3, 5, 2),
        (DAY[4], 1, "/a", 0, 1, 1),
        (DAY[4], 2, "/c", 0, 1, 1),
    ]


def test_host_retention(spark):
    rows = [("a", 1, ""), ("a", 1, ""), ("a", 3, ""), ("", 1, ""), ("", 3, ""), ("b", 2, ""), ("c", None, "")]
    got = sorted(tuple(r) for r in host_retention(_requests(spark, rows)).collect())
    assert got == [(DAY[1], 0, 2), (DAY[1], 2, 2), (DAY[2], 0, 1)]


def test_each_report_scans_its_table_once(spark, scratch):
    _requests(spark, [("a", 1, "")]).write.parquet(f"{scratch}/t")
    stored = spark.read.parquet(f"{scratch}/t")
    for report in (daily_sessions, slow_growth_paths, host_retention):
        plan = report(stored)._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan") == 1

"""Feed-health and breakdown reports on small made-up inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logsift.operators import breakdowns as brk
from logsift.operators import delivery as dlv

FILES = "log_file string, server string"
LINES = "log_file string, line_no bigint, line string"


def _line(stamp):
    return f'10.0.0.1 - - [{stamp} +0100] "GET / HTTP/1.1" 200 1 "-" "x" "-"'


def test_late_lines_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        files = spark.createDataFrame([("a", "web-01"), ("b", "web-02")], FILES)
        rows = [
            ("a", 1, _line("31/Mar/2024:03:10:00")),
            ("a", 2, _line("31/Mar/2024:02:30:00")),  # 40 minutes late, inside the DST gap
            ("a", 2, _line("31/Mar/2024:02:30:00")),  # the same line delivered again
            ("a", 3, _line("31/Mar/2024:03:20:00")),
            ("a", 4, "junk"),
            ("a", 5, _line("30/Mar/2024:03:20:00")),  # predecessor unreadable: not late
        ]
        got = dlv.late_lines_per_file(spark.createDataFrame(rows, LINES), files)
        assert sorted(map(tuple, got.collect())) == [("a", "web-01", 6, 2, 2400), ("b", "web-02", 0, 0, None)]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_late_lines_are_found_across_the_edge_of_a_block(spark):
    edge = 3 * dlv.LINES_TOGETHER
    times = {edge - 2: "10:00:09", edge - 1: "10:00:08", edge: "10:00:05", edge + 1: "10:00:06", edge + 3: "10:00:01"}
    rows = [("a", n, _line(f"08/Mar/2024:{time}")) for n, time in times.items()]
    files = spark.createDataFrame([("a", "web-01")], FILES)
    got = dlv.late_lines_per_file(spark.createDataFrame(rows, LINES), files)
    assert [tuple(r) for r in got.collect()] == [("a", "web-01", 5, 2, 3)]


def test_redelivered_lines(spark):
    files = spark.createDataFrame([("a", "web-01")], FILES)
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "x"), ("a", 2, ""), ("a", 2, "y")]
    got = dlv.redelivered_lines_per_file(spark.createDataFrame(rows, LINES), files)
    assert [tuple(r) for r in got.collect()] == [("a", "web-01", 5, 3, 2)]


def test_bucketed_top_k_equals_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"s{rng.randrange(3)}", f"/p{rng.randrange(400)}", rng.randrange(1, 30)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "server string, path string, count bigint").groupBy("server", "path").agg(
        F.sum("count").alias("count")
    )
    got = [tuple(r) for r in brk.top_k_per_group(df, "server", "path", 7).orderBy("server", "position").collect()]
    totals = {}
    for s, p, c in rows:
        totals[(s, p)] = totals.get((s, p), 0) + c
    want = []
    for s in sorted({s for s, _ in totals}):
        ranked = sorted(((p, c) for (t, p), c in totals.items() if t == s), key=lambda pc: (-pc[1], pc[0]))
        want += [(s, i + 1, p, c) for i, (p, c) in enumerate(ranked[:7])]
    assert got == want


def test_method_counts_and_hour_shares(spark):
    schema = "host string, timestamp timestamp_ntz, path string, status int, content_size bigint"
    t = dt.datetime(2024, 3, 5, 10, 15)
    rows = [("h", t, "GET /a", 200, 1), ("h", t, "POST /a", 404, 1), ("h", t, "", 404, 1), ("h", None, "", None, 1)]
    df = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, brk.request_method_counts(df).collect())) == [("", 2), ("GET", 1), ("POST", 1)]
    shares = {(r["hour"], r["status"]): r["share"] for r in brk.status_share_by_hour(df).collect()}
    hour = dt.datetime(2024, 3, 5, 10)
    assert shares == {(hour, 200): 1 / 3, (hour, 404): 2 / 3, (None, None): 1.0}


def test_top_k_limits_each_task_before_the_shuffle(spark):
    df = spark.createDataFrame([("s", f"/p{i}", i) for i in range(50)], "server string, path string, count bigint")
    plan = brk.top_k_per_group(df, "server", "path", 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_daily_sessions_equal_brute_force(spark):
    from logsift.operators.timeseries import daily_sessions

    rng = random.Random(11)
    start = dt.datetime(2024, 3, 30, 22, 0)
    rows = []
    for host in ["a", "b", "", "crawler"]:
        t = start
        for _ in range(40 if host != "crawler" else 200):
            t += dt.timedelta(seconds=rng.choice([0, 1, 600, 1799, 1800, 1801, 3600, 5400]))
            rows.append((host, t, "GET /", 200, 1))
    rows.append(("a", None, "GET /", 200, 1))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        df = spark.createDataFrame(rows, "host string, timestamp timestamp_ntz, path string, status int, content_size bigint")
        got = sorted(map(tuple, daily_sessions(df).collect()))
        plan = daily_sessions(df)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    starts = {}
    for host in {r[0] for r in rows}:
        times = sorted(r[1] for r in rows if r[0] == host and r[1] is not None)
        for prev, cur_t in zip([None] + times[:-1], times):
            if prev is None or (cur_t - prev).total_seconds() > 1800:
                starts.setdefault(cur_t.date(), []).append(host)
    want = sorted((day, len(hosts), len(set(hosts))) for day, hosts in starts.items())
    assert got == want
    assert "Window" not in plan

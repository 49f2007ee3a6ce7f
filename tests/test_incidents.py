"""Error bursts, undated lines and streamed visits against plain loops over made-up lines."""

import datetime as dt
import random

import pytest
from logsift.streaming import running, visits

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 8, tzinfo=UTC)


def brute_bursts(rows, min_level):
    found = set()
    for server in {s for s, *_ in rows}:
        own = [(int((at - START).total_seconds() // 60), status != 200) for s, at, status in rows if s == server]
        level, spell = 0, None
        for minute in range(min(m for m, _ in own), max(m for m, _ in own) + 2):
            errors = sum(e for m, e in own if m == minute)
            requests = sum(m == minute for m, _ in own)
            level = max(0, level + 2 * errors - requests - 1)
            if level:
                spell = spell or [minute, minute, 0]
                if level > spell[2]:
                    spell[1:] = minute, level
            if spell and (not level or minute > max(m for m, _ in own)):
                first, last, peak = spell
                inside = [e for m, e in own if first <= m <= last]
                if peak >= min_level:
                    found.add((server, first, last, peak, sum(inside), len(inside)))
                spell = None
    return found


def line(at, host="h", path="/a"):
    return f'{host} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" 200 1'


def test_visits_close_once_and_late_lines_stand_apart(spark, scratch):
    """One run per batch, each started anew from the checkpoint."""
    minutes = [("a", 0), ("a", 29), ("a", 59), ("b", 60), ("a", 88), ("b", 400), ("a", 401), ("a", 800)]
    batches = [minutes[:3], minutes[3:5], minutes[5:7], minutes[7:]]
    closed = []
    for number, batch in enumerate(batches):
        at = [(host, START + dt.timedelta(minutes=m)) for host, m in batch]
        rows = [("f", k, line(t, host), t + dt.timedelta(seconds=5)) for k, (host, t) in enumerate(at)]
        if number == 3:
            rows.append(("f", 99, line(START, "late"), at[0][1]))
            rows.append(("f", 100, "no time", at[0][1]))
        spark.createDataFrame(rows, running.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        stream = running.line_stream(spark, f"{scratch}/lines")
        visits.start_table(visits.finished_visits(stream), f"{scratch}/visits", f"{scratch}/c1").awaitTermination()
        visits.start_table(visits.late_lines(stream), f"{scratch}/late", f"{scratch}/c2").awaitTermination()
        closed.append(spark.read.schema(visits.VISITS).parquet(f"{scratch}/visits").count())
    assert closed == [0, 0, 3, 5] and visits.open_visits(spark, f"{scratch}/c1").count() == 1
    found = visits.all_visits(spark, f"{scratch}/visits", f"{scratch}/c1")
    times = ("(unix_seconds(%s) - %d) div 60" % (c, START.timestamp()) for c in ("visit_start", "visit_end"))
    assert sorted(map(tuple, found.selectExpr("host", *times, "requests").collect())) == [
        ("a", 0, 29, 2), ("a", 59, 88, 2), ("a", 401, 401, 1), ("a", 800, 800, 1), ("b", 60, 60, 1), ("b", 400, 400, 1),
    ]
    assert [row["line_no"] for row in spark.read.parquet(f"{scratch}/late").collect()] == [99]


def test_visits_search_each_line_once_for_its_time(spark):
    """However often the time is used, late lines and filters included."""
    lines = spark.createDataFrame([("f", 1, line(START), START)], running.LINES_SCHEMA)
    for rows in (visits.late_lines(lines), visits.finished_visits(lines)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("[+-][0-9]{4}") == 1
        # The clock's parts are plain columns: only there Spark computes what they have in common once.
        assert plan.count("Generate explode") == 1


def test_visits_leave_out_lines_without_a_time(spark):
    """Made-up damaged lines: no stamp, an impossible date, no text; none is late either."""
    texts = ["no time", line(START).replace("/20", "/2x"), line(START).replace("[", "[9"), "", " ", None, line(START, "b")]
    rows = [("f", number, text, START + dt.timedelta(seconds=5)) for number, text in enumerate(texts)]
    lines = spark.createDataFrame(rows * 2, running.LINES_SCHEMA)
    assert [(row["host"], row["requests"]) for row in visits.finished_visits(lines).collect()] == [("b", 2)]
    assert visits.late_lines(lines).count() == 0

"""Percentiles and visitor numbers from stored sketches, against exact figures of made-up requests."""

import datetime as dt
import random
from collections import defaultdict

from logsift.operators import summaries

START = dt.datetime(2024, 3, 30, 22)


def test_percentiles_are_within_half_a_point_of_rank(spark, scratch):
    pick = random.Random(1)
    rows = [(START + dt.timedelta(seconds=pick.randrange(4 * 3600)), pick.choice([0, 5, 2**40, pick.randrange(10**6)])) for _ in range(60_000)]
    df = spark.createDataFrame([*rows, (None, 1), (START, None)], "timestamp timestamp_ntz, content_size long").repartition(7)
    summaries.store_hourly_sizes(df, f"{scratch}/sizes")
    sizes = defaultdict(list)
    for at, size in rows:
        sizes["hour", at.replace(minute=0, second=0)].append(size)
        sizes["day", at.replace(hour=0, minute=0, second=0)].append(size)
    found = summaries.response_size_percentiles(spark, f"{scratch}/sizes").collect()
    assert {(r["period"], r["start"]): r["sizes"] for r in found} == {key: len(own) for key, own in sizes.items()}
    for row in found:
        own = sizes[row["period"], row["start"]]
        for share, value in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            assert value in own
            assert sum(s < value for s in own) <= (share + 0.005) * len(own)
            assert sum(s <= value for s in own) >= (share - 0.005) * len(own)


def test_weekly_visitors_are_close_to_exact(spark, scratch):
    pick = random.Random(2)
    days = [START.date() + dt.timedelta(days=d) for d in (0, 1, 2, 8, 9, 13, 30)]
    rows = {("" if pick.random() < 0.001 else f"h{pick.randrange(25_000)}", pick.choice(days)) for _ in range(60_000)}
    table = [(host, dt.datetime.combine(day, dt.time(pick.randrange(24)))) for host, day in rows] + [("x", None)]
    summaries.store_daily_hosts(spark.createDataFrame(table, "host string, timestamp timestamp_ntz"), f"{scratch}/hosts")
    found = summaries.weekly_visitors(spark, f"{scratch}/hosts").collect()
    assert sorted(r["day"] for r in found) == days
    for row in found:
        ages = [(host, (row["day"] - day).days) for host, day in rows]
        now, before = {h for h, a in ages if 0 <= a < 7}, {h for h, a in ages if 7 <= a < 14}
        exact = len(now), len(now & before), len(before - now)
        for value, want in zip(row[1:], exact):
            assert abs(value - want) <= 0.05 * len(now | before)


def test_an_empty_table_gives_no_rows(spark, scratch):
    df = spark.createDataFrame([], "host string, timestamp timestamp_ntz, content_size long")
    summaries.store_hourly_sizes(df, f"{scratch}/sizes")
    summaries.store_daily_hosts(df, f"{scratch}/hosts")
    assert summaries.response_size_percentiles(spark, f"{scratch}/sizes").count() == 0
    assert summaries.weekly_visitors(spark, f"{scratch}/hosts").count() == 0

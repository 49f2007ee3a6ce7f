"""Click sequences against all parts of all visits, on made-up requests."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from logsift.operators import sequences
from logsift.operators.sequences import click_sequences

SCHEMA = "host string, timestamp timestamp_ntz, path string"
START = datetime(2024, 3, 31, 1, 50)


def brute_force(rows, needed_share, page_of):
    by_host = defaultdict(set)
    for host, time, path in rows:
        if time:
            by_host[host].add((time, page_of(path)))
    visits = []
    for events in by_host.values():
        last = None
        for time, page in sorted(events):
            if last is None or time - last >= timedelta(minutes=30):
                visits.append([])
            visits[-1].append((time, page))
            last = time
    counts = Counter()
    for visit in visits:
        parts = set()
        for size in range(2, len(visit) + 1):
            for part in combinations(visit, size):
                if all(a[0] < b[0] for a, b in zip(part, part[1:])):
                    parts.add(tuple(page for _, page in part))
        counts.update(parts)
    return {part: n for part, n in counts.items() if n >= needed_share * len(visits)}


def page_of(path):
    method, _, target = path.partition(" ")
    target = target.partition("?")[0]
    return f"{method} /item/*" if target.startswith("/item/") else f"{method} {target}"


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_parts_of_all_visits(spark, seed):
    pick = random.Random(seed)
    targets = ["GET /", "GET /cart?x=1", "POST /cart", "GET /help", ""]
    rows = []
    for host in range(40):
        time = START
        for _ in range(pick.randrange(1, 9)):
            path = f"GET /item/{pick.randrange(60)}" if pick.random() < 0.4 else pick.choice(targets)
            rows.append((f"h{host % 39 or ''}", time, path))
            time += timedelta(seconds=pick.choice([0, 1, 600, 1799, 1800, 1801]))
    # Two visits over many slots, in which pages come again.
    for crawler, length in [("10.0.0.1", 12), ("10.0.0.2", 5)]:
        rows += [(crawler, START + timedelta(minutes=17 * i), ["GET /", "GET /help", "GET /item/3"][i * i % 7 % 3]) for i in range(length)]
    rows += rows[:30] + [("h1", None, f"GET /item/{i}") for i in range(60)]
    found = click_sequences(spark.createDataFrame(rows, SCHEMA), 0.02).collect()
    expected = brute_force(rows, 0.02, page_of)
    assert max(map(len, expected)) > 2
    assert len(found) == len(expected) and {tuple(r.pages): r.visits for r in found} == expected


def test_steps_that_find_sequences_move_numbers_only(spark, monkeypatch):
    stored, materialize = [], sequences.materialize

    def noted(df, *partition_by):
        stored.append(df.schema)
        return materialize(df, *partition_by)

    monkeypatch.setattr(sequences, "materialize", noted)
    rows = [("h", START + timedelta(seconds=i), f"GET /{page}") for i, page in enumerate("aba")]
    found = {tuple(r.pages): r.visits for r in click_sequences(spark.createDataFrame(rows, SCHEMA), 1).collect()}
    assert found == brute_force(rows, 1, page_of)
    steps = [schema.simpleString() for schema in stored if "pages" in schema.names]
    assert len(steps) > 2 and not any("string" in step for step in steps)


def test_no_visits_and_bad_shares(spark):
    nothing = spark.createDataFrame([("h", None, "GET /")], SCHEMA)
    assert click_sequences(nothing).collect() == []
    with pytest.raises(ValueError):
        click_sequences(nothing, 0)


def test_visits_of_one_moment_only_count_as_visits(spark, monkeypatch):
    """Requests without a host or path included."""
    stored, materialize = [], sequences.materialize

    def noted(df, *partition_by):
        stored.append(materialize(df, *partition_by))
        return stored[-1]

    monkeypatch.setattr(sequences, "materialize", noted)
    rows = [(host, START + timedelta(seconds=i), path) for host in ("h", None) for i, path in enumerate(["GET /a", None, "GET /b"])]
    rows += [(f"once {i}", START, path) for i in range(6) for path in ("GET /a", "GET /b")]
    # Just over and just under half an hour between two requests.
    rows += [("apart", START + timedelta(seconds=1801 * i), "GET /a") for i in range(2)]
    rows += [("near", START + timedelta(seconds=1799 * i), "GET /a") for i in range(2)]
    requests = spark.createDataFrame(rows * 2, SCHEMA)
    found = {tuple(r.pages): r.visits for r in click_sequences(requests, 0.09).collect()}
    assert found == {("GET /a", "GET /b"): 1, ("GET /a", ""): 1, ("", "GET /b"): 1, ("GET /a", "", "GET /b"): 1, ("GET /a", "GET /a"): 1}
    # All eleven visits count, so a tenth of them is more than one.
    assert click_sequences(requests, 0.1).isEmpty()
    paged = [table for table in stored if "times" in table.columns and "page" in table.columns]
    assert paged and all(table.count() <= 5 for table in paged)

"""The cache hit curve against caches played through request by request."""

import random
import tracemalloc
from collections import OrderedDict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from logsift.operators import caching
from logsift.operators.caching import cache_hit_curve, larger_before

SCHEMA = "host string, timestamp timestamp_ntz, path string, status int, content_size long"


def played(rows):
    paths = [path for _, path in sorted((r[1], r[2]) for r in rows if r[1] and r[3] == 200 and r[2].startswith("GET "))]
    size, curve = 1, []
    while paths:
        cache, hits = OrderedDict(), 0
        for path in paths:
            hits += path in cache
            cache[path] = True
            cache.move_to_end(path)
            if len(cache) > size:
                cache.popitem(last=False)
        curve.append((size, len(paths), hits))
        if size >= len(set(paths)):
            break
        size *= 2
    return curve


def made_up(seed, n, paths):
    pick = random.Random(seed)
    start = datetime(2024, 3, 1)
    rows = []
    for _ in range(n):
        path = "GET /" if pick.random() < 0.3 else f"GET /{min(int(pick.paretovariate(0.6)), paths)}é"
        rows.append(("h", start + timedelta(seconds=pick.randrange(n // 2)), path, 200, None))
    odd = [("h", None, "GET /", 200, 1), ("h", start, "POST /", 200, 1), ("h", start, "GET /", None, 1), ("h", start, "", 200, 1), ("h", start, "GET ", 200, 1)]
    return rows + odd


def test_larger_before():
    pick = np.random.default_rng(3)
    for n in [0, 1, 2, 3, 8, 9, 100]:
        values = pick.permutation(n) * 7
        assert larger_before(values).tolist() == [sum(values[:i] > values[i]) for i in range(n)]


@pytest.mark.parametrize("block, fan", [(1 << 20, 1024), (64, 4), (7, 3), (50, 100)])
def test_equals_playing_every_cache(spark, block, fan):
    rows = made_up(block, 700, 150)
    found = cache_hit_curve(spark.createDataFrame(rows, SCHEMA), block, fan)
    assert sorted(map(tuple, found.collect())) == played(rows)


def test_one_path_and_no_requests(spark):
    moment = datetime(2024, 3, 1)
    one = [("h", moment, "GET /", 200, 1)] * 3
    assert [tuple(r) for r in cache_hit_curve(spark.createDataFrame(one, SCHEMA)).collect()] == [(1, 3, 2)]
    assert cache_hit_curve(spark.createDataFrame([("h", None, "GET /", 200, 1)], SCHEMA)).collect() == []


def test_a_full_block_takes_little_memory():
    """Several tasks of one machine hold a block each."""
    n = caching.BLOCK
    starts = np.random.default_rng(3).permutation(n)
    zeros = np.zeros(n, np.int64)
    rows = pd.DataFrame({"end": np.arange(n), "gap": zeros, "start": starts, "inside": zeros, "strip": starts % 7, "lower": zeros, "left": zeros})
    tracemalloc.start()
    try:
        caching._within_chunk(rows)
        caching._within_block(rows)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()

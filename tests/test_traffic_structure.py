"""Heavy networks, path templates and the shareable table against brute force on made-up requests."""

import hashlib
import hmac
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from logsift.operators import skew, templates
from logsift.operators.breakdowns import hourly_bytes, top_bandwidth_paths
from logsift.operators.networks import heavy_networks
from logsift.operators.sharing import shareable_requests
from logsift.operators.templates import path_templates


def brute_networks(hosts, share):
    counts = Counter()
    for host in hosts:
        parts = host.split(".")
        if len(parts) == 4 and all(p.isascii() and p.isdigit() and str(int(p)) == p and int(p) < 256 for p in parts):
            counts[int.from_bytes(map(int, parts), "big")] += 1
    total, free, found = counts.total(), set(counts), set()
    for bits in range(32, -1, -1):
        groups = defaultdict(list)
        for address in counts:
            groups[address >> 32 - bits].append(address)
        taken = set()
        for prefix, addresses in groups.items():
            own = sum(counts[a] for a in addresses if a in free)
            if own and own >= Decimal(str(share)) * total:
                lowest = ".".join(map(str, (prefix << 32 - bits).to_bytes(4, "big")))
                found.add((f"{lowest}/{bits}", own, sum(counts[a] for a in addresses)))
                taken.update(addresses)
        free -= taken
    return found


@pytest.mark.parametrize("share", [0.01, 0.1, 0.3, 1.0])
def test_heavy_networks_equal_brute_force(spark, share):
    pick = random.Random(5)
    hosts = [f"10.{pick.choice([1, 1, 2, 200])}.{pick.randrange(4)}.{int(pick.expovariate(0.05)) % 256}" for _ in range(1500)]
    hosts += [f"{pick.randrange(256)}.{pick.randrange(256)}.3.4" for _ in range(500)]
    odd = ["", "10.1.1", "010.1.1.1", "10.1.1.256", "10.1.1.1\n", "10.1.1.1 ", "::1", "١٠.1.1.1", "host.example.net"] * 30
    found = heavy_networks(spark.createDataFrame([(h,) for h in hosts + odd], "host string"), share)
    assert {tuple(row) for row in found.collect()} == brute_networks(hosts, share)


def test_no_addresses_give_no_networks(spark):
    assert heavy_networks(spark.createDataFrame([("x",)], "host string")).count() == 0
    with pytest.raises(ValueError):
        heavy_networks(spark.createDataFrame([("x",)], "host string"), 0)


def brute_templates(paths, max_values):
    def split(path):
        method, _, target = path.partition(" ")
        return method, target.partition("?")[0]

    def walk(targets, depth):
        """Template of each target (a tuple of segments), from this depth on."""
        found = {t: () for t in targets if len(t) == depth}
        rest = [t for t in targets if len(t) > depth]
        many = len({t[depth] for t in rest}) > max_values
        groups = defaultdict(list)
        for t in rest:
            groups["*" if many else t[depth]].append(t)
        for segment, own in groups.items():
            found |= {t: (segment, *more) for t, more in walk(own, depth + 1).items()}
        return found

    templates = walk({tuple(split(p)[1].split("/")) for p in paths}, 0)
    rows = defaultdict(lambda: [0, set()])
    for path in paths:
        method, target = split(path)
        row = rows[method, "/".join(templates[tuple(target.split("/"))])]
        row[0] += 1
        row[1].add(path)
    return {(*key, n, len(own)) for key, (n, own) in rows.items()}


@pytest.mark.parametrize("shares", [2, 1000])
def test_path_templates_equal_brute_force(spark, monkeypatch, shares):
    monkeypatch.setattr(skew, "SHARES", shares)  # with few shares, most keys take the way of rare ones
    pick = random.Random(7)
    parts = ["a", "b", "item", "", "*", "é", *map(str, range(12))]
    paths = ["/".join(["GET ", *pick.choices(parts, k=pick.randrange(1, 5))]) + pick.choice(["", "", "?a/b", "?x?y"]) for _ in range(1500)]
    paths += ["", "junk", "/no/blank?q", "POST /a/b", "GET  /a", "GET http://x/a", "OPTIONS *"] * 2 + ["GET /deep" + "/x" * 300]
    found = path_templates(spark.createDataFrame([(p,) for p in paths], "path string"), max_values=4)
    assert {tuple(row) for row in found.collect()} == brute_templates(paths, 4)


def test_path_templates_store_the_paths_once_a_level(spark, monkeypatch):
    stored, materialize = [], templates.materialize

    def noted(df, *partition_by):
        stored.append(df.columns)
        return materialize(df, *partition_by)

    monkeypatch.setattr(templates, "materialize", noted)
    paths = [f"GET /a/{number}" for number in range(10)] + [None]
    found = path_templates(spark.createDataFrame([(p,) for p in paths], "path string"), max_values=4)
    assert {tuple(row) for row in found.collect()} == {("GET", "/a/*", 10, 10), (None, "", 1, 1)}
    # Three segments and the end of the path, after the distinct paths themselves.
    assert sum("segments" in columns for columns in stored) == 1 + 4


def test_shareable_requests_hide_hosts_and_rare_paths(spark):
    rows = [(f"h{k}", None, "GET /known?id=%d" % k, 200, k) for k in range(3)]
    rows += [("h1", None, "GET /rare", 404, None), ("h1", None, "GET /rare?x", 404, None), ("", None, "GET /rare", 404, 1), ("", None, "GET /rare?y", None, 1), ("h2", None, "", 400, 1)]
    df = spark.createDataFrame(rows, "host string, timestamp timestamp_ntz, path string, status int, content_size long")
    for secret in ("made-up secret", "long " * 40):
        found = shareable_requests(df, secret, min_hosts=3).collect()
        client = {h: hmac.new(secret.encode(), h.encode(), hashlib.sha256).hexdigest() for h in ("h0", "h1", "h2")} | {"": ""}
        shown = {p: "GET /known" if "known" in p else None for _, _, p, _, _ in rows} | {"": ""}
        want = [(client[h], t, shown[p], s, n) for h, t, p, s, n in rows]
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    with pytest.raises(ValueError):
        shareable_requests(df, "")


def test_bytes_may_exceed_64_bits(spark):
    df = spark.createDataFrame([(None, "GET /a", 2**63 - 1), (None, "GET /a", 2**63 - 1)], "timestamp timestamp_ntz, path string, content_size long")
    assert hourly_bytes(df).first()["bytes"] == top_bandwidth_paths(df).first()["bytes"] == 2**64 - 2

"""Heavy client networks: IPv4 prefixes that send much beyond what their own heavy parts do."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.sources.storage import materialize

_NUMBER = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4 = rf"^{_NUMBER}(\.{_NUMBER}){{3}}\z"
#: Prefixes up to this long are summed for all addresses, longer ones only inside those that are large enough.
SHORT = 16


def _prefix_totals(counts: DataFrame, own_bits: int, lengths: range) -> DataFrame:
    """``bits``, ``prefix`` and ``requests`` of all prefixes with ``lengths`` of the prefixes in ``counts``."""
    shorter = F.explode(F.array(*(F.struct(F.lit(b).alias("bits"), F.shiftright("prefix", own_bits - b).alias("prefix")) for b in lengths)))
    return counts.select("requests", shorter.alias("p")).groupBy("p.bits", "p.prefix").agg(F.sum("requests").alias("requests"))


def _beyond_heavy_parts(totals: dict[tuple[int, int], int], least: int) -> list[tuple[str, int, int]]:
    """Network, own and all requests of the heavy ones among prefixes that send at least ``least`` requests."""
    covered, heavy = dict.fromkeys(totals, 0), []
    for (bits, prefix), requests in sorted(totals.items(), reverse=True):
        own = requests - covered[bits, prefix]
        if own >= least:
            lowest = (prefix << 32 - bits).to_bytes(4, "big")
            heavy.append((f"{'.'.join(map(str, lowest))}/{bits}", own, requests))
            for b in range(bits):
                covered[b, prefix >> bits - b] += own
    return heavy


def heavy_networks(df: DataFrame, share: float = 0.01) -> DataFrame:
    """``network``, ``requests`` and ``all_requests`` of the IPv4 networks that send much by themselves.

    From single addresses up to the whole address space, a network is heavy if at least
    ``share`` of all IPv4 requests come from those of its addresses that lie in no smaller
    heavy network; these are its ``requests``. Hosts that aren't IPv4 addresses are left out.

    Only prefixes that send ``share`` of all requests can be heavy, at most ``1 / share`` of each
    length, so the last step is small however many addresses there are.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    spark = df.sparkSession
    numbers = F.transform(F.split("host", r"\."), lambda n: n.cast("bigint"))
    address = F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, n: a * 256 + n)
    hosts = df.where(F.col("host").rlike(IPV4)).groupBy("host").agg(F.count("*").alias("requests"))
    addresses = materialize(hosts.select(address.alias("prefix"), "requests"))
    large = materialize(_prefix_totals(addresses, 32, range(SHORT, SHORT + 1)))  # at most 2^16 rows
    total = large.agg(F.sum("requests")).first()[0] or 0
    least = int((Decimal(str(share)) * total).to_integral_value(ROUND_CEILING))
    candidates = F.broadcast(large.where(F.col("requests") >= least).select(F.col("prefix").alias("part")))
    inside = addresses.join(candidates, F.shiftright("prefix", 32 - SHORT) == F.col("part"))
    totals = _prefix_totals(large, SHORT, range(SHORT + 1)).union(_prefix_totals(inside, 32, range(SHORT + 1, 33)))
    found = {(row.bits, row.prefix): row.requests for row in totals.where(F.col("requests") >= max(least, 1)).collect()}
    return spark.createDataFrame(_beyond_heavy_parts(found, max(least, 1)), "network string, requests bigint, all_requests bigint")

"""Connected components of a link table, by alternating star contractions.

Every step replaces a node's links by links to its smallest neighbour, so chains shrink
quickly and no group is ever gathered in one place. Each round is written to shared
storage, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    """Each link as seen from either end: ``node`` and its ``other`` end."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other"))))
    return links.select(ends.alias("end")).select("end.*")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    ends = _both_ways(links)
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    return (
        ends.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("a"), F.least("node", "least").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node > other")
    least = down.groupBy("node").agg(F.min("other").alias("b"))
    others = down.join(least, "node").where("other != b").select(F.col("other").alias("a"), "b")
    return others.union(least.select(F.col("node").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node below another.

    ``links`` has two columns of one orderable type; direction, repeats and links of
    a node to itself don't matter. Roots themselves aren't listed.
    """
    first, second = links.columns
    now = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    now = stored(now.where("a > b").distinct(), "links")
    state = None
    while True:
        now = stored(_small_star(_large_star(now)), "links")
        row = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = tuple(row)

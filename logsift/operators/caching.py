"""How many requests a web cache of each size would have answered.

A cache that drops its least recently used path answers a request exactly when fewer other paths
than it has places were requested since the same path was last requested. So one count per request
serves all sizes, and no cache is played through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.sources.storage import materialize

#: Most rows that one task orders at a time. Tasks side by side hold one block each, so it is small.
BLOCK = 1 << 18
#: Parts into which a range of requests is split until each part is one block.
FAN = 1024


def larger_before(values: np.ndarray) -> np.ndarray:
    """For each of some distinct numbers, how many of those before it are larger.

    Numbers are told apart bit by bit, from the highest: where two first differ, the larger has a one.
    """
    ranks = np.argsort(np.argsort(values))
    found = np.zeros(len(ranks), np.int64)
    order = ranks
    for bit in reversed(range(len(ranks).bit_length())):
        one = order >> bit & 1
        ones = np.cumsum(one) - one
        alike = order >> bit + 1
        found[order] += np.where(one == 0, ones - ones[np.searchsorted(alike, alike)], 0)
        order = order[np.argsort(order >> bit, kind="stable")]
    return found[ranks]


def _within_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    """Count pairs across strips, and number each strip's rows by ``start``."""
    rows = rows.sort_values(["strip", "start"])
    # Rows of one strip stand in rising order, so none of them counts for another.
    inside = rows["inside"] + rows["left"] + larger_before(rows["start"].to_numpy())
    return pd.DataFrame({"end": rows["end"], "gap": rows["gap"], "start": rows["lower"] + rows.groupby("strip").cumcount(), "inside": inside})


def _within_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("end")
    return pd.DataFrame({"gap": rows["gap"], "inside": rows["inside"] + larger_before(rows["start"].to_numpy())})


def nested_intervals(intervals: DataFrame, size: int, block: int = BLOCK, fan: int = FAN) -> DataFrame:
    """``gap`` (``end - start``) of each interval and how many others lie ``inside`` it.

    Starts are distinct, and so are ends; both lie in ``range(size)``. Ranges of ends are split into
    ``fan`` strips at a time, until a strip is one block. Each split counts the pairs whose ends lie in
    different strips, by chunks of starts: within a chunk in one task, between chunks from the chunks'
    sizes. No task holds more than ``block`` intervals.
    """
    width = block
    while width < size:
        width *= fan
    rows = intervals.select("end", (F.col("end") - F.col("start")).alias("gap"), "start", F.lit(0).cast("long").alias("inside"))
    while width > block:
        part = width // fan
        rows = rows.select(
            "*",
            F.expr(f"end div {width}").alias("node"),
            F.expr(f"end div {part} % {fan}").alias("strip"),
            F.expr(f"start div {block}").alias("chunk"),
        )
        sizes = rows.groupBy("node", "chunk", "strip").agg(F.count("*").alias("n")).groupBy("node", "chunk").agg(
            F.map_from_entries(F.collect_list(F.struct("strip", "n"))).alias("sizes")
        )
        strips = sizes.select("node", "chunk", "sizes", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(fan - 1).cast("long"))).alias("strip"))
        strips = strips.select("node", "chunk", "strip", F.coalesce(F.try_element_at("sizes", F.col("strip")), F.lit(0)).alias("n"))
        by_start = Window.partitionBy("node", "strip").orderBy("chunk")
        by_strip = Window.partitionBy("node", "chunk").orderBy("strip").rowsBetween(Window.unboundedPreceding, -1)
        places = (
            strips.withColumn("lower", F.sum("n").over(by_start) - F.col("n"))
            .withColumn("higher", F.sum("n").over(Window.partitionBy("node", "strip")) - F.col("lower") - F.col("n"))
            .withColumn("left", F.coalesce(F.sum("higher").over(by_strip), F.lit(0)))
            .groupBy("node", "chunk")
            .agg(F.array_sort(F.collect_list(F.struct("strip", "lower", "left"))).alias("places"))
        )
        place = F.get("places", F.col("strip").cast("int"))
        rows = materialize(
            rows.join(places, ["node", "chunk"])
            .select("node", "chunk", "strip", "end", "gap", "start", "inside", place["lower"].alias("lower"), place["left"].alias("left"))
            .groupBy("node", "chunk")
            .applyInPandas(_within_chunk, "end long, gap long, start long, inside long")
        )
        width = part
    return rows.groupBy(F.expr(f"end div {block}")).applyInPandas(_within_block, "gap long, inside long")


def _bits(number: Column) -> Column:
    """Length of a number in binary; 0 for 0."""
    return F.when(number > 0, F.length(F.bin(number))).otherwise(0)


def cache_hit_curve(df: DataFrame, block: int = BLOCK, fan: int = FAN) -> DataFrame:
    """``cache_size`` (powers of 2), ``requests`` and ``hits`` of a cache for pages served.

    Successful GET requests with a time are played in order of time, then path. The cache starts empty
    and drops its least recently used path. The last size holds all paths. Without requests there are no rows.
    """
    served = df.where("timestamp is not null and status = 200 and startswith(path, 'GET ')")
    # Repeats within one moment follow each other, so any cache answers them.
    moments = served.groupBy("timestamp", "path").agg(F.count("*").alias("n"))
    placed = materialize(moments.orderBy("timestamp", "path").select("path", "n", F.monotonically_increasing_id().alias("id")))
    # The upper bits of an id name the sorted part, the lower 33 count its rows.
    parts = placed.groupBy(F.shiftright("id", 33).alias("part")).agg(F.count("*").alias("rows"), F.sum("n").alias("requests"))
    before = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    position = F.col("before") + F.col("id").bitwiseAND((1 << 33) - 1)
    uses = placed.withColumn("part", F.shiftright("id", 33)).join(F.broadcast(before), "part").select("path", position.alias("end"))
    uses = uses.withColumn("slot", F.expr(f"end div {block}"))

    # A path's last use is looked up within a block of requests, and between blocks from the blocks' ends.
    near = uses.select("end", F.lag("end").over(Window.partitionBy("path", "slot").orderBy("end")).alias("start"))
    ends = uses.groupBy("path", "slot").agg(F.min("end").alias("end"), F.max("end").alias("last"))
    far = ends.select("end", F.lag("last").over(Window.partitionBy("path").orderBy("slot")).alias("start"))
    again = materialize(near.union(far).where("start is not null"))

    total = parts.agg(F.sum("rows").alias("rows"), F.sum("requests").alias("requests")).first()
    if not total["rows"]:
        return df.sparkSession.createDataFrame([], "cache_size long, requests long, hits long")
    others = F.col("gap") - 1 - F.col("inside")
    found = nested_intervals(again, total["rows"], block, fan).groupBy(_bits(others).alias("power")).agg(F.count("*").alias("n"))
    paths = total["rows"] - again.count()
    sizes = df.sparkSession.range((paths - 1).bit_length() + 1).select(F.col("id").cast("int").alias("power"))
    at_once = total["requests"] - total["rows"]
    hits = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("power")) + at_once
    return sizes.join(found, "power", "left").select(
        F.expr("shiftleft(1L, power)").alias("cache_size"), F.lit(total["requests"]).cast("long").alias("requests"), hits.alias("hits")
    )

"""Click sequences: kinds of pages that clients open one after another within a visit."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.skew import join_unique
from logsift.operators.templates import MAX_VALUES, method_and_target, target_templates
from logsift.operators.timeseries import SESSION_GAP_SECONDS, wall_micros
from logsift.sources.storage import materialize


def timed_pages(df: DataFrame, max_values: int = MAX_VALUES) -> DataFrame:
    """``host``, time ``t`` in microseconds and ``page`` of the requests with a time.

    A page is the method, a blank and the path's template; templates come from all of ``df``.
    """
    method, target = method_and_target(F.col("path"))
    requests = materialize(df.select("host", wall_micros(F.col("timestamp")).alias("t"), method.alias("method"), target.alias("target")))
    templates, timed = target_templates(requests.select("target"), max_values), requests.where("t is not null")
    rows = timed.groupBy("target").agg(F.count("*").alias("rows"))
    counted = materialize(templates.join(rows, "target"))
    paged = join_unique(timed, counted, "target", "rows", counted.agg(F.sum("rows")).first()[0] or 0)
    return paged.select("host", "t", F.concat_ws(" ", "method", "template").alias("page"))


def click_sequences(
    df: DataFrame, min_share: float = 0.001, gap_seconds: int = SESSION_GAP_SECONDS, max_values: int = MAX_VALUES
) -> DataFrame:
    """``pages`` and ``visits`` of every sequence of two or more pages in at least ``min_share`` of all visits.

    A visit ends when its host sends nothing for ``gap_seconds``. It contains a sequence if it has the
    pages in this order at ever later times; other pages may lie between.

    Sequences grow by one page at a time. For each visit and sequence only the earliest time is kept at
    which the sequence can be complete: a page can follow if the visit has it later than that. So a
    crawler's endless visit costs a row per sequence, not one per way to find it. Its times are kept by
    slots of ``gap_seconds``, and no task holds all of them. Where ``min_share`` of the visits is a single
    visit, every part of every visit is a result; take a larger share for small tables.

    Visits and common pages are numbered first, so that the steps that find sequences move numbers only.
    """
    if not 0 < min_share <= 1 or gap_seconds <= 0:
        raise ValueError(f"share must be in (0, 1] and gap positive, got {min_share} and {gap_seconds}")
    gap = gap_seconds * 1_000_000

    def slot_of(time: Column) -> Column:
        return time - F.pmod(time, F.lit(gap))

    # Times within one slot are closer than the gap, so only a slot's first request can begin a visit.
    timed = df.where("timestamp is not null").select("host", wall_micros(F.col("timestamp")).alias("t"))
    slots = timed.groupBy("host", slot_of(F.col("t")).alias("slot")).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    in_order = Window.partitionBy("host").orderBy("slot")
    before = F.lag("last").over(in_order)
    begins = before.isNull() | (F.col("first") - before >= gap)
    slots = slots.withColumn("begins", F.when(begins, F.monotonically_increasing_id()))
    # A visit of a single moment, as most are in many logs, contains no sequence.
    goes_on = F.lead("begins", 1, -1).over(in_order).isNull()
    several = F.col("begins").isNull() | (F.col("first") < F.col("last")) | goes_on
    visit = F.last("begins", ignorenulls=True).over(in_order)
    slots = materialize(slots.select("host", "slot", "begins", visit.alias("visit"), several.alias("several")))
    needed = ceil(Decimal(str(min_share)) * slots.where("begins is not null").count())

    longer_visits = slots.where("several").select("host", "slot", "visit")
    paged = timed_pages(df, max_values).withColumn("slot", slot_of(F.col("t"))).join(longer_visits, ["host", "slot"])
    opened = materialize(paged.groupBy("visit", "slot", "page").agg(F.array_sort(F.collect_set("t")).alias("times")))
    pages = materialize(
        opened.groupBy("visit", "page").agg(
            F.max(F.element_at("times", -1)).alias("last"), F.array_sort(F.collect_list(F.get("times", F.lit(0)))).alias("firsts")
        )
    )
    common = pages.groupBy("page").agg(F.count("*").alias("visits")).where(F.col("visits") >= needed)
    common = materialize(common.withColumn("number", F.monotonically_increasing_id()))
    numbers = common.select("page", "number")
    pages = materialize(pages.join(numbers, "page").drop("page"))
    # A slot's first time is among ``firsts`` already.
    again = opened.where("size(times) > 1").withColumn("times", F.slice("times", 2, 1 << 30))
    again = materialize(again.join(numbers, "page").drop("page"))

    frequent = common.select(F.array("number").alias("pages"), "visits")
    found = pages.select("visit", F.array("number").alias("pages"), F.get("firsts", F.lit(0)).alias("end"))
    result = frequent.where("false")
    while True:
        # Without its first page, a frequent sequence is one of those found before.
        rest = F.concat(F.slice("sequence", 2, F.size("sequence")), F.array("number"))
        longer = (
            found.withColumnRenamed("pages", "sequence")
            .join(pages, "visit")
            .where("last > end")
            .withColumn("pages", rest)
            .join(frequent.select("pages"), "pages", "left_semi")
            .withColumn("pages", F.concat("sequence", F.array("number")))
        )
        frequent = materialize(longer.groupBy("pages").agg(F.count("*").alias("visits")).where(F.col("visits") >= needed))
        if frequent.isEmpty():
            break
        result = result.union(frequent)
        # The page's next time is in the slot where the sequence ended so far, or the first of a later slot.
        kept = longer.join(frequent.select("pages"), "pages", "left_semi").withColumn("slot", slot_of(F.col("end")))
        following = F.least(*(F.array_min(F.filter(times, lambda t: t > F.col("end"))) for times in ("times", "firsts")))
        found = materialize(kept.join(again, ["visit", "number", "slot"], "left").select("visit", "pages", following.alias("end")))
    named = result.select("pages", "visits", F.posexplode("pages").alias("place", "number")).join(numbers, "number")
    named = named.groupBy("pages", "visits").agg(F.array_sort(F.collect_list(F.struct("place", "page"))).alias("named"))
    return named.select(F.col("named.page").alias("pages"), "visits")

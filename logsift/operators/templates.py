"""Path templates: one row per kind of page, with ids and other varying parts folded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.skew import join_unique
from logsift.sources.storage import materialize

#: A part of a path with more different values than this is folded.
MAX_VALUES = 50
FOLDED = "*"


def method_and_target(path: Column) -> tuple[Column, Column]:
    """A path's parts before and after its first blank; the target loses its query string.

    Without a blank, all of it is the method.
    """
    blank = F.instr(path, " ")
    method = F.when(blank > 0, F.substring(path, F.lit(1), blank - 1)).otherwise(path)
    return method, F.when(blank > 0, F.substring_index(F.substring(path, blank + 1, F.length(path)), "?", 1)).otherwise("")


def target_templates(targets: DataFrame, max_values: int = MAX_VALUES) -> DataFrame:
    """``target`` and ``template`` of every distinct ``target``.

    Targets are a prefix tree of the segments between slashes. Level by level, if the targets of one
    template so far go on with more than ``max_values`` different segments, these become ``*``, which
    merges their subtrees. A subtree with no more targets than that can't have such a place, so it
    is done at once: only crowded subtrees need another level, and each level is stored.
    """
    ongoing = materialize(targets.select("target").distinct().select("target", F.split("target", "/").alias("segments"), F.lit("").alias("template")))
    level, done = 0, None
    while True:
        ongoing = ongoing.withColumn("next", F.get("segments", F.lit(level)))
        values = ongoing.groupBy("template", "next").agg(F.count("*").alias("targets"))
        # Targets that end here have no next segment, but count for the size of the group as well.
        going_on = F.when(F.col("next").isNotNull(), F.col("targets"))
        groups = materialize(
            values.groupBy("template").agg(F.count("next").alias("values"), F.sum(going_on).alias("targets"), F.sum("targets").alias("rows"))
        )
        stepped = join_unique(ongoing, groups, "template", "rows", groups.agg(F.sum("rows")).first()[0] or 0)
        few = F.col("next").isNull() | (F.col("targets") <= max_values)
        rest = F.concat(F.col("template"), F.array_join(F.transform(F.slice("segments", level + 1, F.lit(1 << 30)), lambda s: F.concat(F.lit("/"), s)), ""))
        segment = F.when(F.col("values") > max_values, F.lit(FOLDED)).otherwise(F.col("next"))
        stepped = materialize(
            stepped.select("target", "segments", few.alias("few"), F.when(few, rest).otherwise(F.concat("template", F.lit("/"), segment)).alias("template"))
        )
        # Every template so far begins with one slash too many, as the first segment does.
        finished = stepped.where("few").select("target", F.substring("template", 2, 1 << 30).alias("template"))
        done = finished if done is None else done.union(finished)
        ongoing, level = stepped.where("not few").drop("few"), level + 1
        if ongoing.isEmpty():
            return done


def path_templates(df: DataFrame, max_values: int = MAX_VALUES) -> DataFrame:
    """``method``, ``template``, ``requests`` and distinct ``paths`` of every kind of page.

    See ``method_and_target`` and ``target_templates``; methods share the templates.
    """
    method, target = method_and_target(F.col("path"))
    counts = materialize(
        df.groupBy("path").agg(F.count("*").alias("requests"))
        .groupBy(method.alias("method"), target.alias("target"))
        .agg(F.sum("requests").alias("requests"), F.count("*").alias("paths"))
    )
    templates = target_templates(counts, max_values)
    times = counts.groupBy("target").agg(F.count("*").alias("rows"))
    return (
        join_unique(counts, materialize(templates.join(times, "target")), "target", "rows", counts.count())
        .groupBy("method", "template")
        .agg(F.sum("requests").alias("requests"), F.sum("paths").alias("paths"))
    )

"""Health of the log feed: lines written late and lines delivered twice.

Both reports key their work on (log_file, line_no) or on the line itself,
never on the file alone, so one enormous file spreads over many tasks, and
both fold repeated copies by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.fields import is_blank, timestamp_of
from logsift.operators.timeseries import wall_seconds

#: Line numbers of one file whose lines are ordered together.
LINES_TOGETHER = 10_000


def late_lines_per_file(lines: DataFrame, files: DataFrame, column: str = "line") -> DataFrame:
    """Per listed log file: non-blank lines, and those stamped before their predecessor.

    A line is late when its wall-clock stamp is earlier than the stamp of
    line ``line_no - 1`` of the same file (both readable). Redelivered
    copies count each time. ``max_late_seconds`` is the largest gap, NULL
    when no line is late.

    Copies are folded to counts first. Each file is then cut into blocks of
    LINES_TOGETHER line numbers, and only a block's last line is repeated in the next
    one, so a line finds its predecessor within its block and no task orders a whole file.
    """
    stamped = lines.where(~is_blank(F.col(column))).select(
        "log_file", "line_no", timestamp_of(F.col(column)).alias("ts")
    )
    counts = stamped.groupBy("log_file", "line_no", "ts").agg(F.count(F.lit(1)).alias("n"))

    def block_of(line_no: Column) -> Column:
        return line_no - F.pmod(line_no, F.lit(LINES_TOGETHER))

    own_block, next_block = block_of(F.col("line_no")), block_of(F.col("line_no") + 1)
    placed = counts.select("*", F.explode(F.array_distinct(F.array(own_block, next_block))).alias("block"))
    line_before = Window.partitionBy("log_file", "block").orderBy("line_no").rangeBetween(-1, -1)
    own = placed.withColumn("prev_ts", F.max("ts").over(line_before)).where(F.col("block").eqNullSafe(own_block))
    late = F.when(F.col("ts") < F.col("prev_ts"), wall_seconds(F.col("prev_ts")) - wall_seconds(F.col("ts")))
    per_file = own.groupBy("log_file").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(late.isNotNull(), F.col("n"))).alias("late_lines"),
        F.max(late).alias("max_late_seconds"),
    )
    return files.select("log_file", "server").join(per_file, "log_file", "left").select(
        "log_file",
        "server",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        F.col("max_late_seconds").cast("bigint").alias("max_late_seconds"),
    )


def redelivered_lines_per_file(lines: DataFrame, files: DataFrame, column: str = "line") -> DataFrame:
    """Per listed log file: delivered rows, distinct (line_no, text) lines, and extra copies.

    Blank lines count like any other delivery. Copies are found by grouping
    on (log_file, line_no, fingerprint of the text), which no file can skew.
    The fingerprint is two independent hashes of the text (xxHash64 and
    Murmur3, 96 bits): shuffling 12 bytes instead of the whole line keeps the
    shuffle small, and two different texts at the same file position would
    have to collide in both hashes to be taken for copies.
    """
    text = F.col(column)
    copies = lines.groupBy(
        "log_file", "line_no", F.xxhash64(text).alias("h64"), F.hash(text).alias("h32")
    ).agg(F.count(F.lit(1)).alias("n"))
    per_file = copies.groupBy("log_file").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )
    return files.select("log_file", "server").join(per_file, "log_file", "left").select(
        "log_file",
        "server",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_lines", F.lit(0))).cast("bigint").alias("redelivered"),
    )

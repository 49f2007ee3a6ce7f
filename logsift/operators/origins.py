"""Where requests come from: the page that linked to them and the program that sent them.

Both reports read the quoted fields that the combined log format has after the size,
so they work on raw lines. Hot values are folded by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.fields import agent_of, content_size_of, host_of, path_of, referrer_of, status_of
from logsift.operators.parse import non_blank


def broken_link_sources(lines: DataFrame, column: str = "line", status: int = 404) -> DataFrame:
    """How often each ``referrer`` led to each ``path`` that was answered with ``status``.

    Lines without a referrer ('-', '' or no such field) name no source and are left out.
    """
    line = F.col(column)
    links = lines.where(status_of(line) == status).select(referrer_of(line).alias("referrer"), path_of(line).alias("path"))
    return links.where(~F.col("referrer").isin("-", "")).groupBy("referrer", "path").agg(F.count("*").alias("count"))


def agent_traffic(lines: DataFrame, column: str = "line") -> DataFrame:
    """Requests, distinct hosts and bytes per user agent, over the non-blank lines.

    Lines without an agent field are one group, NULL.
    """
    line = F.col(column)
    requests = non_blank(lines, column).select(
        agent_of(line).alias("agent"), host_of(line).alias("host"), content_size_of(line).cast("decimal(19,0)").alias("size")
    )
    return requests.groupBy("agent").agg(
        F.count("*").alias("requests"),
        F.count_distinct("host").alias("unique_host"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("decimal(38,0)").alias("bytes"),
    )

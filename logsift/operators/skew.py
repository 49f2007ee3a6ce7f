"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in so many is frequent; fewer keys than this can be.
SHARES = 1000


def join_unique(many: DataFrame, one: DataFrame, key: str, rows: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``many`` to ``one``, which has each ``key`` once; ``how`` is ``inner`` or ``left``.

    The column ``rows`` of ``one`` says how many rows of ``many`` have the key, and ``total`` how
    many there are in all. Frequent keys go to every task, so their rows stay where they are; only
    the others are shuffled. ``rows`` isn't part of the result.
    """
    limit = total / SHARES
    frequent = F.broadcast(one.where(F.col(rows) > limit).drop(rows))
    others = many.join(frequent, key, "left_anti").join(one.where(F.col(rows) <= limit).drop(rows), key, how)
    return many.join(frequent, key).unionByName(others)

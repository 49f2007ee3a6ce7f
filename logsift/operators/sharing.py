"""A request table that outsiders may see: clients under pseudonyms, rare paths left out."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.skew import join_unique

MIN_HOSTS = 5
_BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a string, as 64 hexadecimal digits."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def shareable_requests(df: DataFrame, secret: str, min_hosts: int = MIN_HOSTS) -> DataFrame:
    """The rows of a request table with ``client`` instead of ``host``, and only well-known paths.

    A client is the same for equal hosts and secrets, and can't be traced to its host without
    the secret; host ``''`` stays as it is. A path loses its query string, and is NULL if fewer than
    ``min_hosts`` different hosts (not counting ``''``) asked for it; ``''`` stays as well.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    cut = df.withColumn("path", F.substring_index("path", "?", 1))
    known = cut.groupBy("path", "host").agg(F.count("*").alias("rows")).groupBy("path").agg(
        F.count_if(F.col("host") != "").alias("hosts"), F.sum("rows").alias("rows")
    )
    known = known.where((F.col("hosts") >= min_hosts) | (F.col("path") == "")).select("path", "rows", F.lit(True).alias("known"))
    client = F.when(F.col("host") == "", "").otherwise(keyed_digest(F.col("host"), secret))
    return join_unique(cut, known, "path", "rows", df.count(), "left").select(
        client.alias("client"), "timestamp", F.when(F.col("known"), F.col("path")).alias("path"), "status", "content_size"
    )

"""Shared steps of the corpus operators: whole-text batches and small result tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources.storage import shared_scratch

#: Texts taken from a record batch at a time, so that only their share is held as Python objects.
BLOCK = 256


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` rows, without copying."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A string column as UTF-8 bytes; null becomes empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder, and read from there.

    Later steps then never recompute what is behind it, also not after the loss of an executor.
    """
    spark = df.sparkSession
    path = shared_scratch(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a table folder."""
    return table(spark, root, "documents")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def per_text(df: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``compute`` to the rows' Arrow batches, a block of texts at a time."""
    return df.mapInArrow(lambda batches: compute(blocks(batches)), schema)


def held_out(id_column: str = "doc_id", parts: int = 5) -> F.Column:
    """True for the fifth of the ids that no model may learn from; a null id is held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == 0, F.lit(True))

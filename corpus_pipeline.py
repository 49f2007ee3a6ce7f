"""Prepare a document corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage takes the documents that the stage before it kept. Stage results are written to the
shared checkpoint folder, so a failed run loses at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.decontamination import drop_contaminated
from logsift.llm.encoding import tokenizer_file
from logsift.llm.line_chunks import drop_repeated_chunks
from logsift.llm.packing import pack
from logsift.llm.quality_model import classify_quality
from logsift.llm.queries import BYTE_TOKENIZER
from logsift.llm.simhash import keep_one_of_each
from logsift.llm.tables import documents, stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    hidden = docs.withColumnsRenamed({name: f"own {name}" for name in ("score", "predicted")})  # the classifier's own columns
    scored = classify_quality(hidden, table(spark, sf_dir, "labels"), metadata_column="n_chars")
    return scored.where("predicted = 1").select(*(F.col(f"`{own}`").alias(name) for own, name in zip(hidden.columns, docs.columns)))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut all but the first copy of repeated multi-line passages out of the texts."""
    return drop_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack(docs, tokenizer_file(BYTE_TOKENIZER), capacity=2048, end_id=0)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

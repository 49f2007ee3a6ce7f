"""Quality classifier: a factorisation machine over hashed words and structure statistics.

The score of a text is ``sigmoid(b + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j)``. The pairwise
part is computed in linear time as half of ``|sum x_i v_i|^2 - sum x_i^2 |v_i|^2``. The first
features are structure statistics and numeric metadata; the rest are hashed lower-cased words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.quality_rules import CAPITALS, SYMBOLS
from logsift.llm.tables import blocks, held_out, text_bytes

WORD_BUCKETS = 1 << 15
STATISTICS = 8
#: The most labelled documents that training uses, chosen evenly by a hash of their ids.
TRAINING_ROWS = 8_000


def text_features(text: bytes, metadata: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Sorted feature numbers and their values for one text; ``metadata`` is a size such as a stored length."""
    words = text.lower().split()
    n = len(words)
    codes = np.fromiter(map(crc32, words), dtype=np.int64, count=n)
    chars = len(text)
    statistics = np.array(
        [
            min(3.0, (chars - len(text.translate(None, SYMBOLS))) / (n + 1)),
            min(3.0, text.count(b"!") / (n + 1)),
            (chars - len(text.translate(None, CAPITALS))) / (chars + 10),
            np.count_nonzero(codes[1:] == codes[:-1]) / (n + 1),
            math.log1p(n) / 10,
            min(3.0, chars / (n + 1) / 10),
            math.log1p(text.count(b"\n")) / 10,
            math.log1p(max(0.0, metadata)) / 10,
        ]
    )
    buckets, times = np.unique(codes % WORD_BUCKETS, return_counts=True)
    tf = np.sqrt(times)
    values = tf / max(1.0, math.sqrt(float(tf @ tf)))
    return np.concatenate([np.arange(STATISTICS), buckets + STATISTICS]), np.concatenate([statistics, values])


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margin(self, index: np.ndarray, value: np.ndarray) -> float:
        scaled = value[:, None] * self.factors[index]
        total = scaled.sum(axis=0)
        return float(self.bias + value @ self.linear[index] + 0.5 * (total @ total - (scaled * scaled).sum()))

    def score(self, text: bytes, metadata: float = 0.0) -> float:
        """The probability that a text is good, from 0 to 1."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.margin(*text_features(text, metadata))))))


def fit(
    examples: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 4, epochs: int = 6, rate: float = 0.1, penalty: float = 1e-5
) -> FactorisationMachine:
    """Logistic loss by AdaGrad, one example at a time in a fixed shuffled order.

    Without examples of both labels the model gives every text the share of good ones
    (a half if there are none).
    """
    size = STATISTICS + WORD_BUCKETS
    random = np.random.default_rng(7)
    good = sum(label for *_, label in examples)
    bias = math.log((good + 1) / (len(examples) - good + 1))
    model = FactorisationMachine(bias, np.zeros(size), random.normal(0, 0.01, (size, rank)))
    if not 0 < good < len(examples):
        model.factors[:] = 0
        return model
    seen_linear, seen_factors, seen_bias = np.full(size, 1e-2), np.full((size, rank), 1e-2), 1e-2
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            index, value, label = examples[k]
            slope = 1 / (1 + math.exp(-max(-30.0, min(30.0, model.margin(index, value))))) - label
            own = model.factors[index]
            total = value @ own
            d_linear = slope * value + penalty * model.linear[index]
            d_factors = slope * (value[:, None] * total - (value * value)[:, None] * own) + penalty * own
            seen_linear[index] += d_linear**2
            seen_factors[index] += d_factors**2
            seen_bias += slope**2
            model.linear[index] -= rate * d_linear / np.sqrt(seen_linear[index])
            model.factors[index] -= rate * d_factors / np.sqrt(seen_factors[index])
            model.bias -= rate * slope / math.sqrt(seen_bias)
    return model


def _metadata(docs: DataFrame, column: str | None) -> F.Column:
    return F.coalesce(F.col(column).cast("double"), F.lit(0.0)) if column else F.lit(0.0)


def train(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, metadata_column: str | None = None
) -> FactorisationMachine:
    """Learn from at most ``training_rows`` labelled documents outside the held-out fifth.

    The features of the sample, not its texts, reach the driver. An id labelled twice
    counts once, with its lowest label; null labels and null ids are left out.
    """
    sample = (
        labels.where("quality in (0, 1)")
        .where(~held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            metadata = batch.column("metadata").to_pylist()
            found = [text_features(text, size) for text, size in zip(text_bytes(batch), metadata)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("label"),
                    pa.array([index.astype("<i4").tobytes() for index, _ in found], pa.binary()),
                    pa.array([value.astype("<f4").tobytes() for _, value in found], pa.binary()),
                ],
                ["doc_id", "label", "features", "weights"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (
        docs.select("doc_id", "text", _metadata(docs, metadata_column).alias("metadata"))
        .join(sample, "doc_id")
        .mapInArrow(rows, f"doc_id {kind}, label int, features binary, weights binary")
        .dropDuplicates(["doc_id"])
        .collect()
    )
    found.sort(key=lambda row: row["doc_id"])
    return fit(
        [
            (np.frombuffer(row["features"], "<i4"), np.frombuffer(row["weights"], "<f4").astype(float), row["label"])
            for row in found
        ]
    )


def score_quality(
    docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3, metadata_column: str | None = None
) -> DataFrame:
    """The columns of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 if at least ``threshold``).

    Null texts are scored as empty ones. Columns of those names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size: buckets times rank
    kept = docs.drop("score", "predicted")
    names = [*kept.columns, "score"]
    source = kept.withColumn("__metadata", _metadata(docs, metadata_column))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in blocks(batches):
            sizes = batch.column("__metadata").to_pylist()
            scores = [machine.score(text, size) for text, size in zip(text_bytes(batch), sizes)]
            columns = [batch.column(k) for k, name in enumerate(batch.schema.names) if name != "__metadata"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], names)

    schema = kept.withColumn("score", F.lit(None).cast("double")).schema
    return source.mapInArrow(rows, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    training_rows: int = TRAINING_ROWS,
    metadata_column: str | None = None,
) -> DataFrame:
    """Train on ``labels`` and score every document; see ``train`` and ``score_quality``."""
    model = train(docs, labels, training_rows, metadata_column)
    return score_quality(docs, model, threshold, metadata_column)

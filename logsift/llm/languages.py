"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes one blank, and all n-grams of one to three
characters are hashed to a fixed number of buckets. The model is a matrix of log probabilities, one
row for each language, so its size doesn't depend on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import blocks, held_out, text_bytes

BUCKET_BITS = 16
#: About how many documents of each language training uses, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 4_000
#: Added to the count of every n-gram.
SMOOTHING = 0.1
#: Answer for texts without a letter.
UNDETERMINED = "und"
#: Characters whose n-grams are held at once.
CHARACTERS = 1 << 18

_NO_LETTERS = re.compile(r"[\W\d_]+")


def _buckets(codes: np.ndarray) -> np.ndarray:
    """The buckets of all n-grams of one to three characters; ``codes`` are code points as 32-bit numbers."""
    pairs = codes[:-1] * np.uint32(0x01000193) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x01000193) + codes[2:]
    mixed = np.concatenate([codes, pairs ^ np.uint32(0x5BD1E995), triples ^ np.uint32(0x1B873593)]) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - BUCKET_BITS)


def sparse_rows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The n-grams of all texts as sparse rows: text numbers, where each one's buckets begin, and the buckets.

    A long text comes in several rows, so memory has a bound.
    """
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        codes = np.frombuffer(f" {_NO_LETTERS.sub(' ', text.lower()).strip()} ".encode("utf-32-le", "surrogatepass"), "<u4")
        for start in range(0, len(codes), CHARACTERS):
            numbers.append(number)
            parts.append(_buckets(codes[start : start + CHARACTERS]))
            size += len(parts[-1])
            if size >= 3 * CHARACTERS:
                yield np.array(numbers), np.cumsum([0, *map(len, parts[:-1])]), np.concatenate(parts)
                numbers, parts, size = [], [], 0
    if parts:
        yield np.array(numbers), np.cumsum([0, *map(len, parts[:-1])]), np.concatenate(parts)


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray  # a row for each language, a column for each bucket

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability (of equals, the first name).

        A text without letters, or any text if nothing was learnt, gives ``und`` and 0.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        margins = np.tile(self.prior, (len(texts), 1))
        for numbers, begins, buckets in sparse_rows(texts):
            for k, row in enumerate(self.log_probability):
                np.add.at(margins[:, k], numbers, np.add.reduceat(row[buckets], begins))
        best = margins.argmax(axis=1)
        sure = 1 / np.exp(margins - margins.max(axis=1, keepdims=True)).sum(axis=1)
        known = np.array([any(map(str.isalpha, text)) for text in texts], dtype=bool)
        return [self.languages[k] if known[n] else UNDETERMINED for n, k in enumerate(best)], np.where(known, sure, 0.0)


def _decoded(batch: pa.RecordBatch) -> list[str]:
    return [text.decode("utf-8", "replace") for text in text_bytes(batch)]


def train(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of documents outside the held-out fifth.

    Of each language, about ``training_documents`` whole texts are read (all, if there are
    fewer), so rare languages are learnt as well as common ones. Null texts, languages and ids
    are left out.
    """
    usable = docs.where("text is not null and lang is not null").where(~held_out())
    times = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}  # a row for each language
    languages = sorted(times)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1 << BUCKET_BITS)))
    steps = 1 << 30
    share = F.create_map(*(F.lit(v) for name in languages for v in (name, min(steps, steps * training_documents // times[name] + 1))))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share[F.col("lang")]).select("lang", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << BUCKET_BITS), dtype=np.int64)
        for batch in blocks(batches):
            own = np.array([languages.index(lang) for lang in batch.column("lang").to_pylist()], dtype=np.int64)
            for numbers, begins, buckets in sparse_rows(_decoded(batch)):
                owner = np.repeat(own[numbers], np.diff(np.append(begins, len(buckets))))
                counts += np.bincount((owner << BUCKET_BITS) + buckets, minlength=counts.size).reshape(counts.shape)
        found = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(counts[found])], ["language", "bucket", "times"])

    # At most one row for each language and bucket reaches the driver.
    summed = sample.mapInArrow(rows, "language long, bucket long, times long").groupBy("language", "bucket").agg(F.sum("times").alias("times"))
    table = summed.toArrow()
    counts = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    counts[table["language"].to_numpy(), table["bucket"].to_numpy()] += table["times"].to_numpy()
    documents = np.array([times[name] for name in languages])
    return LanguageModel(languages, np.log(documents / documents.sum()), np.log(counts / counts.sum(axis=1, keepdims=True)))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``, read from its whole ``text`` alone.

    Texts that are null or have no letter get ``und`` with score 0. Repeated rows are judged
    alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages times buckets

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            names, scores = shared.value.predict(_decoded(batch))
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, lang_pred string, score double")


def identify_languages(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Train on ``docs`` and predict every document's language; see ``train`` and ``predict_languages``."""
    return predict_languages(docs, train(docs, training_documents))

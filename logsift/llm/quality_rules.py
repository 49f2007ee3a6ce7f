"""Quality rules whose cutoffs are certified against labelled documents.

Fixed rules reject texts that are very short or mostly repeat themselves. Beyond them, a
document is rejected if its severity (the worst of a few per-word signals of junk) is above
the cutoff of its length band. Cutoffs come from labelled documents by fixed-sequence
testing: in each band candidates are tried from the most lenient down, and a candidate
counts only while an exact binomial test shows that at most ``max_false_rejections`` of good
documents would be lost. The error level is divided among the bands (Bonferroni), so all
bands keep their promise together with probability ``1 - error``. Of a band's certified
cutoffs, the one that best separates the labelled bad from the good is used; a band without
any rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import blocks, stored, text_bytes

#: Least number of words of each length band.
BANDS = {"short": 0, "medium": 100, "long": 400}
#: Candidate cutoffs of the severity, from lenient to strict.
CUTOFFS = [k / 20 for k in range(20, 0, -1)]

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
#: White space and the bytes that continue a UTF-8 character.
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

SIGNALS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_exclamations long, n_capitals long, n_echoes long"
)
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], dtype=np.uint64)


def repeated_window_words(codes: np.ndarray) -> int:
    """Words that lie in a window of eight words found twice or more; ``codes`` numbers the words."""
    n = len(codes) - WINDOW + 1
    if n < 2:
        return 0
    values = codes.astype(np.uint64) + np.uint64(1)
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        hashes += values[k : k + n] * _FACTORS[k]
    in_order = np.sort(hashes)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    # Equal hashes are only candidates: the words themselves decide.
    places = np.flatnonzero(np.isin(hashes, twice))
    windows = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[places]
    _, group, size = np.unique(windows, axis=0, return_inverse=True, return_counts=True)
    starts = places[size[group.ravel()] > 1]
    edges = np.zeros(len(codes) + 1, dtype=np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + WINDOW, 1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_signals(text: bytes) -> tuple[int, ...]:
    """The values of SIGNALS for one text in UTF-8."""
    words = text.split()
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, NOT_COUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(codes),
        text.count(b"!"),
        len(text) - len(text.translate(None, CAPITALS)),
        int(np.count_nonzero(codes[1:] == codes[:-1])),
    )


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The signals of every whole text; a null text counts as one without words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SIGNALS.split(", ")]
        for batch in blocks(batches):
            columns = zip(*map(text_signals, text_bytes(batch, text_column)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), *(pa.array(c, pa.int64()) for c in columns)], [id_column, *names]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(rows, f"`{id_column}` {kind}, {SIGNALS}")


def base_failed() -> F.Column:
    """The fixed rules: fewer than 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def severity() -> F.Column:
    """The worst of symbols, exclamation marks and echoed words per word, and capitals per character."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return F.greatest(
        F.col("n_symbols") / words, F.col("n_exclamations") / words, F.col("n_echoes") / words, F.col("n_capitals") / chars
    )


def band() -> F.Column:
    """The name of the length band of ``n_words``."""
    name = F.lit(next(iter(BANDS)))
    for key, least in list(BANDS.items())[1:]:
        name = F.when(F.col("n_words") >= least, key).otherwise(name)
    return name


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), by the continued fraction of the incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_fraction(b, a, 1 - x)
    return _beta_fraction(a, b, x)


def _beta_fraction(a: float, b: float, x: float) -> float:
    front = math.exp(
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    ) / a
    tiny = 1e-300
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1) or tiny)
    result = d
    for m in range(1, 100_000):
        for term in (
            m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)),
        ):
            d = 1 / (1 + term * d or tiny)
            c = 1 + term / c or tiny
            result *= c * d
        if abs(c * d - 1) < 1e-12:
            break
    return min(1.0, front * result)


def certified_cutoff(good: list[int], bad: list[int], max_false_rejections: float, error: float) -> float | None:
    """The cutoff of one band, or None if none is certified.

    ``good[i]`` and ``bad[i]`` count the labelled documents above ``CUTOFFS[i - 1]``
    and not above the cutoff before it; index 0 holds those above no cutoff.
    """
    all_good, all_bad = sum(good), sum(bad)
    lost = caught = 0
    best, chosen = 0.0, None
    for cutoff, more_good, more_bad in zip(CUTOFFS, good[1:], bad[1:]):
        lost, caught = lost + more_good, caught + more_bad
        if not all_good or binomial_tail(lost, all_good, max_false_rejections) > error:
            break
        gain = caught / max(all_bad, 1) - lost / all_good
        if gain > best:
            best, chosen = gain, cutoff
    return chosen


def certified_cutoffs(
    measured: DataFrame, labels: DataFrame, max_false_rejections: float = 0.05, error: float = 0.05
) -> dict[str, float]:
    """Cutoff by length band, from all labelled documents that pass the fixed rules.

    ``labels`` has doc_id and quality (1 good, 0 bad); an id labelled more than once
    counts once, with its lowest label, and so does one with several documents, with the one
    of the lowest severity. Only one count for each band, label and
    candidate reaches the driver.
    """
    one_each = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    above = F.lit(0)
    for k, cutoff in reversed(list(enumerate(CUTOFFS, 1))):
        above = F.when(F.col("severity") > cutoff, k).otherwise(above)
    counts = (
        measured.where(~base_failed())
        .select("doc_id", band().alias("band"), severity().alias("severity"))
        .join(one_each, "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min(F.struct("severity", "band")).alias("least"))
        .select("quality", "least.*")
        .groupBy("band", "quality", above.alias("place"))
        .count()
        .collect()
    )
    found = {}
    for name in BANDS:
        by_label = [[0] * (len(CUTOFFS) + 1) for _ in range(2)]
        for row in counts:
            if row["band"] == name:
                by_label[row["quality"]][row["place"]] += row["count"]
        cutoff = certified_cutoff(by_label[1], by_label[0], max_false_rejections, error / len(BANDS))
        if cutoff is not None:
            found[name] = cutoff
    return found


def judge_quality(
    docs: DataFrame, labels: DataFrame, max_false_rejections: float = 0.05, error: float = 0.05
) -> DataFrame:
    """Every document with its signals, length band, ``severity``, ``base_failed`` and ``kept``.

    Needs the columns doc_id and text; others are ignored. Null texts and texts
    without words fail the fixed rules. Repeated rows are judged one by one, and an
    empty table gives an empty result.
    """
    measured = stored(measure(docs), "quality-signals")
    cutoff = F.lit(None).cast("double")
    for name, value in certified_cutoffs(measured, labels, max_false_rejections, error).items():
        cutoff = F.when(F.col("band") == name, value).otherwise(cutoff)
    return (
        measured.withColumns({"band": band(), "severity": severity(), "base_failed": base_failed()})
        .withColumn("cutoff", cutoff)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("severity") > F.col("cutoff"), F.lit(False)))
    )

"""Pack documents into training sequences by repeated length patterns.

Only the histogram of lengths matters for a packing, and it is small at any number of
documents. Patterns of two to four lengths that (nearly) fill a sequence are enumerated, and
non-negative least squares finds how often to repeat each one so that together they use up the
histogram. The counts are rounded to what is there, and best fit places the rest, also into
what patterns leave free. A piece finds its place from its length and its rank among the pieces
of that length, so the assignment is one pass over the pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.encoding import text_encoder
from logsift.llm.tables import blocks, stored


def cut(size: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after a first one with the remainder."""
    start, end = 0, size % capacity or min(size, capacity)
    while start < size:
        yield start, end - start
        start, end = end, end + capacity


def encoded_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece, with its writing task and its number among that task's pieces of its length."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer), TaskContext.get().partitionId()
        ends, seen = end_id.to_bytes(4, "little"), [0] * (capacity + 1)
        for batch in blocks(batches):
            found, source = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text) + ends
                for number, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    digest = crc32(ids[4 * start : 4 * (start + length)])
                    found.append((number, start, length, digest, task, seen[length]))
                    source.append(row)
                    seen[length] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(source, pa.int64())), *columns],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, number long"
    )


def length_patterns(lengths: np.ndarray, capacity: int, choices: int = 12) -> np.ndarray:
    """Patterns of two to four of the given lengths; unused places hold 0.

    The last length is always the largest that still fits, and inner ones are spread
    over what fits, so there are at most ``1 + 2 * choices`` patterns for each length.
    """

    def closest(room: np.ndarray) -> np.ndarray:
        place = np.searchsorted(lengths, room, side="right") - 1
        return np.where(place >= 0, lengths[np.maximum(place, 0)], 0)

    zero = np.zeros_like(lengths)
    found = [np.stack([lengths, closest(capacity - lengths), zero, zero], axis=1)]
    for k in range(1, choices + 1):
        second = closest((capacity - lengths) * k // (choices + 1))
        third = closest(capacity - lengths - second)
        found.append(np.stack([lengths, second, third, zero], axis=1))
        third = closest((capacity - lengths - second) // 2)
        found.append(np.stack([lengths, second, third, closest(capacity - lengths - second - third)], axis=1))
    patterns = np.unique(-np.sort(-np.concatenate(found), axis=1), axis=0)
    return patterns[patterns[:, 1] > 0]


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to ``histogram`` (accelerated projected gradient)."""
    used = patterns > 0
    weight = 1 / np.sqrt(np.maximum(histogram, 1.0))  # so that rare lengths count as well
    weight[0] = 0

    def lengths_of(counts: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (counts[:, None] * used).ravel(), minlength=len(histogram))

    # A bound of the largest eigenvalue: the largest row sum of the normal equations.
    ones = np.ones(len(patterns))
    bound = ((weight**2 * lengths_of(ones))[patterns] * used).sum(axis=1).max()
    counts = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        slope = ((weight**2 * (lengths_of(ahead) - histogram))[patterns] * used).sum(axis=1)
        new = np.maximum(0, ahead - slope / bound)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - counts)
        counts, momentum = new, faster
    return counts


@dataclass
class Run:
    """``repeats`` sequences with equal contents: stacks of (length, first rank, copies, offset)."""

    repeats: int
    first: int
    room: int
    stacks: list[tuple[int, int, int, int]] = field(default_factory=list)

    def split(self, repeats: int) -> Run:
        """Cut off all but the first ``repeats`` sequences."""
        rest = Run(self.repeats - repeats, self.first + repeats, self.room)
        rest.stacks = [(size, rank + repeats * copies, copies, at) for size, rank, copies, at in self.stacks]
        self.repeats = repeats
        return rest


class Packing:
    """Places for all pieces of a length histogram (``histogram[k]`` pieces of length ``k``)."""

    def __init__(self, histogram: np.ndarray, capacity: int):
        self.capacity, self.left = capacity, histogram.astype(np.int64).copy()
        self.next_rank, self.sequences = np.zeros(len(histogram), dtype=np.int64), 0
        self.full: list[Run] = []
        self.open: dict[int, list[Run]] = {}
        self.rooms: list[int] = []
        self._repeat_patterns()
        self._best_fit()
        runs = [*self.full, *(run for runs in self.open.values() for run in runs)]
        stacks = sorted((size, rank, copies, at, run.first) for run in runs for size, rank, copies, at in run.stacks)
        self.stacks = np.array(stacks, dtype=np.int64).reshape(-1, 5)

    def _keep(self, run: Run) -> None:
        if not run.room:
            self.full.append(run)
        elif run.repeats:
            if run.room not in self.open:
                self.open[run.room] = []
                insort(self.rooms, run.room)
            self.open[run.room].append(run)

    def _add(self, run: Run, length: int, copies: int) -> None:
        """Put ``copies`` pieces of a length into each sequence of ``run``."""
        run.stacks.append((length, int(self.next_rank[length]), copies, self.capacity - run.room))
        run.room -= length * copies
        self.next_rank[length] += run.repeats * copies
        self.left[length] -= run.repeats * copies

    def _new(self, repeats: int) -> Run:
        self.sequences += repeats
        return Run(repeats, self.sequences - repeats, self.capacity)

    def _repeat_patterns(self) -> None:
        lengths = np.flatnonzero(self.left[: self.capacity])
        if len(lengths) < 2:
            return
        patterns = length_patterns(lengths, self.capacity)
        if not len(patterns):
            return
        counts = repeat_counts(patterns, self.left.astype(float))
        # What rounding takes from one pattern goes to the next; full patterns come first.
        order = np.lexsort((-counts, self.capacity - patterns.sum(axis=1)))
        rounded = np.diff(np.floor(np.cumsum(counts[order]) + 0.5), prepend=0).astype(np.int64)
        for pattern, repeats in zip(patterns[order][rounded > 0].tolist(), rounded[rounded > 0].tolist()):
            sizes = {size: pattern.count(size) for size in pattern if size}
            repeats = min(repeats, *(int(self.left[size]) // copies for size, copies in sizes.items()))
            if repeats > 0:
                run = self._new(repeats)
                for size, copies in sizes.items():
                    self._add(run, size, copies)
                self._keep(run)

    def _best_fit(self) -> None:
        for length in range(len(self.left) - 1, 0, -1):
            while self.left[length]:
                place = bisect_left(self.rooms, length)
                if place == len(self.rooms):
                    copies = min(self.capacity // length, int(self.left[length]))
                    run = self._new(int(self.left[length]) // copies)
                else:
                    room = self.rooms[place]
                    run = self.open[room].pop()
                    if not self.open[room]:
                        del self.open[room], self.rooms[place]
                    copies = min(room // length, int(self.left[length]))
                    if run.repeats * copies > self.left[length]:
                        self._keep(run.split(int(self.left[length]) // copies))
                self._add(run, length, copies)
                self._keep(run)

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks among equals."""
        size, first_rank, copies, offset, first = self.stacks.T
        edges = np.searchsorted(size, np.arange(self.capacity + 2))
        stack = np.empty(len(length), dtype=np.int64)
        for value in np.unique(length):
            a, b = edges[value], edges[value + 1]
            own = length == value
            stack[own] = a + np.searchsorted(first_rank[a:b], rank[own], side="right") - 1
        inside = rank - first_rank[stack]
        return first[stack] + inside // copies[stack], offset[stack] + inside % copies[stack] * length


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    ``docs`` has doc_id and text (null counts as empty); ``tokenizer`` is a tokenizer's
    JSON. A document is its ids and ``end_id``. Only one with more than ``capacity`` ids is
    cut. Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Repeated
    rows are packed each by itself; an empty table gives an empty result.
    """
    pieces = stored(encoded_pieces(docs, tokenizer, capacity, end_id), "pieces")
    by_task = pieces.groupBy("task", "length").count()
    histogram = np.zeros(capacity + 1)
    for row in by_task.groupBy("length").agg(F.sum("count").alias("count")).collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["count"]
    shared = pieces.sparkSession.sparkContext.broadcast(Packing(histogram, capacity))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    ranked = pieces.join(by_task.withColumn("before", before).drop("count"), ["task", "length"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = shared.value.places(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("rank")).mapInArrow(
        rows, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )

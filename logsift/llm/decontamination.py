"""Find documents that contain benchmark passages, by greedy string tiling.

Documents and benchmark items are joined on shared five-word seeds. Then the longest runs of
words that both still have unmarked are found with Karp-Rabin hashes and marked, again and
again until no run of five words is left. The share of an item's words that lie in such tiles
is its coverage. Order doesn't matter to it, so passages whose sentences were shuffled count too.
Where long tiles show that a document has part of an item, tiles of two or more words near them
are added, since short sentences may have moved as well.

The benchmark is the smaller side: it is cut into blocks of bounded size, and each block is
sent to the tasks that read the documents. Documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import blocks, stored

SEED_WORDS = 5
COVERAGE = 0.8
#: Fewest words of the tiles that are added near long ones, and the share of an item that long ones must cover first.
SHORT_TILE = 2
ANCHORED = 0.3
#: UTF-8 bytes of item texts in a block, on average.
BLOCK_BYTES = 16_000_000

#: Thai to Khmer, kana and CJK: scripts without blanks between words, where each character counts as one.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
words_of = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+").findall

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1] + [base] * (count - 1), dtype=np.uint64)) if count else np.zeros(0, np.uint64)


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``length`` codes."""
    n = len(codes) - length + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + 2).astype(np.uint64) * _powers(_FACTOR, len(codes)), out=sums[1:])
    return (sums[length:] - sums[:n]) * _powers(_INVERSE, n)


def _free_windows(free: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows of ``length`` words of which none is marked."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[length:] == taken[:-length])


def _common_runs(item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Starts in the item and the text of unmarked runs of ``length`` words that are the same in both.

    By place in the text, then in the item; runs that were marked meanwhile are passed over.
    """
    own, other = _free_windows(free_item, length), _free_windows(free_text, length)
    if not len(own) or not len(other):
        return
    own_hashes, other_hashes = window_hashes(item, length)[own], window_hashes(text, length)[other]
    order = np.argsort(own_hashes, kind="stable")
    own, own_hashes = own[order], own_hashes[order]
    first = np.searchsorted(own_hashes, other_hashes)
    found = own_hashes[np.minimum(first, len(own) - 1)] == other_hashes
    tried: dict[int, int] = {}
    for b, group in zip(other[found].tolist(), first[found].tolist()):
        if not free_text[b] or not free_text[b + length - 1]:
            continue
        k = tried.get(group, group)
        while k < len(own) and own_hashes[k] == own_hashes[group] and not (free_item[own[k]] and free_item[own[k] + length - 1]):
            k += 1
        tried[group] = k
        if k < len(own) and own_hashes[k] == own_hashes[group] and np.array_equal(item[own[k] : own[k] + length], text[b : b + length]):
            yield int(own[k]), b


def tiles(
    item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS, marked: list[tuple[int, int, int]] | None = None
) -> list[tuple[int, int, int]]:
    """Start in the item, start in the text and length of each tile, longest first; words of ``marked`` tiles stay out.

    Negative words of the text match nothing.
    """
    free_item, free_text = np.ones(len(item), bool), text >= 0

    def mark(a: int, b: int, length: int) -> None:
        free_item[a : a + length] = free_text[b : b + length] = False

    for tile in marked or []:
        mark(*tile)
    found, most = [], min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most  # a common run of some length has runs of all shorter ones
        while low < high:
            middle = (low + high + 1) // 2 if low >= least else least
            if next(_common_runs(item, text, free_item, free_text, middle), None):
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        for a, b in _common_runs(item, text, free_item, free_text, low):
            mark(a, b, low)
            found.append((a, b, low))
        most = low - 1
    return found


@dataclass
class Benchmark:
    """A block of items with the index of their seeds."""

    ids: list[int]
    code: dict[str, int]
    items: list[np.ndarray]
    seeds: np.ndarray  # sorted hashes
    seed_item: np.ndarray
    seed_start: np.ndarray
    short: list[int]  # numbers of the items that are shorter than a seed

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Benchmark:
        code: dict[str, int] = {}
        ids, items = [], []
        for item_id, text in rows:
            words = words_of(text.lower())
            if words:
                ids.append(item_id)
                items.append(np.array([code.setdefault(w, len(code)) for w in words], dtype=np.int64))
        hashes = [window_hashes(item, SEED_WORDS) for item in items]
        joined = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(joined, kind="stable")
        owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes]).astype(np.int64)
        start = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(h)) for h in hashes)]).astype(np.int64)
        short = [k for k, item in enumerate(items) if len(item) < SEED_WORDS]
        return cls(ids, code, items, joined[order], owner[order], start[order], short)

    def matches(self, text: str, coverage: float = COVERAGE) -> Iterator[tuple[int, float, list[tuple[int, int, int]]]]:
        """Item id, coverage and tiles (their starts and length in words) of each item found in a text."""
        words = words_of(text.lower())
        codes = np.fromiter(map(self.code.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        for number in self.short:
            item = self.items[number]
            whole = next(_common_runs(item, codes, item >= 0, codes >= 0, len(item)), None)
            if whole:
                yield self.ids[number], 1.0, [(*whole, len(item))]
        known = _free_windows(codes >= 0, SEED_WORDS) if len(codes) >= SEED_WORDS else codes[:0]
        if not len(known) or not len(self.seeds):
            return
        hashes = window_hashes(codes, SEED_WORDS)[known]
        distinct = np.unique(hashes)
        first = np.searchsorted(self.seeds, distinct, side="left")
        times = np.searchsorted(self.seeds, distinct, side="right") - first
        shared = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())  # their places in the index
        owners = self.seed_item[shared]
        for number in np.unique(owners).tolist():
            item = self.items[number]
            seeds = shared[owners == number]
            if _spread(self.seed_start[seeds], len(item)).sum() < min(coverage, ANCHORED) * len(item):
                continue  # long tiles can't cover more than the seeds do
            # Only the words under seeds can be in a long tile.
            near = _spread(known[np.isin(hashes, self.seeds[seeds])], len(codes))
            found = _tiles_within(item, codes, near, SEED_WORDS, [])
            share = sum(length for *_, length in found) / len(item)
            if ANCHORED <= share < coverage:
                around = np.zeros(len(codes), dtype=bool)
                for _, b, length in found:
                    around[max(0, b - len(item)) : b + length + len(item)] = True
                found += _tiles_within(item, codes, around, SHORT_TILE, found)
                share = sum(length for *_, length in found) / len(item)
            if share >= coverage:
                yield self.ids[number], share, found


def _tiles_within(
    item: np.ndarray, codes: np.ndarray, part: np.ndarray, least: int, marked: list[tuple[int, int, int]]
) -> list[tuple[int, int, int]]:
    """``tiles`` of the marked part of a text, with their places in the whole text."""
    kept = np.flatnonzero(part | np.roll(part, 1))  # one break stays between the part's runs
    new_place = np.cumsum(part | np.roll(part, 1)) - 1
    found = tiles(item, np.where(part, codes, -1)[kept], least, [(a, int(new_place[b]), length) for a, b, length in marked])
    return [(a, int(kept[b]), length) for a, b, length in found]


def _spread(starts: np.ndarray, size: int) -> np.ndarray:
    """The words that seeds with these starts lie on."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + SEED_WORDS, 1)
    return np.cumsum(edges[:-1]) > 0


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Broadcast[Benchmark]]:
    """The items (item_id, text) in blocks of about BLOCK_BYTES, each sent to the executors in turn."""
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark.of([(r["item_id"], r["text"]) for r in rows]))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each item that a document covers enough of.

    Texts are compared as lower-cased words of letters, digits and underscores. Null
    texts match nothing, nor do items without a word; items of fewer than five words are found
    where all their words stand together. In scripts without blanks, each character counts as a word.
    Repeated rows are reported each by itself; other columns are ignored.
    """
    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_kind}, item_id long, coverage double, tiles array<struct<item_word:int,text_word:int,words:int>>"
    tile = pa.struct([("item_word", pa.int32()), ("text_word", pa.int32()), ("words", pa.int32())])
    found = docs.sparkSession.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark):

        def rows(batches: Iterator[pa.RecordBatch], block: Broadcast[Benchmark] = block) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                hits = [(k, *hit) for k, text in enumerate(batch.column("text").to_pylist()) if text for hit in block.value.matches(text, coverage)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([hit[0] for hit in hits], pa.int64())),
                        pa.array([hit[1] for hit in hits], pa.int64()),
                        pa.array([hit[2] for hit in hits], pa.float64()),
                        pa.array([[dict(zip(tile.names, t)) for t in hit[3]] for hit in hits], pa.list_(tile)),
                    ],
                    ["doc_id", "item_id", "coverage", "tiles"],
                )

        found = found.union(docs.select("doc_id", "text").mapInArrow(rows, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the rows in which ``find_benchmark_passages`` finds an item.

    If the benchmark has several blocks, the rest is stored after each, so that no task holds more than one.
    """
    last = None
    for block in benchmark_blocks(benchmark):
        if last:
            docs = stored(docs, "without-benchmark")
            last.unpersist()

        def rows(batches: Iterator[pa.RecordBatch], block: Broadcast[Benchmark] = block) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                texts = batch.column("text").to_pylist()
                yield batch.filter(pa.array([not text or not any(block.value.matches(text, coverage)) for text in texts], pa.bool_()))

        docs, last = docs.mapInArrow(rows, docs.schema), block
    return docs

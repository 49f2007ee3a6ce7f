"""Find stretches of text that repeat themselves word by word, as loops of a generator or a crawler do.

A run is a stretch of words with a period: words that far apart are identical. Runs are found by
internal pattern matching. Texts are cut into overlapping blocks of 1, 2, 4, ... words. For each
block, the next place where its words stand again is looked up within one block length behind it.
In a run that place is exactly one period away, for every block in turn, so blocks whose next places
form a progression give the run and its period; its ends lie less than half a block further out.

A suffix array holds all places with the same words side by side, and the next place is a range
successor query in a wavelet tree over it. The tree's levels are built one after another while all
queries descend together, so memory grows with the number of words alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import blocks, text_bytes

MIN_WORDS = 6
#: Fewest repetitions of a run's period. Blocks are sure to find runs of four or more.
MIN_REPEATS = 4
#: Words that are searched together; a longer text is searched by itself.
WORDS_TOGETHER = 1 << 16


def _sorted_blocks(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and the blocks that occur again: rows of start, length, and first and last place in the array.

    Suffixes are told apart by as many words as the longest block has. Blocks of ``m`` words start at each ``m / 2``.
    """
    n = len(codes)
    counts = np.bincount(codes)
    rank = (np.cumsum(counts) - counts)[codes]  # the number of suffixes that sort before all with the same first words
    size = counts[codes]
    found, length = [], 1
    while True:
        starts = np.arange(0, n, max(1, length // 2))
        starts = starts[size[starts] > 1]
        found.append(np.stack([starts, np.full(len(starts), length), rank[starts], rank[starts] + size[starts]]))
        open_groups = np.flatnonzero(size > 1)
        if length >= longest or not len(open_groups):
            return np.argsort(rank, kind="stable"), np.concatenate(found, axis=1)
        # Sort each group of equal beginnings by the words that follow them.
        key = rank[open_groups] * (n + 1) + np.where(open_groups + length < n, rank[np.minimum(open_groups + length, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        members, key = open_groups[order], key[order]
        place = np.arange(len(members))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        new_group = np.concatenate([[True], rank[members[1:]] != rank[members[:-1]]])
        first, group = place[new], place[new_group][np.cumsum(new_group) - 1]
        own = np.cumsum(new) - 1
        rank[members] += first[own] - group
        size[members] = np.diff(np.append(first, len(members)))[own]
        length *= 2


def range_successors(values: np.ndarray, first: np.ndarray, last: np.ndarray, above: np.ndarray) -> np.ndarray:
    """For each query, the smallest of ``values[first:last]`` that is greater than ``above``; -1 if there is none.

    ``values`` are the numbers from 0 to n - 1 in any order.
    """
    bits = range(max(1, len(values).bit_length()) - 1, -1, -1)

    def levels() -> Iterator[tuple[int, np.ndarray, int]]:
        """Bit, zeros before each place, and zeros in all, from the highest bit down."""
        now = values
        for bit in bits:
            ones = (now >> bit & 1).astype(bool)
            zeros = np.zeros(len(now) + 1, dtype=np.int32)
            np.cumsum(~ones, out=zeros[1:])
            yield bit, zeros, int(zeros[-1])
            now = np.concatenate([now[~ones], now[ones]])

    values, first, last, above = (column.astype(np.int32) for column in (values, first, last, above))
    begin, end, smaller = first, last, np.zeros(len(first), dtype=np.int32)
    for bit, zeros, total in levels():  # how many values are not above the bound
        to_ones = (above + 1 >> bit & 1).astype(bool)
        zero_begin, zero_end = zeros[begin], zeros[end]
        smaller += np.where(to_ones, zero_end - zero_begin, 0)
        begin = np.where(to_ones, total + begin - zero_begin, zero_begin)
        end = np.where(to_ones, total + end - zero_end, zero_end)
    answered = np.flatnonzero(smaller < last - first)
    begin, end, rest = first[answered], last[answered], smaller[answered]
    value = np.zeros(len(answered), dtype=np.int32)
    for bit, zeros, total in levels():  # the value that has so many below it
        zero_begin, zero_end = zeros[begin], zeros[end]
        to_ones = rest >= zero_end - zero_begin
        rest = np.where(to_ones, rest - (zero_end - zero_begin), rest)
        value |= to_ones.astype(np.int32) << np.int32(bit)
        begin = np.where(to_ones, total + begin - zero_begin, zero_begin)
        end = np.where(to_ones, total + end - zero_end, zero_end)
    result = np.full(len(first), -1, dtype=np.int64)
    result[answered] = value
    return result


def _equal_words(codes: np.ndarray, places: np.ndarray, step: int, period: np.ndarray, most: int) -> np.ndarray:
    """How many words from each place on, in steps of 1 or -1, equal the word one period later; ``most`` are compared."""
    at = places[:, None] + step * np.arange(most)
    other = at + period[:, None]
    inside = (at >= 0) & (other < len(codes))
    same = inside & (codes[np.where(inside, at, 0)] == codes[np.where(inside, other, 0)])
    return np.argmin(np.concatenate([same, np.zeros((len(places), 1), dtype=bool)], axis=1), axis=1)


def runs_of(codes: np.ndarray, longest_text: int, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of start, length and period of all runs, by start, then period.

    ``codes`` are numbers from 0 on that stand for words; ``longest_text`` bounds the length of a run.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"min_repeats must be {MIN_REPEATS} or more")
    if not len(codes):
        return np.zeros((0, 3), dtype=np.int64)
    suffixes, (start, length, first, last) = _sorted_blocks(codes, max(1, longest_text // min_repeats))
    period = range_successors(suffixes, first, last, start) - start
    near = (period <= length) & (2 * period > length)  # shorter periods are found by shorter blocks
    start, length, period = start[near], length[near], period[near]
    step = np.maximum(1, length // 2)
    follows = (length[1:] == length[:-1]) & (period[1:] == period[:-1]) & (start[1:] == start[:-1] + step[:-1])
    head = np.flatnonzero(np.concatenate([[True], ~follows])[: len(start)])
    tail = np.append(head[1:], len(start)) - 1
    found = []
    for m in np.unique(length):
        own = length[head] == m
        begin, q = start[head[own]], period[head[own]]
        end = start[tail[own]] + m + q
        reach = max(1, int(m) // 2)
        possible = end - begin + 2 * (reach - 1) >= np.maximum(min_words, min_repeats * q)
        begin, end, q = begin[possible], end[possible], q[possible]
        if reach > 1:
            begin = begin - _equal_words(codes, begin - 1, -1, q, reach)
            end = end + _equal_words(codes, end - q, 1, q, reach)
        found.append(np.stack([begin, end - begin, q], axis=1))
    runs = np.concatenate([np.zeros((0, 3), dtype=np.int64), *found])
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_in_texts(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[np.ndarray]:
    """``runs_of`` each text, given as its words; all texts are searched at once."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    codes = np.empty(int(sizes.sum()) + len(texts), dtype=np.int64)
    for begin, words in zip(begins, texts):
        codes[begin : begin + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    codes[begins + sizes] = len(number) + np.arange(len(texts))  # an end mark that occurs nowhere else
    runs = runs_of(codes, int(sizes.max(initial=0)), min_words, min_repeats)
    cuts = np.searchsorted(runs[:, 0], begins)
    return [part - [begin, 0, 0] for part, begin in zip(np.split(runs, cuts[1:]), begins)] if texts else []


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, each run cut down to its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(edges, runs[:, 0] + runs[:, 1], 1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def _together(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """The texts' words, in groups of about WORDS_TOGETHER."""
    group, size = [], 0
    for text in texts:
        words = text.split()
        if group and size + len(words) > WORDS_TOGETHER:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def find_word_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs``.

    ``runs`` lists (start, length, period) in words, from word 0, of each stretch that has
    ``min_words`` words and ``min_repeats`` (4 or more) times its smallest period, and that no
    neighbouring word extends. ``collapsed`` is the text's words joined by blanks, without what
    follows the first period of a run. Words are separated by ASCII white space and compared
    exactly. Null and empty texts have no runs and an empty ``collapsed``; repeated rows are
    searched each by itself; other columns are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            done = 0
            for texts in _together(text_bytes(batch)):
                runs = runs_in_texts(texts, min_words, min_repeats)
                joined = np.concatenate(runs)
                items = pa.StructArray.from_arrays([pa.array(joined[:, k]) for k in range(3)], fields=list(run))
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                collapsed = pa.array(map(_without_repeats, texts, runs), pa.binary()).cast(pa.string(), safe=False)
                ids = batch.column("doc_id").slice(done, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, items), collapsed], ["doc_id", "runs", "collapsed"])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """One row for each of ``find_word_runs``: the number of runs, the most repetitive one, and digests of all of them.

    The most repetitive run has the greatest length for its period (of equals, the first one, then
    the one with the smallest period). ``exponent_milli`` is that ratio in thousandths, rounded down.
    """

    def better(best: F.Column, run: F.Column) -> F.Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    nothing = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", F.reduce("runs", nothing, better)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

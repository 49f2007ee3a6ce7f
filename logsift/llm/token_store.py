"""Token ids as directly addressable codes.

An id is split into chunks of a few bits, lowest first. Level 0 holds the first chunk of every
id, level 1 the second chunk of those ids that need one, and so on. A bitmap beside each level
marks the ids that continue, and a rank directory counts the marks before every block of
bits. The id at any position is read by one rank step for each level it reaches; nothing is
decoded on the way.

A store is a Parquet folder of segments. A segment holds whole documents in ascending order
of doc_id, and its levels, bitmaps and directories are binary columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.encoding import text_encoder
from logsift.llm.tables import blocks

#: Bits of the chunks, lowest first; together they must hold every id.
WIDTHS = (10, 3, 3)
#: Bits of a bitmap between two entries of its rank directory.
RANK_BLOCK = 512
#: Ids after which a segment ends with the document at hand.
SEGMENT_IDS = 1 << 18


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """``width`` bits of each value, lowest first, without gaps; padded so that any chunk can be read at once."""
    bits = (values[:, None] >> np.arange(width, dtype=values.dtype)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() + bytes(8)


def _unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little")
    return bits.reshape(count, width) @ (1 << np.arange(width, dtype=np.uint32))


def encode_levels(ids: np.ndarray, widths: tuple[int, ...] = WIDTHS) -> list[dict[str, bytes]]:
    """The levels of a run of ids: ``chunks``, and but for the last level ``marks`` and ``ranks``."""
    if len(ids) and int(ids.max()) >> sum(widths):
        raise ValueError(f"an id needs more than {sum(widths)} bits")
    rest, levels = ids.astype(np.uint32), []
    for level, width in enumerate(widths):
        found = {"chunks": _pack_bits(rest & np.uint32((1 << width) - 1), width)}
        rest = rest >> np.uint32(width)
        if level < len(widths) - 1:
            more = rest > 0
            blocks_of = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.int64) if len(more) else more
            found["marks"] = np.packbits(more, bitorder="little").tobytes()
            found["ranks"] = (np.cumsum(blocks_of) - blocks_of).astype("<u4").tobytes()
            rest = rest[more]
        levels.append(found)
    return levels


def decode_levels(levels: list[dict[str, bytes]], count: int, widths: tuple[int, ...] = WIDTHS) -> np.ndarray:
    """All ids of a segment."""
    ids, places, shift = np.zeros(count, dtype=np.uint32), np.arange(count), 0
    for level, width in zip(levels, widths):
        ids[places] |= _unpack_bits(level["chunks"], width, len(places)).astype(np.uint32) << np.uint32(shift)
        shift += width
        if "marks" in level:
            marks = np.unpackbits(np.frombuffer(level["marks"], np.uint8), count=len(places), bitorder="little")
            places = places[marks.view(bool)]
    return ids


def id_at(levels: list[dict[str, bytes]], place: int, widths: tuple[int, ...] = WIDTHS) -> int:
    """The id at one position, read from a few bytes of each level."""
    value = shift = 0
    for level, width in zip(levels, widths):
        first = place * width
        window = int.from_bytes(level["chunks"][first // 8 : first // 8 + 8], "little")
        value |= (window >> first % 8 & (1 << width) - 1) << shift
        shift += width
        marks = level.get("marks")
        if marks is None or not marks[place // 8] >> place % 8 & 1:
            return value
        block = place // RANK_BLOCK
        before = int.from_bytes(marks[block * RANK_BLOCK // 8 : place // 8 + 1], "little")
        before &= (1 << place - block * RANK_BLOCK) - 1
        place = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
    return value


def _level_columns(widths: tuple[int, ...]) -> list[str]:
    """Names of the binary columns: chunks_0, marks_0, ranks_0, chunks_1, ..."""
    last = len(widths) - 1
    return [f"{part}_{k}" for k in range(len(widths)) for part in ("chunks", "marks", "ranks") if part == "chunks" or k < last]


def segment_levels(row: dict[str, bytes], widths: tuple[int, ...] = WIDTHS) -> list[dict[str, bytes]]:
    """The levels in the columns of one stored segment."""
    levels: list[dict[str, bytes]] = [{} for _ in widths]
    for name in _level_columns(widths):
        part, _, level = name.partition("_")
        levels[int(level)][part] = row[name]
    return levels


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, widths: tuple[int, ...] = WIDTHS) -> None:
    """Encode every whole text and write the store to the new folder ``path``.

    ``docs`` has doc_id and text; other columns are ignored. Each document is its ids
    and ``end_id``; a null text has only the latter. Documents are stored in ascending
    order of doc_id, null ids first, and documents that share an id by a hash of their text.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        names = ["part", "segment", "start_in_part", "doc_ids", "lengths", *_level_columns(widths)]
        part, segment, start, doc_ids, texts, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def finished() -> pa.RecordBatch:
            levels = encode_levels(np.frombuffer(b"".join(texts), "<u4"), widths)
            data = [levels[int(name.rpartition("_")[2])][name.partition("_")[0]] for name in names[5:]]
            row = [part, segment, start, doc_ids, [len(ids) // 4 for ids in texts], *data]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * len(data)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names)

        for batch in blocks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text) + ends
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield finished()
                    segment, start, doc_ids, texts, size = segment + 1, start + size, [], [], 0
        if texts:
            yield finished()

    data = ", ".join(f"{name} binary" for name in _level_columns(widths))
    # The hash spreads an id that very many rows share.
    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    ordered.mapInArrow(
        rows, f"part int, segment int, start_in_part long, doc_ids array<long>, lengths array<long>, {data}"
    ).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 32 bits each)."""
    segments = spark.read.parquet(path)
    sizes = segments.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    totals = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = totals.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            row = batch.to_pylist()[0]
            data = decode_levels(segment_levels(row, widths), sum(row["lengths"]), widths).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            for k in range(0, len(ends), 256):
                own = [data[a:b].tobytes() for a, b in zip(starts[k : k + 256], ends[k : k + 256])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"][k : k + 256], pa.int64()),
                        pa.array(starts[k : k + 256] + row["start_in_part"] + row["before"], pa.int64()),
                        pa.array(own, pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    # One small row for each writing task, so the segments are read where they are.
    return segments.join(F.broadcast(before), "part").mapInArrow(rows, "doc_id long, start long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of the rows of ``read_tokens``."""
    return tokens.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

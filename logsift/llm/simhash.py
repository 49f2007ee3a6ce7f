"""Near-duplicate groups by SimHash, with pigeonring filtering of candidates.

Fingerprints of 64 bits are cut into a ring of segments. If two of them differ in at most
``d`` bits, then from some segment on, every chain of ``k`` consecutive segments starting
there differs in at most ``k * d / segments`` bits. The first chains have a budget below one
bit, so they must be equal: they are the join key. The longer chains prune the candidates,
and the last one, the whole ring, is the full check.

Equal fingerprints are folded before anything is joined. A key that very many different
fingerprints share is settled without pairing them: two fingerprints at most two bits apart
have a common neighbour one bit from both, and at most 65 fingerprints can share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logsift.llm.components import connected_components
from logsift.llm.tables import blocks, stored, text_bytes

BITS = 64
SEGMENTS = 5
#: Fingerprints that share a key are paired up to this many, and linked through neighbours beyond.
PAIRED = 64


def text_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of the lower-cased text's word shingles, as an unsigned number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    hashes = np.array(
        [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1 :] or ends[-1:])],
        dtype="<u8",
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), 4096):  # the bits of a long text never lie in memory together
        part = hashes[k : k + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (64 bits as a long) of every whole text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = np.array([text_fingerprint(text, shingle_words) for text in text_bytes(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))], ["doc_id", "text_hash", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(rows, f"doc_id {kind}, text_hash long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def ring_masks(segments: int = SEGMENTS) -> list[list[int]]:
    """``[start][k - 1]``: the bits of the chain of ``k`` segments from ``start`` on, as signed longs."""
    edges = [round(BITS * k / segments) for k in range(segments + 1)]
    single = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(segments)]
    return [
        [_signed(bits) for bits in accumulate((single[(start + k) % segments] for k in range(segments)), int.__or__)]
        for start in range(segments)
    ]


def similar_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` (0 to 2) apart.

    ``distinct`` has one row for each ``fingerprint``. Not every such pair is listed:
    crowded keys give links through a common neighbour instead.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = ring_masks()
    equal = max(k for k in range(1, SEGMENTS) if k * max_bits < SEGMENTS)
    fingerprint = F.col("fingerprint")
    keys = distinct.select(
        "fingerprint",
        F.explode(
            F.array(*(F.struct(F.lit(k).alias("start"), fingerprint.bitwiseAND(F.lit(m[equal - 1])).alias("key")) for k, m in enumerate(masks)))
        ).alias("chain"),
    ).select("fingerprint", "chain.*")
    crowded = keys.groupBy("start", "key").count().where(F.col("count") > PAIRED).select("start", "key")
    crowded = stored(crowded, "crowded-keys")

    few = keys.join(crowded, ["start", "key"], "left_anti")
    other = few.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    in_budget = F.lit(False)
    for start, chains in enumerate(masks):
        budgets = [
            F.bit_count(differing.bitwiseAND(F.lit(mask))) <= k * max_bits // SEGMENTS
            for k, mask in enumerate(chains, 1)
            if k > equal
        ]
        chain = F.lit(True)
        for budget in budgets:
            chain = chain & budget
        in_budget = F.when(F.col("start") == start, chain).otherwise(in_budget)
    pairs = (
        few.withColumnRenamed("fingerprint", "a").join(other, ["start", "key"]).where("a < b").where(in_budget)
    ).select("a", "b")

    # All fingerprints within one bit of a centre: at most 65, and within two bits of each other.
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << k)) for k in range(BITS)))
    around = (
        keys.join(crowded, ["start", "key"], "left_semi")
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(flips).alias("flip"))
        .groupBy(fingerprint.bitwiseXOR(F.col("flip")).alias("centre"))
        .agg(F.collect_set("fingerprint").alias("near"))
        .where(F.size("near") > 1)
    )
    if max_bits == 2:
        hub = F.array_min("near")
    else:
        hub = F.when(F.array_contains("near", F.col("centre")) & F.lit(max_bits == 1), F.col("centre"))
    through = around.select(hub.alias("a"), F.explode("near").alias("b")).where("a != b")
    return pairs.union(through)


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, ``first`` (its first document: without an id last, then by id and text hash) and ``root``, its group."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    groups = stored(prints.groupBy("fingerprint").agg(first.alias("first")), "fingerprint-groups")
    roots = connected_components(similar_fingerprints(groups.select("fingerprint"), max_bits))
    return groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links lead to, the row's own included
    (null only if no row of the component has an id). Null and empty texts, and texts of
    white space, have fingerprint 0 and are linked like any other. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    rooted = _rooted(prints, max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    component = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest doc_id.

    A row without an id stays only if none of its group has one. Of documents that share an id, the
    one with the smallest text hash stays, and of rows that repeat both, any one.
    """
    first = _rooted(stored(fingerprints(docs, shingle_words), "fingerprints"), max_bits).groupBy("root").agg(F.min("first").alias("first"))
    staying = first.select(F.col("first.doc_id").alias("__id"), F.col("first.text_hash").alias("__hash"))
    hashed = docs.withColumn("__text", F.xxhash64("text"))
    rows = hashed.join(staying, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash")), "left_semi")
    return rows.dropDuplicates(["doc_id", "__text"]).select(docs.columns)

"""The prefix tree of conversations: which openings they share, and what training on each only once saves.

Every turn gets a fixed-width id, so a conversation is a string of bytes. Tasks insert theirs into
adaptive radix trees: inner nodes grow from 4 to 16, 48 and 256 places as children come, and chains
without a branch are kept as one path. Bytes inside a turn mean nothing, so only depths at a turn's
end count as nodes. Parts of the same node in different trees are summed by the node's own id.

A node's turns are known by its smallest member, and each conversation is the smallest member of its
last nodes from some depth on. Sums over subtrees are therefore taken over conversations as well,
in a second pass through such trees: no task ever needs a whole subtree.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import blocks, stored

#: Bytes of a turn's id and of a node's.
WIDTH = 16
#: Conversations that share a tree.
TOGETHER = 8192
#: Parents with more than this share of all nodes as children are sent to every task; there are fewer than one in the share.
FREQUENT_PARENT = 1 / 1000
#: Conversation ids that are joined to one piece of text for a digest.
IDS_IN_PIECE = 1 << 16


class SortedPlaces:
    """Children by their first byte in ascending order, for up to ``room`` of them."""

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.children = room, bytearray(), []

    def get(self, byte: int) -> Node | None:
        place = self.bytes.find(byte)
        return None if place < 0 else self.children[place]

    def put(self, byte: int, child: Node) -> SortedPlaces | IndexedPlaces:
        place = self.bytes.find(byte)
        if place >= 0:
            self.children[place] = child
            return self
        if len(self.children) == self.room:
            larger = SortedPlaces(16) if self.room == 4 else IndexedPlaces()
            for own, node in zip(self.bytes, self.children):
                larger = larger.put(own, node)
            return larger.put(byte, child)
        place = bisect(self.bytes, byte)
        self.bytes.insert(place, byte)
        self.children.insert(place, child)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.children)


class IndexedPlaces:
    """Up to 48 children behind an index of all bytes."""

    def __init__(self):
        self.index, self.children = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        place = self.index[byte]
        return self.children[place - 1] if place else None

    def put(self, byte: int, child: Node) -> IndexedPlaces | DirectPlaces:
        place = self.index[byte]
        if place:
            self.children[place - 1] = child
        elif len(self.children) < 48:
            self.children.append(child)
            self.index[byte] = len(self.children)
        else:
            larger = DirectPlaces()
            for own, place in enumerate(self.index):
                if place:
                    larger.put(own, self.children[place - 1])
            return larger.put(byte, child)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.children[place - 1] for place in self.index if place)


class DirectPlaces:
    """A place for every byte."""

    def __init__(self):
        self.children: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.children[byte]

    def put(self, byte: int, child: Node) -> DirectPlaces:
        self.children[byte] = child
        return self

    def __iter__(self) -> Iterator[Node]:
        return (child for child in self.children if child)


@dataclass(slots=True)
class Node:
    """The bytes from its parent to this node, the keys that end here, and its children."""

    path: bytes
    ends: list[int] = field(default_factory=list)
    places: SortedPlaces | IndexedPlaces | DirectPlaces = field(default_factory=SortedPlaces)

    def add(self, child: Node) -> None:
        self.places = self.places.put(child.path[0], child)


def _common(a: bytes, b: bytes) -> int:
    """How many bytes both begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def radix_tree(keys: list[bytes]) -> Node:
    """The adaptive radix tree of ``keys``; a key's number is listed where it ends."""
    root = Node(b"")
    for number, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            child = node.places.get(key[at])
            if child is None:
                child = Node(key[at:])
                node.add(child)
            elif not key.startswith(child.path, at):
                shared = _common(child.path, key[at : at + len(child.path)])
                upper = Node(child.path[:shared])
                child.path = child.path[shared:]
                upper.add(child)
                node.add(upper)
                child = upper
            node, at = child, at + len(child.path)
        node.ends.append(number)
    return root


@dataclass(slots=True)
class Prefix:
    """A sequence of whole turns: its own id and its parent's, and the keys that begin with it."""

    id: bytes
    parent: Prefix | None
    depth: int
    ends: list[int]
    least: int
    members: int = 0


def prefixes(keys: list[bytes], width: int = WIDTH) -> list[Prefix]:
    """All sequences of whole turns that ``keys`` begin with, each after its parent.

    ``least`` is the smallest number of a key that begins with it.
    """
    found = [Prefix(bytes(WIDTH), None, 0, [], len(keys))]
    todo = [(radix_tree(keys), found[0], b"")]
    while todo:
        node, last, rest = todo.pop()
        rest += node.path
        for start in range(0, len(rest) - width + 1, width):
            own = blake2b(last.id + rest[start : start + width], digest_size=WIDTH).digest()
            last = Prefix(own, last, last.depth + 1, [], len(keys))
            found.append(last)
        if node.ends:
            last.ends = node.ends
        rest = rest[len(rest) - len(rest) % width :]
        todo.extend((child, last, rest) for child in node.places)
    for prefix in reversed(found):
        prefix.members += len(prefix.ends)
        prefix.least = min([prefix.least, *prefix.ends[:1]])
        if prefix.parent:
            prefix.parent.members += prefix.members
            prefix.parent.least = min(prefix.parent.least, prefix.least)
    return found


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``key`` (the turns' ids in order) and ``sizes`` (their texts' lengths) of each conversation.

    Turns are ordered by ``turn``, null first, and of equal ones by their ids.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.left(F.sha2(F.concat_ws(":", F.char_length(role), role, text), 256), F.lit(2 * WIDTH))
    own = F.array_sort(F.collect_list(F.struct(F.col("turn"), digest.alias("id"), F.char_length(text).cast("long").alias("size"))))
    # A null sorts last in an array, so its turn is told apart first.
    own = F.concat(F.filter(own, lambda t: t["turn"].isNull()), F.filter(own, lambda t: t["turn"].isNotNull()))
    keys = turns.groupBy("conv_id").agg(own.alias("turns"))
    if conversations is not None:
        every = conversations.select("conv_id").distinct()
        keys = every.join(keys.withColumnRenamed("conv_id", "own_id"), F.col("conv_id").eqNullSafe(F.col("own_id")), "left")
    turns_or_none = F.coalesce("turns", F.array().cast(keys.schema["turns"].dataType))
    return keys.select(
        "conv_id",
        F.unhex(F.array_join(F.transform(turns_or_none, lambda t: t["id"]), "")).alias("key"),
        F.transform(turns_or_none, lambda t: t["size"]).alias("sizes"),
    )


def _in_id_order(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The columns of the rows that share a tree, by conv_id, so that smaller numbers are smaller ids."""
    for batch in blocks(batches, TOGETHER):
        yield batch.sort_by("conv_id").to_pydict()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each tree's share of every node."""
    for rows in _in_id_order(batches):
        ids, sizes = rows["conv_id"], rows["sizes"]
        found = prefixes(rows["key"])
        for start in range(0, len(found), 4096):
            part = found[start : start + 4096]
            columns = [
                pa.array([p.id for p in part], pa.binary()),
                pa.array([p.parent and p.parent.id for p in part], pa.binary()),
                pa.array([p.depth for p in part], pa.int64()),
                pa.array([ids[p.least] for p in part], pa.int64()),
                pa.array([p.members for p in part], pa.int64()),
                pa.array([sizes[p.least][p.depth - 1] if p.depth else 0 for p in part], pa.int64()),
                pa.array([[ids[k] for k in p.ends] for p in part], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "parent", "depth", "conv_id", "n_convs", "size", "ends"])


def _subtree_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each tree's share of the sums over every node's subtree.

    ``own`` lists what a conversation adds as the smallest member of its last nodes: (saved, leaf) for each.
    """
    for rows in _in_id_order(batches):
        found = prefixes(rows["key"])
        sums = {id(p): [0, 0, 0] for p in found}
        for p in reversed(found):
            total, own = sums[id(p)], rows["own"][p.least] or []
            place = p.depth - (len(rows["sizes"][p.least]) + 1 - len(own))
            if place >= 0:
                total[0] += own[place]["saved"]
                total[1] += own[place]["leaf"]
            if p.parent:
                above = sums[id(p.parent)]
                above[0] += total[0]
                above[1] += total[1]
                above[2] += place >= 0
        for start in range(0, len(found), 4096):
            part = found[start : start + 4096]
            columns = [pa.array([sums[id(p)][k] for p in part], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array([p.id for p in part], pa.binary()), *columns], ["node", "saved_tokens", "n_leaves", "n_children"])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, the smallest member of each node's parent."""
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    least = nodes.count() * FREQUENT_PARENT
    frequent = F.broadcast(parents.where(F.col("n_children") > least).drop("n_children"))
    rare = parents.where(F.col("n_children").between(1, least)).drop("n_children")
    others = nodes.join(frequent, "parent", "left_anti")
    root = others.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return nodes.join(frequent, "parent").unionByName(others.join(rare, "parent")).unionByName(root)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and ``node`` and ``conv_id`` of the one where each conversation ends.

    ``turns`` has conv_id (long), turn, role and text; a null role or text counts as empty. A
    conversation is the sequence of its turns by ``turn``, null first. ``conversations`` may name
    more conv_ids: those have no turns, and end at the root. Repeated turns count each time; rows
    without a conv_id belong to no conversation; other columns are ignored. Without
    any conversation there is no node.

    Nodes have ``node`` (an id), ``conv_id`` (the smallest member), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of the
    subtree) and ``saved_tokens``: over the subtree, the length of each node's last text times its
    members but one.
    """
    turns = turns.where("conv_id is not null")
    if conversations is not None:
        conversations = conversations.where("conv_id is not null")
    keys = stored(conversation_keys(turns, conversations), "conversation-keys")
    parts = stored(
        keys.mapInArrow(_parts, "node binary, parent binary, depth long, conv_id long, n_convs long, size long, ends array<long>"),
        "conversation-prefixes",
    )
    nodes = stored(
        parts.groupBy("node").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"), F.first("size").alias("size"), F.sum(F.size("ends")).alias("n_ends"),
        ),
        "conversation-nodes",
    )
    adds = F.struct("depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"))
    own = nodes.groupBy("conv_id").agg(F.array_sort(F.collect_list(adds)).alias("own"))
    sums = (
        keys.join(own, "conv_id", "left")
        .mapInArrow(_subtree_parts, "node binary, saved_tokens long, n_leaves long, n_children long")
        .groupBy("node").agg(*(F.sum(name).alias(name) for name in ("saved_tokens", "n_leaves", "n_children")))
    )
    counted = stored(nodes.drop("size", "n_ends").join(sums, "node"), "conversation-subtrees")
    return _with_parents(counted).drop("parent"), parts.select("node", F.explode("ends").alias("conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the SHA-256 of the ascending conv_ids, joined by commas, that end at it.

    Ids are first sorted and joined to pieces in many tasks; a node's pieces then stream through one
    hash, which has to see them in order.
    """
    piece = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, node, ids = {"node": [], "first": [], "ids": []}, None, []

        def close() -> None:
            for name, value in zip(done, (node, ids[0], ",".join(map(str, ids)))):
                done[name].append(value)

        for batch in batches:
            for own, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (own != node or len(ids) == IDS_IN_PIECE):
                    close()
                    ids = []
                node = own
                ids.append(conv_id)
            yield pa.RecordBatch.from_pydict(done, piece)
            done = {name: [] for name in done}
        if ids:
            close()
            yield pa.RecordBatch.from_pydict(done, piece)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = own, sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ordered.mapInArrow(pieces, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node binary, ends_sha256 string")


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``conversation_trie``, each with the digest of the conversations that end at it."""
    nodes, ends = conversation_trie(turns, conversations)
    return nodes.join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

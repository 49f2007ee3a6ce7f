"""The conversation tree against brute force. All turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from logsift.llm import conversation_trie as trie


def brute_nodes(conversations):
    """Nodes of {conv_id: ((role, text), ...)} with everything the operator reports."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    nodes, leaves, saved = set(), {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        own = members[prefix]
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = sum(saved[c] for c in children[prefix]) + (len(own) - 1) * (len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        nodes.add((own[0], len(prefix), parent, len(own), len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("alphabet", [2, 300])
def test_radix_tree_keeps_all_keys(alphabet):
    """Few different bytes make long shared paths, many make nodes of every size."""
    pick = random.Random(4)
    keys = [bytes(pick.randrange(min(alphabet, 256)) for _ in range(2 * pick.randrange(5))) for _ in range(3000)]
    found = trie.prefixes(keys, width=2)
    members = Counter(key[:end] for key in keys for end in range(0, len(key) + 1, 2))
    assert len({p.id for p in found}) == len(members)
    assert sorted((p.depth, p.members) for p in found) == sorted((len(w) // 2, n) for w, n in members.items())
    ends = sorted(k for p in found for k in p.ends)
    assert ends == list(range(len(keys)))


def test_nodes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS_IN_PIECE", 3)
    pick = random.Random(6)
    turns = [("user", "hi"), ("assistant", "hé"), ("user", ""), ("", "hi"), ("user", "a longer turn")]
    conversations = {k: tuple(pick.choices(turns, weights=[9, 3, 1, 1, 1], k=pick.randrange(6))) for k in range(400)}
    conversations[1000] = tuple([("user", "again")] * 3000)
    rows = [(c, n if n else None, role or None, text or None, "x") for c, own in conversations.items() for n, (role, text) in enumerate(own)]
    rows.append((None, 1, "user", "in no conversation", "x"))
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7, None]], "conv_id long")
    found = [tuple(row) for row in trie.conversation_nodes(table, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_nodes(conversations)
    without_turns = {c: own for c, own in conversations.items() if own}
    assert {tuple(row) for row in trie.conversation_nodes(table).collect()} == brute_nodes(without_turns)


def test_no_conversations_give_no_nodes(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.conversation_nodes(table).count() == 0

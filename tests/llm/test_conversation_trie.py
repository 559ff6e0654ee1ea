import hashlib
import random
from collections import defaultdict

import pytest

from tensiolake.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Every prefix of every conversation, from a dictionary."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    children = {node: [x for x in inside if len(x) == len(node) + 1] for node, inside in below.items()}
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                   sum(not children[x] for x in below[node]), sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below[node] if x),
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, own in members.items())


def found(spark, conversations):
    rows = [(c, n, role, text, "clash") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    also = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), also).collect()
    return sorted((tuple(r) for r in nodes), key=lambda r: (*r[:2], r[2] is not None, r[2:]))


def in_order(rows):
    return sorted(rows, key=lambda r: (*r[:2], r[2] is not None, r[2:]))


@pytest.mark.parametrize("last, ids", [(2000, 1000), (10, 7)])
def test_nodes_equal_those_of_every_prefix(spark, monkeypatch, last, ids):
    """Made-up turns from a small alphabet, so that many conversations share prefixes; one crowd of copies, one long conversation."""
    monkeypatch.setattr(trie, "LAST", last)
    monkeypatch.setattr(trie, "IDS", ids)
    pick = random.Random(7)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["", "né", "x" * 9]))
    conversations = {c: tuple(turn() for _ in range(pick.randrange(7))) for c in range(600)}
    conversations |= {c: conversations[5] for c in range(1000, 1300)}
    long = tuple(turn() for _ in range(300))
    conversations |= {2000: long, 2001: long[:290], 2002: long[:290] + (("user", "other"),)}
    assert found(spark, conversations) == in_order(plain_trie(conversations))


def test_chain_of_prefixes(spark, monkeypatch):
    """Each conversation goes on where the last one ended: every node is a prefix of all later ones."""
    monkeypatch.setattr(trie, "LAST", 5)
    turns = tuple(("user", str(n)) for n in range(60))
    conversations = {c: turns[:c] for c in range(60)}
    assert found(spark, conversations) == in_order(plain_trie(conversations))


def test_odd_rows(spark):
    rows = [(1, None, None, None, ""), (1, 0, "user", "a", ""), (2, 0, "", "", ""), (2, 1, "user", "a", ""), (2, 1, "user", "a", ""),
            (None, 0, "user", "a", ""), (3, 0, "us", "era", "")]
    nodes = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in nodes) == [(1, 0, 3, 2), (1, 1, 2, 1), (1, 2, 2, 1), (2, 3, 1, 1), (3, 1, 1, 1)]
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(empty).count() == 0
    assert [tuple(r)[:7] for r in trie.conversation_trie(empty, spark.range(4, 6).toDF("conv_id")).collect()] == [(4, 0, None, 2, 0, 1, 0)]

"""The conversation trie against a plain count of all openings.  The chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from riskroll.llm import trie

SCHEMA = "conv_id long, turn int, role string, text string, node int, shard string"


def expected(rows):
    turns = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    members = {}
    for conv, found in convs.items():
        for depth in range(len(found) + 1):
            members.setdefault(found[:depth], []).append(conv)
    out = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in members if n and n[:-1] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if convs[c] == node)
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def conversations(seed):
    rng = random.Random(seed)
    rows = [(c, k, rng.choice(["user", "bot"]), rng.choice(["Hi", "Hi there", "ok", "é" * 9]), None, "x")
            for c in range(60) for k in range(rng.randint(1, 5))]
    rows += [(c, 0, "user", "Same question", None, None) for c in range(100, 140)]  # one opening with a third of all conversations
    rows += [(c, 1, "bot", "Same answer", None, None) for c in range(120, 140)]
    return rows + [(200, None, None, None, None, None), (200, None, None, "b", None, None), (200, 1, "user", None, None, None),
                   (None, 0, "user", "nobody's", None, None), rows[0], rows[0]]


@pytest.mark.parametrize("shard_turns", [3, 40, 10_000])
def test_trie_equals_a_plain_count_for_any_shards(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    rows = conversations(shard_turns)
    found = trie.prefix_trie(trie.conversation_turns(spark.createDataFrame(rows, SCHEMA)))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    convs = spark.createDataFrame([(3, []), (1, None), (None, [])], "conv_id long, turns array<struct<role: string, text: string>>")
    assert [tuple(r) for r in trie.prefix_trie(convs).collect()] == [(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,3").hexdigest())]
    assert trie.prefix_trie(convs.limit(0)).collect() == []


def test_search_tree_is_balanced():
    tree = trie._SearchTree()
    for k in trie._medians(1000):
        tree.add([k])
    depths = [0] * len(tree.number)
    for v in range(len(tree.number)):
        for child in (tree.low[v], tree.high[v]):
            depths[child] = depths[v] + 1 if child else 0
    assert max(depths) < 10

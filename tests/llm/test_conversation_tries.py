"""Tries of conversation beginnings against plain dictionaries; all conversations here are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from strata.llm import conversation_tries as tries

TURNS = "conv_id long, turn long, role string, text string"


def plain(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}``."""
    members, children, leaves, saved = {}, {}, {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)
    ends = lambda path: ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, [])), leaves[p], saved[p],
                   hashlib.sha256(ends(p).encode()).hexdigest()) for p, m in members.items())


def nodes(df):
    return sorted(map(tuple, df.collect()))


def rows(conversations):
    return [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]


@pytest.mark.parametrize("shard_rows", [1, 3, 1000])
def test_random_conversations(spark, shard_rows):
    rnd = random.Random(shard_rows)
    turn = lambda: (rnd.choice(["user", "assistant"]), rnd.choice(["", "a", "bé😀", "c" * 300]))
    conversations = {c: [turn() for _ in range(rnd.choice([0, 1, 1, 2, 3, 6]))] for c in rnd.sample(range(-50, 5000), 300)}
    conversations |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(6000, 6200)}  # many equal ones
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = tries.prefix_trie(spark.createDataFrame(rows(conversations), TURNS), ids, shard_rows)
    assert nodes(got) == plain(conversations)


def test_odd_rows(spark):
    odd = [(1, 1, "user", "b"), (1, None, "user", None), (2, None, None, "x"), (2, None, None, "x"), (None, 0, "user", "b")]
    df = spark.createDataFrame([(*r, "more") for r in odd], TURNS + ", key string")
    assert nodes(tries.prefix_trie(df)) == plain({1: [("user", ""), ("user", "b")], 2: [("", "x"), ("", "x")]})
    assert nodes(tries.prefix_trie(df.limit(0))) == []
    turnless = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert nodes(tries.prefix_trie(df.limit(0), turnless)) == plain({3: [], 4: []})


def test_double_array_holds_exactly_what_was_added():
    rnd = np.random.default_rng(1)
    trie, edges, level = tries.DoubleArrayTrie(500), {}, [0]
    for _ in range(6):
        new = sorted({(int(rnd.choice(level)), int(t)) for t in rnd.integers(0, 500, 300)})
        parents, turns = map(np.array, zip(*new))
        trie.add(parents, turns)
        level = trie.step(parents, turns).tolist()
        assert -1 not in level
        edges |= dict(zip(new, level))
    assert len(set(edges.values())) == len(edges)
    parents, turns = np.meshgrid([0, *edges.values()], np.arange(500), indexing="ij")
    found = trie.step(parents.ravel(), turns.ravel())
    assert {(p, t): n for p, t, n in zip(parents.ravel().tolist(), turns.ravel().tolist(), found.tolist()) if n >= 0} == edges

"""The prefix trie against one built in plain Python. All conversation turns are made up for the test."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tablecontracts.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def built(conversations):
    """The trie's rows, from a dictionary of conv_id to (role, text) pairs."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, ids in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in subtree if not any(len(m) == len(n) + 1 and m[:-1] == n for m in subtree)]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(n) == len(node) + 1 for n in subtree), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_nodes_match_plain_python_over_many_shards(spark, scratch, monkeypatch):
    monkeypatch.setattr(trie, "SHARD_TURNS", 40)
    rng = random.Random(1)
    said = {c: [(rng.choice("ua"), rng.choice(["yes", "né", "no"])) for _ in range(rng.choice([1, 2, 3, 5, 40]))] for c in range(120)}
    said |= {c: said[3] for c in range(200, 260)} | {c: said[5][:2] for c in range(300, 310)} | {7: [], 8: []}
    rows = [(c, t, role, text, "own") for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), scratch, ids)
    assert sorted((tuple(r) for r in got.collect()), key=str) == built(said)


def test_odd_turns(spark, scratch):
    rows = [(1, None, None, "first", ""), (1, 0, "u", None, ""), (1, 0, "u", None, ""), (2, 5, "", "first", ""), (None, 1, "u", "x", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = trie.prefix_trie(turns, f"{scratch}/a").collect()
    assert sorted((tuple(r) for r in got), key=str) == built({1: [("", "first"), ("u", ""), ("u", "")], 2: [("", "first")]})
    assert trie.prefix_trie(turns.limit(0), f"{scratch}/b").count() == 0


def test_rows_are_sorted_by_all_their_turns():
    rng = np.random.default_rng(2)
    lengths = rng.choice([0, 1, 15, 16, 17, 33, 50], 300)
    turns = rng.integers(0, 2, (lengths.sum(), 2)).astype(np.uint64) * np.uint64(1 << 63)
    turns[::2] = 0
    rows = [tuple(map(tuple, r.tolist())) for r in np.split(turns, np.cumsum(lengths)[:-1])]
    order, shared = trie.sorted_rows(turns, lengths)
    assert order.tolist() == sorted(range(300), key=lambda k: rows[k])
    for k, (a, b) in enumerate(zip(order[:-1], order[1:]), 1):
        assert rows[a][:shared[k]] == rows[b][:shared[k]]
        assert shared[k] == min(len(rows[a]), len(rows[b])) or rows[a][shared[k]] != rows[b][shared[k]]


def test_conversations_of_equal_openings_save_their_repeats(spark, scratch):
    turns = spark.createDataFrame([(c, 0, "u", "hello", "") for c in range(50)], SCHEMA)
    root = trie.prefix_trie(turns, scratch).where(F.col("depth") == 0).first()
    assert (root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (50, 1, 1, 49 * 5)

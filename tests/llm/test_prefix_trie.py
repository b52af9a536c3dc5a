"""The trie of conversation beginnings, against one that is built turn by turn. All turns are made up for the test."""

import hashlib
from collections import defaultdict

import numpy as np

from marquee.llm.prefix_trie import prefix_trie, turn_positions

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(own) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up_conversations():
    rng = np.random.default_rng(2)
    found = {}
    for conv_id in range(0, 900, 3):
        found[conv_id] = [("user" if i % 2 else "", "word " * int(rng.integers(0, 3))) for i in range(int(rng.integers(1, 12)))]
    long = [("user", f"line {i}") for i in range(700)]
    # Two long conversations that part late, one that stops on the way, and many copies of one.
    found |= {5: long, 8: [*long[:650], ("user", "other")], 11: long[:600]}
    return found | {conv_id: long[:9] for conv_id in range(10_000, 30_000, 100)}


def as_rows(spark, conversations):
    rows = [(c, None if i == 0 else i, role or None, text or None, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_trie_equals_one_built_turn_by_turn(spark):
    conversations = made_up_conversations()
    turns = as_rows(spark, conversations)
    silent = spark.createDataFrame([(c,) for c in [1, 2, 5, 5, None]], "conv_id bigint")
    for block_turns, ids, more in ((4, None, {}), (1, silent, {1: [], 2: []})):
        found = prefix_trie(turns, ids, block_turns).collect()
        assert sorted((tuple(r) for r in found), key=repr) == plain_trie(conversations | more)


def test_no_conversations_and_silent_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    silent = spark.createDataFrame([(7,), (3,)], "conv_id bigint")
    assert [tuple(r) for r in prefix_trie(none, silent).collect()] == plain_trie({3: [], 7: []})
    nobody = spark.createDataFrame([(None, 1, "user", "hello", None)], SCHEMA)
    assert prefix_trie(nobody).count() == 0


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 2, "user", "b", None), (1, None, "user", "a", None), (1, 2, "user", "b", None), (1, 1, None, None, None)]
    turns = spark.createDataFrame(rows, SCHEMA).drop("depth")
    placed = turn_positions(turns, ["role", "text"]).orderBy("depth").collect()
    assert [(r.depth, r.text) for r in placed] == [(1, "a"), (2, None), (3, "b"), (4, "b")]
    assert [tuple(r) for r in prefix_trie(turns).orderBy("depth").collect()] == sorted(plain_trie({1: [("user", "a"), ("", ""), ("user", "b"), ("user", "b")]}), key=lambda r: r[1])

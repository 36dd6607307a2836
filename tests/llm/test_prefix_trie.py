"""The conversation trie against a plain one, on turns made up for the tests."""

import collections
import hashlib
import random

from eventlens.llm.prefix_trie import prefix_trie, turn_tokens

SCHEMA = "conv_id long, turn int, role string, text string, number string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(own) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def rows(conversations):
    return [(c, i, role, text, "x", 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_random_conversations_equal_a_plain_trie(spark):
    rng = random.Random(5)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "é", "hello"])) for _ in range(rng.randrange(1, 9))] for c in range(-50, 400)}
    long = [("u", f"turn {i}") for i in range(300)]
    conversations |= {5000: long, 5001: long[:64], 5002: long[:65] + [("a", "other")] * 70, 5003: long, 5004: long[:128]}
    conversations |= {c: [("u", "same"), ("a", "again")] for c in range(10_000, 13_000)}
    turns = spark.createDataFrame(rows(conversations), SCHEMA).repartition(5)
    assert sorted((tuple(r) for r in prefix_trie(turn_tokens(turns)).collect()), key=repr) == plain_trie(conversations)


def test_null_and_repeated_turns_and_conversations_without_turns(spark):
    turns = [(1, None, None, None, None, None), (1, 0, "u", "b", "x", 0), (1, 0, "u", "b", "x", 0), (None, 0, "u", "b", "x", 0)]
    known = spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    found = prefix_trie(turn_tokens(spark.createDataFrame(turns, SCHEMA)), known).collect()
    assert sorted((tuple(r) for r in found), key=repr) == plain_trie({1: [("", ""), ("u", "b"), ("u", "b")], 2: [], 3: []})


def test_no_turns_at_all(spark):
    tokens = turn_tokens(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(tokens).count() == 0
    found = prefix_trie(tokens, spark.createDataFrame([(4,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == plain_trie({4: [], 9: []})

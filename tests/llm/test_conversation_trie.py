"""The prefix tree of conversations against a plain dictionary of prefixes, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from chainscope.llm.conversations import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, n_convs long, head string"


def plain(conversations):
    """conv_id -> list of (role, text) to the set of expected rows."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def totals(prefix):
        below = [totals(c) for c in children[prefix]]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        return own + sum(s for s, _ in below), sum(n for _, n in below) or 1

    rows = set()
    for prefix, ids in members.items():
        saved, leaves = totals(prefix)
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(conversations[i]) == len(prefix)))
        rows.add((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children[prefix]),
                  leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def frame(spark, conversations, seed=0):
    rows = [(i, None if t == 0 else t, role or None, text or None, 1, "x")
            for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return spark.createDataFrame(rows, TURNS), ids


@pytest.mark.parametrize("most_turns", [1, 40, 10_000])
def test_random_conversations(spark, most_turns):
    r = random.Random(3)
    said = [("user", "é" * 3), ("user", "hello there"), ("assistant", ""), ("", "hello there"), ("", "")]
    conversations = {i * 7 % 1009: [r.choice(said[:2 + i % 4]) for _ in range(r.randrange(6))] for i in range(300)}
    conversations |= {i: [said[0], said[1], said[0], said[0]] for i in range(2000, 2200)}  # copies
    conversations |= {i: [said[0]] * 6 + [("user", str(i))] for i in range(3000, 3060)}  # a long shared opening
    conversations[5000] = [("user", str(i)) for i in range(300)]
    turns, ids = frame(spark, conversations)
    found = prefix_trie(turns, ids, most_turns=most_turns).collect()
    assert len(found) == len(set(found)) and {tuple(x) for x in found} == plain(conversations)


def test_few_conversations(spark):
    for conversations in ({}, {4: []}, {4: [], 5: [("a", "b")]}, {7: [("a", "b:c")], 8: [("a:b", "c")]}):
        turns, ids = frame(spark, conversations)
        assert {tuple(x) for x in prefix_trie(turns, ids).collect()} == plain(conversations)


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "a"), (2, 0, "u", "a"), (2, None, "u", "a"), (None, 0, "u", "z")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {tuple(x) for x in found} == plain({1: [("u", "a")] * 2, 2: [("u", "a")] * 2})

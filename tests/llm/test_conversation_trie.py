"""The conversation trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cohortlens.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, place string, last string"


def expected(turns, ids=()):
    told = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in turns:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    told = {conv: [said[2:] for said in sorted(rows)] for conv, rows in told.items()}
    members, children = defaultdict(list), defaultdict(int)
    for conv, said in told.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return {(min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(inside) if len(told[c]) == len(node)).encode()).hexdigest())
            for node, inside in members.items()}


@pytest.mark.parametrize("limit", [10, 100_000])
def test_trie_of_shared_openings(spark, limit):
    # Made-up chats: few different sayings, so many begin alike; one goes on for 60 turns, two are equal.
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["a", "bb", "\U0001f600 c", None])) for c in range(40) for t in range(rng.randrange(1, 6))]
    turns += [(2 ** 60, t, "user", "again") for t in range(60)] + [(c, None, "user", "x") for c in (-7, 3000)] + [(None, 1, "user", "lost")]
    frame = spark.createDataFrame([(*row, "own", "own") for row in turns], TURNS)
    extra = spark.createDataFrame([(3001,), (3001,), (None,), (5,)], "conv_id long")
    rows = [tuple(row) for row in prefix_trie(frame, extra, limit).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(turns, [3001, 5])


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []

"""The conversation trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pitwall.llm import conversation_trie
from pitwall.llm.conversation_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _plain(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(str(conv_id))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(ends[node]).encode()).hexdigest()
        rows.append((members[node][0], len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return sorted(rows)


def _rows(conversations):
    """Turns numbered with gaps, the first of them null."""
    return [
        (c, 3 * i if i else None, role or None, text or None, "x")
        for c, turns in conversations.items() for i, (role, text) in enumerate(turns)
    ]


def _made(seed, count, longest):
    """Invented conversations that share openings: each turn is one of a few."""
    dice = random.Random(seed)
    out = {}
    for c in range(0, 3 * count, 3):
        turns = [(dice.choice(["user", ""]), dice.choice(["", "é", "yes", "no"][: dice.choice([1, 4])])) for _ in range(dice.randrange(longest))]
        out[c] = out[dice.choice(list(out))] if out and dice.random() < 0.3 else turns
    return out


@pytest.mark.parametrize("height, longest", [(2, 20), (3, 30), (32, 40)])
def test_equals_a_plain_trie(spark, monkeypatch, height, longest):
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 40)
    conversations = _made(height, 120, longest)
    rows = _rows(conversations) + [(None, 1, "user", "left out", "x")]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = build_trie(spark.createDataFrame(rows, SCHEMA), ids, height).collect()
    assert sorted(map(tuple, got)) == _plain(conversations)


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert build_trie(none).count() == 0
    silent = build_trie(none, spark.createDataFrame([(8,), (5,), (8,)], "conv_id long")).collect()
    assert list(map(tuple, silent)) == _plain({5: [], 8: []})


def test_repeated_turns_and_long_conversations(spark):
    long = {1: [("user", "again")] * 700, 2: [("user", "again")] * 650 + [("user", "x" * 100_000)]}
    got = build_trie(spark.createDataFrame([(c, len(t), r, t, "") for c, turns in long.items() for r, t in turns], SCHEMA), height=8)
    rows = sorted(map(tuple, got.collect()))
    assert len(rows) == 702 and rows == _plain(long)

"""Near duplicates: full sets and links against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pitwall.llm import near_duplicates
from pitwall.llm import text as texts
from pitwall.llm.near_duplicates import deduplicate, components, group_near_duplicates, link, shingle_set


def _set(text, words):
    found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def _groups(pairs, ids):
    """Smallest reachable id, by joining one pair after the other."""
    home = {i: i for i in ids}
    for a, b in pairs:
        low, high = sorted((home[a], home[b]))
        home = {i: low if h == high else h for i, h in home.items()}
    return home


def _copies(draw, count, length, edits):
    """Texts made from one another by changing single words."""
    words = [f"w{draw.randrange(10**6)}" for _ in range(length)]
    out = []
    for _ in range(count):
        own = list(words)
        for _ in range(draw.randint(0, edits)):
            own[draw.randrange(length)] = f"x{draw.randrange(10**6)}"
        out.append(" ".join(own))
    return out


def test_sets_equal_plain_ones(monkeypatch):
    draw = random.Random(1)
    for _ in range(200):
        monkeypatch.setattr(near_duplicates, "PIECE", draw.choice([3, 17, 1 << 20]))
        text = "".join(draw.choices(["a", "B", "é", " ", "\n", "bb ", "a b "], k=draw.randint(0, 60)))
        for words in (1, 3, 5):
            got = shingle_set(np.frombuffer(text.encode(), np.uint8), words)
            assert len(got) == len(_set(text, words)) and (np.diff(got.astype(object)) > 0).all()
    one, other = (shingle_set(np.frombuffer(x, np.uint8), 3) for x in (b"a b c d", b"b\tC D"))
    assert len(np.intersect1d(one, other)) == 1


@pytest.mark.parametrize(("small", "shingles"), [(64, 4_000_000), (2, 700)])
def test_groups_equal_all_pairs(spark, monkeypatch, small, shingles):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", small)
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", shingles)
    draw = random.Random(small)
    found = [t for n, length, edits in [(40, 60, 4), (30, 90, 7), (12, 30, 1), (9, 4, 1), (25, 200, 9)] for t in _copies(draw, n, length, edits)]
    found += [None, "", "  \n", "one", "ONE", "one two", "one  two", *_copies(draw, 1, 3000, 0) * 3]
    draw.shuffle(found)
    rows = [(i, t, "old") for i, t in enumerate(found)] + [(3, found[3], "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = [tuple(r) for r in group_near_duplicates(docs, 3, 85).collect()]
    assert len(got) == len(rows)
    sets = [_set(t, 3) for t in found]
    pairs = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    home = _groups(pairs, range(len(sets)))
    assert set(got) == {(i, len(sets[i]), home[i]) for i in home}


def test_components_of_a_long_chain(spark):
    draw = random.Random(2)
    names = draw.sample(range(1000), 200)
    pairs = list(zip(names, names[1:])) + [(2000, 2001), (2002, 2001), (2001, 2001)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(pairs, "id long, other long")).collect()}
    assert got == {i: min(names) for i in names if i != min(names)} | {2001: 2000, 2002: 2000}


def test_ids_that_repeat_with_other_texts(spark):
    draw = random.Random(5)
    one, other, third = (_copies(draw, 1, 60, 0)[0] for _ in range(3))
    rows = [(3, one), (5, one), (5, other), (7, other), (5, third), (None, one), (None, one), (8, ""), (8, ""), (9, None)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row string")
    grouped = {tuple(r)[::2] for r in group_near_duplicates(docs).collect()}
    assert grouped == {(3, 3), (5, 3), (7, 3), (None, None), (8, 8), (9, 9)}  # all texts of an id are linked
    kept = deduplicate(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (tuple(r)[:2] for r in kept.collect()))) == sorted(
        map(str, [(3, one), (5, other), (5, third), (None, one), (None, one), (8, ""), (9, None)])
    )


def test_empty_table(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert link([np.array([1, 2], np.uint64), np.array([1, 2], np.uint64)], 80) == [0, 0]
    assert texts.PIECE > 0

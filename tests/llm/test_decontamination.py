"""Benchmark search: alignment against the full distance table, edited passages, odd rows."""

from __future__ import annotations

import random

from pitwall.llm import decontamination
from pitwall.llm.decontamination import Items, closest, decontaminate, find_leaks


def _distance(pattern, text):
    """Least distance of the pattern to any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def _edit(draw, text, edits):
    for _ in range(edits):
        i = draw.randrange(len(text))
        text = text[:i] + draw.choice(["", "q", text[i] + "é"]) + text[i + 1 :]
    return text


def test_alignment_equals_the_full_table():
    draw = random.Random(1)
    for _ in range(300):
        pattern, text = "".join(draw.choices("abc", k=draw.randint(1, 70))), "".join(draw.choices("abc", k=draw.randint(0, 90)))
        masks = {c: sum(1 << i for i, x in enumerate(pattern) if x == c) for c in set(pattern)}
        assert closest(masks, len(pattern), text)[0] == _distance(pattern, text)


def test_every_item_within_its_budget_is_found():
    draw = random.Random(4)
    words = ["der", "the", "thing", "of", "onan", "reth", "and", "ea"]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(9, 40)))) for i in range(12)]
    block = Items(items, 0.1)
    for _ in range(40):
        item_id, text = draw.choice(items)
        budget = len(text) // 10
        changed = _edit(draw, text, draw.randint(0, 2 * budget))
        document = " ".join(draw.choices(words, k=30)) + " " + changed.upper() + " " + " ".join(draw.choices(words, k=30))
        got = {x[0]: x[1] for x in block.find(document)}
        for k, pattern in items:
            # Chance hits align around the first place only, so any place within the budget is enough.
            assert (k in got) == (_distance(pattern, decontamination.normalise(document)) <= len(pattern) // 10)
        assert all(d <= len(dict(items)[k]) // 10 for k, d in got.items())


def test_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 1)
    item = "which of these nine answers is the right one for the question above"  # made up for the test
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "so short"), (5, " ")], "item_id int, text string")
    rows = [(1, "x " * 50000 + item.title().replace(" ", "\n ") + " y", 7), (2, None, 7), (3, "", 7), (4, item[:40], 7), (5, "Also shorts", 7), (5, "is so  Short.", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, item_id int")
    assert sorted((r.doc_id, r.item_id, r.distance) for r in find_leaks(docs, items).collect()) == [(1, 1, 0), (1, 2, 0), (5, 4, 0)]
    clean = decontaminate(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5]
    assert find_leaks(docs, items.limit(0)).count() == 0 and decontaminate(docs, items.limit(0)).count() == 6
    assert find_leaks(docs, items, shortest=40).count() == 2
    named = items.selectExpr("concat('item ', item_id) AS item_id", "text")
    assert {r.item_id for r in find_leaks(docs, named).collect()} == {"item 1", "item 2", "item 4"}
    assert find_leaks(docs.limit(0), items).count() == 0

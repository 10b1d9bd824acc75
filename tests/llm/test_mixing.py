"""Mixing: targets by repeated resharing, blocks seat by seat, and whole-mix properties."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from pitwall.llm.mixing import apportion, fill_targets, mix_sources, repeat_documents


def _reshare(sizes, weights, epochs):
    """Targets by capping whatever is above its limit and sharing the excess again."""
    total, capped = sum(sizes), {}
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = total - sum(capped.values())
        share = {i: left * weights[i] / sum(weights[k] for k in free) for i in free}
        over = {i: epochs * sizes[i] for i in free if share[i] > epochs * sizes[i] + 1e-9}
        if not over:
            return [{**capped, **share}[i] for i in range(len(sizes))]
        capped |= over


def _seats(targets, seats):
    """Seats dealt one after the other to the highest quotient."""
    got = [0] * len(targets)
    for _ in range(seats):
        best = max(range(len(targets)), key=lambda i: (targets[i] / (2 * got[i] + 1), -i))
        got[best] += 1
    return got


@pytest.mark.parametrize("seed", range(6))
def test_targets_and_blocks_equal_the_step_by_step_methods(spark, seed):
    draw = random.Random(seed)
    sizes = [draw.choice([0, 1, 7, 50, 400, 90_000]) + draw.randint(0, 30) for _ in range(12)]
    weights = [1 + i % 3 for i in range(12)]
    df = spark.createDataFrame([(f"s{i:02}", n, w) for i, (n, w) in enumerate(zip(sizes, weights))], "source string, source_size long, weight int")
    filled = fill_targets(df, 3)
    targets = [r.target for r in filled.orderBy("source").collect()]
    assert targets == pytest.approx(_reshare(sizes, weights, 3))
    quotas = apportion(filled, 500, shards=3).orderBy("source", "shard").collect()
    by_source = defaultdict(list)
    for r in quotas:
        assert r.first_block == sum(by_source[r.source])
        by_source[r.source].append(r.blocks)
    blocks = round(sum(targets) / 500)
    for k in range(3):
        assert [sum(b[: k + 1]) for b in by_source.values()] == _seats(targets, blocks * (k + 1) // 3)


def test_mix_properties_and_odd_rows(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(0, 90), draw.choice("aaaaaaab") if i % 11 else None, "old") for i in range(900)]
    rows += [(1000, None, "empty", "old"), (7, "one two", "b", "old"), (7, "one two", "b", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    got = mix_sources(docs, block_tokens=10).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    again = mix_sources(docs.repartition(5), block_tokens=10).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)
    assert mix_sources(docs.limit(0)).count() == 0
    assert [r.taken for r in mix_sources(docs.filter("text is null")).collect()] == [0]


def test_repeats_follow_the_mix(spark):
    docs = spark.createDataFrame([(i, "one two", "ab"[i % 10 == 0], "kept") for i in range(200)], "doc_id long, text string, source string, taken string")
    taken = {r.doc_id: r.taken // r.size for r in mix_sources(docs).collect()}
    got = repeat_documents(docs).collect()
    assert {r.taken for r in got} == {"kept"} and got[0].asDict().keys() == {"doc_id", "text", "source", "taken"}
    copies = defaultdict(int)
    for r in got:
        copies[r.doc_id] += 1
    assert all(abs(copies[i] - taken[i]) <= 1 for i in taken) and max(copies.values()) == 3

"""Sharding: nothing is lost, slots have no gaps, and one more shard moves little."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pitwall.llm.sharding import shard_of, write_shards


def _docs(spark):
    rows = [(i, "é" * (i % 50) if i % 7 else None, "old") for i in range(400)] + [(5, "x", "old")] * 3 + [(None, "y", "old")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, slot string")


def test_round_trip_and_slots(spark):
    docs = _docs(spark)
    got = write_shards(docs, 5, bucket_bytes=500).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert all(r.size == len((r.text or "").encode()) + 1 for r in got)
    for shard in range(5):
        rows = sorted((r for r in got if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in rows] == list(range(len(rows)))
        assert len({r.bucket for r in rows}) > 1
        assert [r.doc_id for r in rows] != sorted(r.doc_id or -1 for r in rows)


def test_reruns_agree_and_seeds_differ(spark):
    def slots(seed):
        return sorted(tuple(r) for r in write_shards(_docs(spark).repartition(3 + seed % 2), 3, seed=seed // 2, bucket_bytes=900).select("shard", "slot", F.hash("doc_id", "text")).collect())

    assert slots(0) == slots(1) != slots(2)


def test_one_more_shard_only_takes(spark):
    moved = spark.range(2000).select(shard_of(F.col("id"), 8).alias("a"), shard_of(F.col("id"), 9).alias("b")).collect()
    assert all(r.b in (r.a, 8) for r in moved)
    assert 150 < sum(r.b == 8 for r in moved) < 300


def test_empty_table(spark):
    assert write_shards(_docs(spark).limit(0), 4).count() == 0


def test_buckets_stay_small_whatever_repeats(spark):
    """Half the rows have no key, and one row is repeated until it outweighs all others."""
    rows = [(i if i % 2 else None, f"{i} " + "x" * 40) for i in range(2000)] + [(7, "again " * 10)] * 3000
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = write_shards(docs, 4, bucket_bytes=10_000).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    held = Counter()
    for r in got:
        held[r.shard, r.bucket] += r.size
    assert max(held.values()) < 16_000
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))

"""Samples into laps: the bucketed interval join against a brute-force count."""

from __future__ import annotations

import random

from pitwall.operators.intervals import points_in_intervals

from helpers import assert_same_rows


def _brute(points, intervals, how):
    out = []
    for pid, key, t in points:
        hits = [
            (iid,)
            for iid, ikey, start, length in intervals
            if ikey == key and length is not None and length > 0 and start <= t < start + length
        ]
        if hits:
            out.extend((pid, key, t, iid) for (iid,) in hits)
        elif how == "left":
            out.append((pid, key, t, None))
    return out


def test_bucketed_join_matches_brute_force(spark):
    rng = random.Random(11)
    intervals = []
    for iid in range(60):
        key = rng.choice(["A", "B", "C"])
        start = rng.randrange(0, 400)
        length = rng.choice([None, 0, -5, 1, 7, 25, 90, 250])  # odd lengths contain nothing
        intervals.append((iid, key, start, length))
    # Exact repeats of a point must each be kept.
    points = [(pid, rng.choice(["A", "B", "C", "D"]), rng.randrange(-10, 700)) for pid in range(400)]
    points += points[:20]
    pdf = spark.createDataFrame(points, "pid bigint, key string, t bigint")
    idf = spark.createDataFrame(intervals, "iid bigint, ikey string, start bigint, length bigint")
    for how in ("inner", "left"):
        got = points_in_intervals(pdf, idf, [("key", "ikey")], "t", "start", "length", how=how, bucket=16)
        got_rows = got.select("pid", "key", "t", "iid").collect()
        assert_same_rows(got_rows, _brute(points, intervals, how))


def test_interval_edges_are_half_open(spark):
    pdf = spark.createDataFrame([(1, "A", 100), (2, "A", 160), (3, "A", 159)], "pid bigint, key string, t bigint")
    idf = spark.createDataFrame([(9, "A", 100, 60)], "iid bigint, ikey string, start bigint, length bigint")
    rows = points_in_intervals(pdf, idf, [("key", "ikey")], "t", "start", "length", bucket=50).collect()
    assert sorted(r["pid"] for r in rows) == [1, 3]

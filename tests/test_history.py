"""State kept across runs: the incremental mart, column sync and the Type 2 history."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pitwall.operators.history import replay_history, snapshot_step, versions_as_of
from pitwall.operators.incremental import sync_columns
from pitwall.plans import history
from pitwall.sources import lake

from helpers import assert_same_rows

KEY = ["series", "season", "round_number", "driver_code"]
CHECKED = ["championship_position", "cumulative_points", "cumulative_wins"]
STANDINGS = (
    "series string, season bigint, round_number bigint, driver_id string, driver_code string, "
    "championship_position bigint, cumulative_points double, cumulative_wins bigint"
)


def _standings(spark, rows):
    return spark.createDataFrame(
        [("f1", s, r, c and c.lower(), c, p, pts, w) for s, r, c, p, pts, w in rows], STANDINGS
    )


ROUND_1_2 = [
    (2024, 1, "AAA", 1, 25.0, 1),
    (2024, 1, "BBB", 2, 18.0, 0),
    (2024, 1, "CCC", 3, 15.0, 0),
    (2024, 1, "DDD", 4, 12.0, 0),
    (2024, 2, "AAA", 2, 25.0, 1),
    (2024, 2, "BBB", 1, 30.5, 1),
    (2024, 2, "CCC", 3, 24.0, 0),
    (2024, 2, "DDD", 4, 19.5, 0),
]
ROUND_3 = [
    (2024, 3, "AAA", 1, 50.0, 2),
    (2024, 3, "BBB", 2, 48.5, 1),
    (2024, 3, "CCC", 3, 39.0, 0),
    (2024, 3, "DDD", 0, 19.5, 0),
]


def test_incremental_appends_only_new_rounds(spark, scratch):
    target = f"{scratch}/mart"
    first = _standings(spark, ROUND_1_2)
    everything = _standings(spark, ROUND_1_2 + ROUND_3)
    history.run_incremental(spark, first, target)
    stored = lake.read_table(spark, target, lake.lake_schema(first))
    assert stored.count() == 8
    history.run_incremental(spark, everything, target)
    assert lake.read_table(spark, target, lake.lake_schema(first)).count() == 12
    history.run_incremental(spark, everything, target)
    assert_same_rows(lake.read_table(spark, target, lake.lake_schema(first)).collect(), everything.collect())


def test_reference_mark_skips_rounds_of_a_new_season_up_to_the_old_round(spark):
    target = _standings(spark, ROUND_1_2 + ROUND_3 + [(2025, 1, "AAA", 1, 25.0, 1)])
    source = _standings(spark, [(2025, 2, "AAA", 1, 50.0, 2)])
    assert history.increment(source, target, history.MARK_PER_SEASON).count() == 1
    assert history.increment(source, target, history.MARK_SINGLE).count() == 0
    # A series the target has never seen is appended whole under either mark.
    other = source.withColumn("series", F.lit("f2"))
    assert history.increment(other, target, history.MARK_SINGLE).count() == 1
    assert history.increment(source, None).count() == 1


def test_sync_columns_follows_the_source(spark):
    stored = _standings(spark, ROUND_1_2).withColumn("dropped", F.lit(1))
    source = (
        _standings(spark, ROUND_3)
        .withColumn("cumulative_wins", F.col("cumulative_wins").cast("int"))
        .withColumn("round_label", F.concat(F.lit("R"), F.col("round_number").cast("string")))
    )
    out = sync_columns(stored, source)
    assert out.columns == source.columns
    assert dict(out.dtypes)["cumulative_wins"] == "int"
    rows = out.collect()
    assert len(rows) == 12
    assert sum(r["round_label"] is None for r in rows) == 8


def _snapshot_runs(spark):
    t1, t2, t3 = (dt.datetime(2024, 5, d, 23, 59, 59, 999999) for d in (1, 8, 15))
    changed = [
        (s, r, c, p, 28.0 if (r, c) == (2, "BBB") else pts, w)
        for s, r, c, p, pts, w in ROUND_1_2 + ROUND_3
        if (r, c) != (1, "DDD")
    ]
    return [(t1, _standings(spark, ROUND_1_2)), (t2, _standings(spark, changed)), (t3, _standings(spark, changed))]


def test_snapshot_runs_record_corrections(spark):
    runs = _snapshot_runs(spark)
    hist = None
    counts = []
    for ts, source in runs:
        hist = snapshot_step(hist, source, ts, KEY, CHECKED)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
        counts.append((hist.count(), hist.filter(F.col("valid_to").isNull()).count()))
    assert counts[0] == (8, 8)
    assert counts[1] == (13, 12)
    assert counts[2] == (13, 12)
    at_t1 = versions_as_of(hist, runs[0][0]).filter("driver_code = 'BBB' AND round_number = 2").collect()
    at_t2 = versions_as_of(hist, runs[1][0]).filter("driver_code = 'BBB' AND round_number = 2").collect()
    assert [r["cumulative_points"] for r in at_t1] == [30.5]
    assert [r["cumulative_points"] for r in at_t2] == [28.0]
    # DDD's round 1 vanished from the source but its version stays open.
    assert hist.filter("driver_code = 'DDD' AND round_number = 1 AND valid_to IS NULL").count() == 1


def test_replay_equals_runs_applied_one_by_one(spark):
    rng = random.Random(7)
    codes = ["AAA", "BBB", "CCC", None]
    runs = []
    for day in range(1, 7):
        ts = dt.datetime(2024, 6, day, 23, 59, 59, 999999)
        rows = []
        for r in (1, 2):
            for c in codes:
                if rng.random() < 0.2:
                    continue  # the key vanishes at this run
                rows.append((2024, r, c, rng.choice([1, 2]), rng.choice([10.0, 12.5, None]), 0))
                if c is None and rng.random() < 0.3:
                    rows.append((2024, r, c, 3, 1.0, 0))  # a duplicated key is set aside
        runs.append((ts, rows))
    hist = None
    for ts, rows in runs:
        hist = snapshot_step(hist, _standings(spark, rows), ts, KEY, CHECKED)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    observations = None
    for ts, rows in runs:
        obs = _standings(spark, rows).withColumn("run_ts", F.lit(ts).cast("timestamp_ntz"))
        observations = obs if observations is None else observations.unionByName(obs)
    replayed = replay_history(observations, KEY, CHECKED, "run_ts")
    assert_same_rows(replayed.collect(), hist.select(*replayed.columns).collect())


def test_snapshot_history_from_the_archive_has_one_open_version_per_key(spark, data_dir):
    from pitwall import jobs

    hist = jobs.snapshot_driver_standings(spark, f"{data_dir}/sf0.1")
    open_per_key = hist.filter(F.col("valid_to").isNull()).groupBy(*KEY).count()
    assert open_per_key.filter("count > 1").count() == 0
    overlapping = (
        hist.alias("a")
        .join(hist.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in KEY])
        .filter(
            (F.col("a.scd_id") != F.col("b.scd_id"))
            & (F.col("a.valid_from") < F.coalesce(F.col("b.valid_to"), F.lit(dt.datetime(9999, 1, 1))))
            & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit(dt.datetime(9999, 1, 1))))
        )
    )
    assert overlapping.count() == 0
    assert hist.select("scd_id").distinct().count() == hist.count()

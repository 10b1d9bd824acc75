"""Properties that hold for any archive."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall import jobs


def test_first_cumulative_value_plus_round_points_gives_the_last(spark, data_dir):
    progression = jobs.championship_progression(spark, f"{data_dir}/sf0.1")
    # Groups whose code is unique per round, where the order of rows is defined.
    key = ["series", "season", "driver_code"]
    unique = progression.groupBy(*key, "round_number").count().groupBy(*key).agg(F.max("count").alias("m"))
    rows = progression.join(unique.filter("m = 1"), key, "left_semi").filter(F.col("driver_code").isNotNull())
    w = Window.partitionBy(*key).orderBy("round_number")
    last = Window.partitionBy(*key)
    check = rows.select(
        *key,
        F.first("cumulative_points").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first"),
        F.last("cumulative_points").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last"),
        F.sum("points_this_round").over(last).alias("deltas"),
    ).distinct()
    bad = check.filter(F.abs(F.col("first") + F.coalesce(F.col("deltas"), F.lit(0.0)) - F.col("last")) > 1e-9)
    assert check.count() > 0
    assert bad.count() == 0


def test_every_sample_is_tagged_at_least_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tagged = jobs.telemetry_by_lap(spark, folder)
    samples = spark.read.parquet(f"{folder}/car_telemetry.parquet")
    assert tagged.count() >= samples.count()
    keys = ["series", "season", "round_number", "driver", "session_time"]
    distinct_tagged = tagged.select(*keys).distinct().count()
    distinct_samples = samples.select(
        "series", "season", "round_number", F.col("Driver").alias("driver"), (F.col("SessionTime") / 1e9).alias("session_time")
    ).distinct().count()
    assert distinct_tagged == distinct_samples


def test_reruns_change_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    first = jobs.snapshot_driver_standings(spark, folder).collect()
    second = jobs.snapshot_driver_standings(spark, folder).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    names = ["mart_driver_standings_incremental", "snapshot_as_of", "ingest_race_laps", "season_schedule"]
    before = {n: sorted(map(tuple, getattr(jobs, n)(spark, folder).collect()), key=str) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = {n: sorted(map(tuple, getattr(jobs, n)(spark, folder).collect()), key=str) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for n in names:
        assert before[n] == after[n], n

"""Refreshes over the same folder: history survives reruns, bad files and failed runs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import history
from pitwall.sources import lake
from pitwall.sources.landed import Archive

from helpers import as_bag, assert_same_rows


def _history(spark, root, folder):
    schema = jobs.snapshot_driver_standings(spark, folder).schema
    return history.read_history(spark, f"{root}/history/snap_driver_standings", schema)


def test_reruns_keep_closed_versions(spark, data_dir, scratch):
    folder, root = f"{data_dir}/sf0.01", f"{scratch}/refreshed"
    # An earlier run saw other points for some drivers, so this refresh closes versions.
    source = jobs.stg_driver_standings(spark, folder)
    earlier = source.withColumn("cumulative_points", F.when(F.col("round_number") == 2, -1.0).otherwise(F.col("cumulative_points")))
    path = f"{root}/history/snap_driver_standings"
    history.record_run(None, earlier, dt.datetime(2020, 1, 1), path)
    corrected = source.filter("round_number = 2").count()
    assert corrected > 0
    jobs.refresh_season(spark, folder, root=root).collect()
    first = _history(spark, root, folder).collect()
    assert sum(r.valid_to is not None for r in first) == corrected
    report = {r.table_name: r.row_count for r in jobs.refresh_season(spark, folder, root=root).collect()}
    assert_same_rows(_history(spark, root, folder).collect(), first)
    assert report["snap_driver_standings"] == len(first)


def test_one_season_can_be_refreshed(spark, data_dir, scratch):
    folder, root = f"{data_dir}/sf0.01", f"{scratch}/refreshed"
    jobs.refresh_season(spark, folder, root=root).collect()
    path = f"{root}/lake/session/race_results"
    before = {s: os.listdir(f"{path}/{s}") for s in os.listdir(path) if s.startswith("season=")}
    season = max(before)
    jobs.refresh_season(spark, folder, season=int(season.split("=")[1]), root=root).collect()
    after = {s: os.listdir(f"{path}/{s}") for s in before}
    assert {s for s in before if before[s] != after[s]} == {season}


@pytest.fixture()
def archive_with_a_bad_file(spark, data_dir, scratch):
    """Results stored one file per round, one of which is cut short."""
    folder = f"{scratch}/archive"
    os.makedirs(folder)  # not a copy of the data folder, which may be read-only
    for table in ("api_responses", "session_schedule", "session_laps", "session_weather", "team_palette"):
        shutil.copyfile(f"{data_dir}/sf0.01/{table}.parquet", f"{folder}/{table}.parquet")
    results = spark.read.parquet(f"{data_dir}/sf0.01/session_results.parquet")
    rounds = [tuple(r) for r in results.select("series", "season", "round_number").distinct().orderBy("series", "season", "round_number").collect()]
    target = f"{folder}/session_results.parquet"
    for series, season, number in rounds:
        results.filter((F.col("series") == series) & (F.col("season") == season) & (F.col("round_number") == number)).coalesce(1).write.mode("append").parquet(target)
        if (series, season, number) == rounds[0]:
            bad = next(f for f in os.listdir(target) if f.startswith("part-"))
    with open(f"{target}/{bad}", "r+b") as file:
        file.truncate(200)
    os.remove(f"{target}/.{bad}.crc")
    return folder, rounds


def test_other_rounds_load_past_an_unreadable_file(spark, data_dir, archive_with_a_bad_file, scratch):
    folder, rounds = archive_with_a_bad_file
    before = as_bag(jobs.skipped_rounds(spark, f"{data_dir}/sf0.01").collect())
    lost = as_bag(jobs.skipped_rounds(spark, folder).collect()) - before
    assert lost == {(*rounds[0], "race_results"): 1}
    root = f"{scratch}/refreshed"
    report = {r.table_name: r.row_count for r in jobs.refresh_season(spark, folder, root=root).collect()}
    landed = spark.read.parquet(f"{root}/lake/session/race_results")
    scheduled = jobs.season_schedule(spark, folder).select("series", "season", "round_number")
    expected = {tuple(r) for r in scheduled.collect()} & set(rounds[1:])
    assert {tuple(r) for r in landed.select("series", "season", "round_number").distinct().collect()} == expected
    assert report["check_skipped_rounds"] == sum(before.values()) + 1


def test_jobs_store_their_tables_by_season(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    for job in (jobs.ingest_race_results, jobs.ingest_race_weather, jobs.ingest_race_laps, jobs.mart_race_results, jobs.mart_constructor_standings):
        df = job(spark, folder)
        seasons = {r[0] for r in df.select("season").distinct().collect()}
        stored = {f.split("season=")[1].split("/")[0] for f in df.inputFiles()}
        assert stored == {str(s) for s in seasons}, job.__name__


def test_only_a_missing_table_counts_as_empty(spark, scratch):
    schema = spark.range(1).schema
    assert lake.try_read(spark, f"{scratch}/nothing", schema) is None
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        lake.try_read(spark, "nowhere://x/y", schema)


def test_models_of_some_seasons_equal_those_rows_of_all(spark, data_dir):
    from pitwall.plans.graph import RaceModels

    archive = Archive(spark, f"{data_dir}/sf0.1")
    every = RaceModels(archive).championship_progression
    some = every.select("series", "season").distinct().orderBy("series", "season").limit(2)
    few = RaceModels(archive, seasons=some).championship_progression
    assert_same_rows(few.collect(), every.join(some, ["series", "season"], "left_semi").select(every.columns).collect())

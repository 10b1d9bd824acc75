"""Standings and session tables kept current from streams of landing files."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.sources import api
from pitwall.sources.sessions import SESSION_TABLES
from pitwall.streaming.sessions import start_session_streams, stored_table
from pitwall.streaming.standings import current_standings, quarantined, start_standings_streams

from helpers import assert_same_rows


def _land(batches, landing):
    """Each batch lands as one new Parquet file in the landing folder."""
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing, work):
    for q in start_standings_streams(spark, landing, work, files_per_batch=1):
        q.awaitTermination()


def test_stream_ends_equal_to_the_batch_ingest(spark, data_dir, scratch):
    responses = spark.read.parquet(f"{data_dir}/sf0.1/api_responses.parquet")
    rng = random.Random(3)
    # Shuffle arrival order and repeat some rows, so older documents arrive late.
    shuffled = responses.withColumn("__bucket", (F.rand(seed=rng.randrange(1000)) * 6).cast("int"))
    parts = [shuffled.filter(F.col("__bucket") == b).drop("__bucket") for b in range(6)]
    parts.append(responses.sample(fraction=0.2, seed=5))
    landing, work = f"{scratch}/landing", f"{scratch}/work"

    _land(parts[:3], landing)
    _run(spark, landing, work)  # stop part-way: only some files have landed
    partial = current_standings(spark, work).count()
    assert partial > 0

    _land(parts[3:], landing)
    _run(spark, landing, work)  # restart from the saved progress
    _run(spark, landing, work)  # nothing new: no change

    expected = api.ingest_driver_standings(responses)
    got = current_standings(spark, work)
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect())
    rejected = quarantined(spark, work)
    assert rejected.count() == rejected.select("response_id").distinct().count()
    assert_same_rows(
        rejected.select("response_id", "reason").collect(),
        api.validate_api_responses(responses).select("response_id", "reason").collect(),
    )


def test_any_archive_layout_gives_the_batch_result(spark, data_dir, scratch):
    """One file, a folder of files, and an archive in which no standings have landed."""
    responses = spark.read.parquet(f"{data_dir}/sf0.01/api_responses.parquet")
    responses.repartition(3).write.parquet(f"{scratch}/parts/api_responses.parquet")
    responses.filter("endpoint = 'drivers'").write.parquet(f"{scratch}/none/api_responses.parquet")
    for folder in (f"{data_dir}/sf0.01", f"{scratch}/parts", f"{scratch}/none"):
        got = jobs.standings_ingest_incremental(spark, folder)
        expected = jobs.ingest_driver_standings(spark, folder)
        assert got.columns == expected.columns
        assert_same_rows(got.collect(), expected.collect())


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_session_tables_end_equal_to_the_batch_ingest(spark, data_dir, scratch):
    archive, work = f"{data_dir}/sf0.1", f"{scratch}/work"
    schedule = jobs.season_schedule(spark, archive)
    paths = {name: f"{scratch}/landing/{name}" for name in SESSION_TABLES}
    expected = {"race_results": jobs.ingest_race_results, "race_laps": jobs.ingest_race_laps, "race_weather": jobs.ingest_race_weather}

    def run():
        for query in start_session_streams(spark, paths, schedule, work, files_per_batch=2):
            query.awaitTermination()

    parts = {}
    for name, table in SESSION_TABLES.items():
        # Landings arrive in parts and out of order.
        rows = spark.read.parquet(f"{archive}/{table}.parquet").withColumn("part", F.pmod(F.xxhash64("landed_at", "season", "round_number", F.rand(seed=4) < 0.3), F.lit(3)))
        parts[name] = [rows.filter(F.col("part") == k).drop("part") for k in range(3)]
        _land(parts[name][:2], paths[name])
    run()  # stop part-way, then restart from the saved progress
    for name in SESSION_TABLES:
        _land(parts[name][2:], paths[name])
    run()
    for name, job in expected.items():
        got, want = stored_table(spark, name, schedule, work), job(spark, archive)
        assert got.columns == want.columns
        assert_same_rows(got.collect(), want.collect())

    before = _files(f"{work}/race_results")
    run()  # nothing new
    assert _files(f"{work}/race_results") == before
    one = parts["race_results"][0].select("series", "season", "round_number").orderBy("series", "season", "round_number").limit(1)
    _land([parts["race_results"][0].join(one, ["series", "season", "round_number"], "left_semi").select(parts["race_results"][0].columns)], paths["race_results"])
    run()  # one race again: only its partition is written
    after = _files(f"{work}/race_results")
    race = one.first()
    changed = {f for f in before.keys() ^ after.keys()}
    assert changed and all(f"season={race.season}/round_number={race.round_number}/" in f for f in changed)


def test_session_job_reads_the_archive(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert_same_rows(jobs.session_ingest_incremental(spark, folder).collect(), jobs.ingest_race_results(spark, folder).collect())

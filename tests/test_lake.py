"""The season-partitioned lake, the raw-table load and the whole refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans.refresh import refresh
from pitwall.sources import lake
from pitwall.sources.landed import Archive

from helpers import assert_same_rows

ROWS = "series string, season bigint, round_number bigint, points double"


def test_replacing_a_season_keeps_the_others_and_can_empty_it(spark, scratch):
    path = f"{scratch}/lake/session/race_results"
    rows = spark.createDataFrame(
        [("f1", 2023, 1, 1.0), ("f1", 2024, 1, 2.0), ("f1", 2024, 2, 3.0)], ROWS
    )
    lake.replace_seasons(rows, path)
    schema = lake.lake_schema(rows)
    newer = spark.createDataFrame([("f1", 2024, 1, 9.0)], ROWS)
    lake.replace_season(newer, path, 2024)
    got = lake.read_table(spark, path, schema).collect()
    assert_same_rows(got, [("f1", 2023, 1, 1.0), ("f1", 2024, 1, 9.0)])
    lake.replace_season(newer, path, 2024)
    assert_same_rows(lake.read_table(spark, path, schema).collect(), got)
    lake.replace_season(newer.limit(0), path, 2024)
    assert_same_rows(lake.read_table(spark, path, schema).collect(), [("f1", 2023, 1, 1.0)])
    assert dict(lake.read_table(spark, path, schema).dtypes)["season"] == "bigint"
    one = lake.lake_scan(spark, f"{scratch}/lake", "session", "race_results", schema, season=2023)
    assert [tuple(r) for r in one.collect()] == [("f1", 2023, 1, 1.0)]


def test_lake_job_reads_back_the_landed_results(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = jobs.lake_replace_season(spark, folder)
    expected = jobs.ingest_race_results(spark, folder)
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect())


def test_raw_load_counts_files_and_rows_and_keeps_tables_without_files(spark, data_dir, scratch):
    report = {r["table_name"]: r for r in jobs.raw_load(spark, f"{data_dir}/sf0.01").collect()}
    assert len(report) == 7
    assert report["race_results"]["row_count"] == jobs.ingest_race_results(spark, f"{data_dir}/sf0.01").count()
    assert all(r["file_count"] > 0 for r in report.values())
    # A table whose lake folder holds no Parquet file keeps its previous rows.
    schema = lake.lake_schema(spark.createDataFrame([], ROWS))
    spark.createDataFrame([("f1", 2024, 1, 1.0)], ROWS).write.parquet(f"{scratch}/lake/api/drivers")
    lake.load_raw_tables(spark, f"{scratch}/lake", "keep_ns", f"{scratch}/wh", {"drivers": ("api", schema)})
    empty_lake = f"{scratch}/empty_lake"
    out = lake.load_raw_tables(spark, empty_lake, "keep_ns", f"{scratch}/wh", {"drivers": ("api", schema)})
    row = out.collect()[0]
    assert (row["file_count"], row["row_count"]) == (0, 1)


def test_refresh_builds_marts_checks_and_history(spark, data_dir, scratch):
    archive = Archive(spark, f"{data_dir}/sf0.01")
    run_ts = dt.datetime(2025, 3, 20, 23, 59, 59)
    report = {(r["stage"], r["table_name"]): r["row_count"] for r in refresh(spark, archive, scratch, run_ts=run_ts).collect()}
    assert report[("model", "check_not_null")] == 20
    assert report[("model", "mart_race_results")] == jobs.mart_race_results(spark, archive.folder).count()
    assert report[("model", "snap_driver_standings")] == jobs.stg_driver_standings(spark, archive.folder).count()
    # A second refresh at a later time over the same archive changes no version.
    again = refresh(spark, archive, scratch, run_ts=run_ts + dt.timedelta(days=7), namespace="raw_again")
    again_report = {(r["stage"], r["table_name"]): r["row_count"] for r in again.collect()}
    assert again_report[("model", "snap_driver_standings")] == report[("model", "snap_driver_standings")]
    assert again_report[("model", "mart_driver_standings")] == report[("model", "mart_driver_standings")]
    views = {t.name for t in spark.catalog.listTables()}
    assert "stg_race_results" in views
    assert spark.table("championship_progression").filter(F.col("season").isNull()).count() == 0

"""Physical plans: everything runs as JVM expressions, and selections reach the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans.graph import RaceModels
from pitwall.sources.landed import Archive

MODELS = [
    "drivers",
    "driver_standings",
    "race_results",
    "race_laps",
    "mart_race_results",
    "championship_progression",
    "mart_constructor_standings",
]
PURE_QUERIES = [
    "final_driver_standings",
    "percent_of_leader",
    "race_podium",
    "driver_season_summary",
    "fastest_lap_telemetry",
    "telemetry_by_lap",
    "check_not_null",
]


def _models(spark, data_dir):
    return RaceModels(Archive(spark, f"{data_dir}/sf0.01"))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", MODELS + PURE_QUERIES)
def test_no_python_evaluation(spark, data_dir, name):
    df = getattr(_models(spark, data_dir), name) if name in MODELS else getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_season_selection_reaches_the_session_scan(spark, data_dir):
    mart = _models(spark, data_dir).mart_race_results.filter(F.col("season") == 2025)
    assert "EqualTo(season,2025)" in _plan(mart)


def _columns_read(df, marker) -> set[str]:
    """Columns in the scans whose schema has ``marker``."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", _plan(df))
    return {field.split(":")[0] for schema in schemas if f"{marker}:" in schema for field in schema.split(",")}


def test_scans_read_only_the_needed_columns(spark, data_dir):
    folder, race = f"{data_dir}/sf0.01", {"series", "season", "round_number"}
    samples = {"Driver", "SessionTime", "Speed", "Throttle", "Brake", "nGear", "DRS"}
    assert _columns_read(jobs.fastest_lap_telemetry(spark, folder), "SessionTime") == race | samples
    assert _columns_read(jobs.most_wins(spark, folder), "Position") <= race | {"landed_at", "DriverNumber", "Abbreviation", "FullName", "Position"}
    laps = {"Driver", "DriverNumber", "LapNumber", "LapTime", "IsPersonalBest", "LapStartTime", "landed_at"}
    assert _columns_read(jobs.fastest_lap(spark, folder), "LapTime") == race | laps


def test_bodies_are_chosen_before_they_are_moved(spark, data_dir):
    """The endpoint is tested before any JSON is parsed, and no body is grouped or sorted to find the latest."""
    plan = _plan(_models(spark, data_dir).driver_standings)
    condition = next(line for line in plan.splitlines() if line.startswith("Condition") and "from_json" in line)
    assert condition.index("driverstandings") < condition.index("from_json")
    assert not re.search(r"max\(struct\([^)]*payload", plan)


def test_palette_lookup_is_broadcast(spark, data_dir):
    plan = _plan(jobs.team_colour_lookup(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan


def test_samples_meet_laps_without_a_single_partition(spark, data_dir):
    for job in (jobs.fastest_lap_telemetry, jobs.telemetry_by_lap):
        plan = _plan(job(spark, f"{data_dir}/sf0.01"))
        assert "SinglePartition" not in plan and "BroadcastHashJoin" in plan

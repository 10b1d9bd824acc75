"""The live board and the overdue alerts, fed in parts, in any order, with stops in between."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
from collections import defaultdict

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall import jobs
from pitwall.functions.schemas import LANDED
from pitwall.streaming import live_board, overdue

RACE = ("series", "season", "round_number")


def _parts(df, folder, n):
    """The rows dealt over ``n`` files without order, in a waiting folder."""
    waiting = f"{folder}-waiting"
    df.repartition(n, F.rand(3)).write.parquet(waiting)
    os.makedirs(folder)
    return [f"{waiting}/{name}" for name in sorted(os.listdir(waiting)) if name.startswith("part-")]


def _land(files, folder):
    for path in files:
        shutil.copyfile(path, f"{folder}/{os.path.basename(path)}")


def _plain_board(laps, samples):
    latest = defaultdict(lambda: dt.datetime.min)
    for r in laps:
        latest[tuple(r[c] for c in RACE)] = max(latest[tuple(r[c] for c in RACE)], r.landed_at)
    own, seen = defaultdict(set), defaultdict(set)
    for r in laps:
        race = tuple(r[c] for c in RACE)
        if r.landed_at == latest[race]:
            own[*race, r.Driver].add((r.DriverNumber, r.LapNumber, r.LapTime, r.Deleted))
    for r in samples:
        seen[*(r[c] for c in RACE), r.Driver].add((r.SessionTime, r.Speed))
    out = []
    for key in set(own) | set(seen):
        times = sorted(t for t, _ in seen[key])
        runs = sum(b - a > 10 * 10**9 for a, b in zip(times, times[1:])) + bool(times)
        best = min((t for _, _, t, deleted in own[key] if t is not None and not deleted), default=None)
        out.append((
            *key, len(own[key]), max((n for _, n, _, _ in own[key]), default=None), best and best / 1e9,
            times[-1] / 1e9 if times else None, max((s for _, s in seen[key] if not math.isnan(s)), default=None), runs,
        ))
    return out


@pytest.mark.parametrize("archive", ["sf0.01", "odd"])
def test_board_in_parts_equals_the_whole_tables(spark, data_dir, scratch, archive):
    tables = {t: spark.read.schema(LANDED[t]).parquet(f"{data_dir}/{archive}/{t}.parquet") for t in live_board.TABLES}
    expected = _plain_board(tables["session_laps"].collect(), tables["car_telemetry"].collect())
    assert_same_rows(jobs.live_lap_summary(spark, f"{data_dir}/{archive}").collect(), expected)
    files = {t: _parts(df, f"{scratch}/{t}", 5) for t, df in tables.items()}
    paths, work = {t: f"{scratch}/{t}" for t in tables}, f"{scratch}/work"
    for step in (slice(0, 2), slice(2, 5), slice(5, 5)):  # the last start finds nothing new
        for table, own in files.items():
            _land(own[step], f"{scratch}/{table}")
        for query in live_board.start_board_streams(spark, paths, work, files_per_batch=2):
            query.awaitTermination()
        assert live_board.current_board(spark, work).count() > 0
    assert_same_rows(live_board.current_board(spark, work).collect(), expected)


def test_repeated_batches_change_nothing(spark, data_dir, scratch):
    samples = spark.read.schema(LANDED["car_telemetry"]).parquet(f"{data_dir}/sf0.001/car_telemetry.parquet")
    merge = live_board._merge_batch("car_telemetry", scratch)
    for number, batch in ((0, samples), (0, samples), (1, samples.limit(50)), (1, samples.limit(50))):
        merge(batch, number)
        board = live_board.current_board(spark, scratch).collect()
    live_board._merge_batch("car_telemetry", f"{scratch}/once")(samples, 0)
    assert_same_rows(board, live_board.current_board(spark, f"{scratch}/once").collect())


def _due(day):
    at = day + dt.timedelta(hours=6 - day.hour, minutes=-day.minute)
    while at.weekday() or at <= day:
        at += dt.timedelta(days=1)
    return at + dt.timedelta(days=1)


def _plain_alerts(schedule, results):
    clock = max((r.landed_at for r in results), default=None)
    first = {}
    for r in results:
        race = tuple(r[c] for c in RACE)
        first[race] = min(first.get(race, r.landed_at), r.landed_at)
    out = []
    for r in schedule:
        race, due = (r.series, r.season, r.round_number), _due(dt.datetime.fromisoformat(r.event_date))
        if clock and due < clock and not (race in first and first[race] <= due):
            out.append((*race, r.event_name, due, first.get(race)))
    return out


@pytest.mark.parametrize("archive", ["sf0.1", "odd"])
def test_alerts_of_an_archive(spark, data_dir, scratch, archive):
    folder = f"{data_dir}/{archive}"
    results = spark.read.parquet(f"{folder}/session_results.parquet")
    expected = _plain_alerts(jobs.season_schedule(spark, folder).collect(), results.collect())
    assert_same_rows(jobs.overdue_results(spark, folder).collect(), expected)
    schedule = spark.read.parquet(f"{folder}/session_schedule.parquet")
    names = {"schedule": _parts(schedule, f"{scratch}/schedule", 2), "results": _parts(results, f"{scratch}/results", 4)}
    for step in (slice(0, 1), slice(1, 9)):
        for name, own in names.items():
            _land(own[step], f"{scratch}/{name}")
        overdue.start_overdue_stream(spark, f"{scratch}/schedule", f"{scratch}/results", f"{scratch}/work", 1).awaitTermination()
    assert_same_rows(overdue.current_alerts(spark, f"{scratch}/work").collect(), expected)


def test_an_alert_is_raised_once_and_withdrawn_by_a_late_row(spark, scratch):
    # A season made up for the test: races on a Sunday and on a Monday.
    day = dt.datetime(2024, 3, 3)
    races = [("s", 2024, 1, "Sunday", day), ("s", 2024, 2, "Monday", day + dt.timedelta(days=1)), ("s", 2024, 3, "Later", day + dt.timedelta(days=7))]
    schedule = [(s, y, n, e, d, "x", "y", "conventional") for s, y, n, e, d in races]
    columns = StructType.fromDDL(LANDED["session_results"]).names

    def results(number, landed):
        row = {"series": "s", "season": 2024, "round_number": number, "landed_at": landed}
        return [tuple(row.get(c) for c in columns)]

    def batch(planned, landed):
        return overdue.news(spark.createDataFrame(planned, LANDED["session_schedule"]), spark.createDataFrame(landed, LANDED["session_results"]))

    watch, due = overdue._watch(scratch), dt.datetime(2024, 3, 5, 6)
    watch(batch(schedule, results(9, due)), 0)
    assert overdue.current_alerts(spark, scratch).count() == 0  # due, but not overdue
    for number in (1, 1, 2):  # a repeated batch, then one without news of these races
        watch(batch([], results(9, due + dt.timedelta(seconds=number))), number)
    assert {tuple(r) for r in overdue.current_alerts(spark, scratch).collect()} == {("s", 2024, 1, "Sunday", due, None), ("s", 2024, 2, "Monday", due, None)}
    watch(batch([], results(1, due) + results(2, due + dt.timedelta(hours=1))), 3)
    assert [tuple(r) for r in overdue.current_alerts(spark, scratch).collect()] == [("s", 2024, 2, "Monday", due, due + dt.timedelta(hours=1))]
    told = sorted((r.batch_id, r.round_number, r.event) for r in overdue.alert_log(spark, scratch).collect())
    assert told == [(1, 1, "raised"), (1, 2, "raised"), (3, 1, "withdrawn"), (3, 2, "landed late")]

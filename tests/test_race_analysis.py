"""Race analysis jobs against plain versions of the same calculations."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import pace, ratings, stints
from pitwall.sources import lake

ARCHIVES = ["sf0.01", "odd"]


def _races(rows, *keys):
    out = defaultdict(list)
    for row in rows:
        out[tuple(row[k] for k in keys)].append(row)
    return out


def _cheapest(times, cost):
    """Every cut of a short series, by the stated order of preference."""
    best = None
    for n in range(len(times)):
        for inner in itertools.combinations(range(1, len(times)), n):
            ends = [*inner, len(times)]
            parts = [times[a:b] for a, b in zip([0, *ends], ends)]
            total = sum(sum((t - sum(p) / len(p)) ** 2 for t in p) for p in parts) + cost * len(parts)
            key = (round(total, 7), len(parts), [-len(p) for p in parts])
            best = min(best, (key, ends)) if best else (key, ends)
    return best[1]


def test_segments_equal_the_best_of_all_cuts():
    draw = np.random.default_rng(4)
    for n in (1, 2, 5, 9):
        for _ in range(30):
            times = np.round(90 + draw.integers(0, 3, n) * 4.0 + draw.integers(0, 2, n) * 0.5, 3)  # many ties
            assert pace.cut_into_segments(times, 10.0) == _cheapest(times.tolist(), 10.0)
    assert pace.cut_into_segments(np.array([90.0, 90.0, 97.0]), 10.0) == [2, 3]


@pytest.mark.parametrize("archive", ARCHIVES)
def test_pace_changes_describe_their_laps(spark, data_dir, archive):
    key = ("series", "season", "round_number", "driver_number")
    laps = _races(jobs.ingest_race_laps(spark, f"{data_dir}/{archive}").filter("lap_time IS NOT NULL").collect(), *key)
    found = _races(jobs.pace_changes(spark, f"{data_dir}/{archive}").collect(), *key)
    assert set(found) == set(laps)
    for driver, segments in found.items():
        own = sorted((lap.lap_number, lap.lap_time) for lap in laps[driver])
        ends = pace.cut_into_segments(np.array([t for _, t in own]))
        mean = None
        for number, (row, a, b) in enumerate(zip(sorted(segments, key=lambda r: r.segment), [0, *ends], ends, strict=False), 1):
            part, before = own[a:b], mean
            mean = sum(t for _, t in part) / len(part)
            assert (row.segment, row.first_lap, row.last_lap, row.laps) == (number, part[0][0], part[-1][0], len(part))
            assert row.mean_lap_time == pytest.approx(mean)
            assert row.change == (None if before is None else pytest.approx(mean - before, abs=1e-9))
        assert len(segments) == len(ends)


def test_lap_time_distribution_is_close_to_the_exact_shares(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    times = _races(jobs.ingest_race_laps(spark, folder).filter("lap_time IS NOT NULL").collect(), "series", "circuit")
    got = jobs.lap_time_distribution(spark, folder).collect()
    assert {(r.series, r.circuit) for r in got} == set(times)
    for row in got:
        own = np.array([lap.lap_time for lap in times[row.series, row.circuit]])
        assert (row.laps, row.fastest, row.slowest) == (len(own), own.min(), own.max())
        assert row.races == len({(lap.season, lap.round_number) for lap in times[row.series, row.circuit]})
        values = [row.fastest, row.p05, row.p25, row.p50, row.p75, row.p95, row.slowest]
        assert values == sorted(values)
        for name, q in pace.SHARES.items():
            assert (own < row[name]).mean() <= q + 0.02 and (own <= row[name]).mean() >= q - 0.02


def test_a_race_landing_again_replaces_only_its_own_summary(spark, data_dir, scratch):
    laps = jobs.ingest_race_laps(spark, f"{data_dir}/sf0.01")
    path = f"{scratch}/summaries"
    summaries = pace.lap_time_summaries(laps)
    pace.store_summaries(summaries, path)
    race = laps.select("series", "season", "round_number").distinct().orderBy("series", "season", "round_number").first()
    mine = (F.col("series") == race.series) & (F.col("season") == race.season) & (F.col("round_number") == race.round_number)
    files = set(spark.read.parquet(path).filter(~mine).inputFiles()) - set(spark.read.parquet(path).filter(mine).inputFiles())
    changed = laps.withColumn("lap_time", F.when(mine, F.col("lap_time") + 5).otherwise(F.col("lap_time")))
    pace.store_summaries(pace.lap_time_summaries(changed.filter(mine)), path)
    stored = lake.read_table(spark, path, summaries.schema)
    assert files <= set(stored.inputFiles())
    expected = pace.lap_time_distribution(pace.lap_time_summaries(changed))
    assert_same_rows(pace.lap_time_distribution(stored).drop(*pace.SHARES).collect(), expected.drop(*pace.SHARES).collect())
    nothing = changed.filter(mine).withColumn("lap_time", F.lit(None).cast("double"))
    pace.store_summaries(pace.lap_time_summaries(nothing), path)
    left = pace.lap_time_distribution(lake.read_table(spark, path, summaries.schema)).agg(F.sum("laps")).first()[0]
    assert left == laps.filter(~mine).filter("lap_time IS NOT NULL").count()


@pytest.mark.parametrize("archive", ARCHIVES)
def test_ratings_are_the_likeliest_strengths(spark, data_dir, archive):
    """The sum to maximise is strictly concave, so a slope of zero proves the maximum."""
    results = jobs.stg_race_results(spark, f"{data_dir}/{archive}").filter("finish_position IS NOT NULL").collect()
    got = jobs.driver_ratings(spark, f"{data_dir}/{archive}").collect()
    strength = {(r.series, r.kind, r.name): (r.rating - 1500) * math.log(10) / 400 for r in got}
    slope, races = {k: -s for k, s in strength.items()}, defaultdict(set)
    for race, field in _races(results, "series", "season", "round_number").items():
        sides = [(r.finish_position, [(r.series, "driver", r.driver_number), (r.series, "team", r.team_name)]) for r in field]
        for _, own in sides:
            for name in own:
                races[name].add(race)
        for (p, a), (q, b) in itertools.product(sides, sides):
            if p < q:
                upset = 1 / (1 + math.exp(sum(strength[x] for x in a) - sum(strength[x] for x in b)))
                for x in a:
                    slope[x] += upset
                for x in b:
                    slope[x] -= upset
    assert {(r.series, r.kind, r.name): r.races for r in got} == {k: len(v) for k, v in races.items()}
    assert max(map(abs, slope.values())) < 1e-6


def test_a_lone_finisher_keeps_the_average(spark):
    rows = [("s", 1, 1, "7", "Solo", 1), ("s", 1, 1, "8", "Solo", None)]  # made up for the test
    results = spark.createDataFrame(rows, "series string, season long, round_number long, driver_number string, team_name string, finish_position long")
    assert sorted(map(tuple, ratings.driver_ratings(results).collect())) == [("s", "driver", "7", 1, 1500.0), ("s", "team", "Solo", 1, 1500.0)]


def _plain_paths(rows):
    met, mates = set(), defaultdict(set)
    for field in _races(rows, "series", "season", "round_number").values():
        for a, b in itertools.permutations(field, 2):
            met.add((a.series, a.driver_number, b.driver_number))
            if a.team_name == b.team_name and a.driver_number != b.driver_number:
                mates[a.series, a.driver_number].add(b.driver_number)
    out = {}
    for series, start in {(r.series, r.driver_number) for r in rows}:
        steps, queue = {start: 0}, [start]
        for at in queue:
            for other in mates[series, at] - set(steps):
                steps[other] = steps[at] + 1
                queue.append(other)
        out |= {(series, start, b): n for b, n in steps.items() if start < b and (series, start, b) not in met}
    return out, mates


@pytest.mark.parametrize("archive", ["sf0.1", "odd", None])
def test_comparison_paths_are_shortest_chains(spark, data_dir, archive):
    if archive:
        results = jobs.stg_race_results(spark, f"{data_dir}/{archive}")
    else:  # made up for the test: a chain of pairs, one pair a race, and drivers out of reach
        rows = [("s", 1, n, str(d), "t") for n in range(12) for d in (n + 10, n + 11)] + [("s", 1, 40, "90", "t"), ("u", 1, 0, "10", "t")]
        results = spark.createDataFrame(rows, "series string, season long, round_number long, driver_number string, team_name string")
    expected, mates = _plain_paths(results.collect())
    got = {(r.series, r.driver_a, r.driver_b): r for r in ratings.driver_comparison_paths(results).collect()}
    assert {k: r.links for k, r in got.items()} == expected
    for (series, a, b), row in got.items():
        assert (row.path[0], row.path[-1], len(set(row.path))) == (a, b, row.links + 1)
        assert all(y in mates[series, x] for x, y in itertools.pairwise(row.path))
    assert archive or len(got) == 66


def _trace(start, finish, samples):
    """(elapsed at each percent) of a lap by walking along its samples."""
    speeds = defaultdict(list)
    for time, speed in samples:
        speeds[time].append(speed)
    times = sorted(speeds)
    stretches = [(start if i == 0 else t, (times[i + 1 :] or [finish])[0], sum(speeds[t]) / len(speeds[t]) / 3.6) for i, t in enumerate(times)]
    total = sum(v * (b - a) for a, b, v in stretches)
    if total <= 0:
        return None, 0
    out, covered, p = [0.0], 0.0, 1
    for a, b, v in stretches:
        while p <= 100 and v > 0 and covered + v * (b - a) >= total * p / 100 - 1e-7 * total:
            out.append(a - start + (total * p / 100 - covered) / v)
            p += 1
        covered += v * (b - a)
    return out, total


@pytest.mark.parametrize("archive", ARCHIVES)
def test_speed_comparison_equals_a_walk_along_each_lap(spark, data_dir, archive):
    folder = f"{data_dir}/{archive}"
    candidates = jobs.ingest_race_laps(spark, folder).filter("lap_time IS NOT NULL AND is_personal_best").collect()
    best = {k: min(v, key=lambda r: (r.lap_time, r.lap_number, r.driver_number)) for k, v in _races(candidates, "series", "season", "round_number", "driver").items()}
    samples = defaultdict(set)
    for r in jobs.telemetry_by_lap(spark, folder).filter("lap_number IS NOT NULL").collect():
        lap = best.get((r.series, r.season, r.round_number, r.driver))
        if lap and lap.lap_number == r.lap_number and lap.lap_start_time <= r.session_time < lap.lap_start_time + lap.lap_time and r.speed >= 0:
            samples[r.series, r.season, r.round_number, r.driver].add(tuple(r))
    got = _races(jobs.lap_speed_comparison(spark, folder).collect(), "series", "season", "round_number", "driver")
    fastest = {tuple(r[:3]): r.driver for r in jobs.fastest_lap(spark, folder).collect()}
    traces = {}
    for key, lap in best.items():
        points = [(r[4], r[6]) for r in samples[key]]
        trace, distance = _trace(lap.lap_start_time, lap.lap_start_time + lap.lap_time, points) if points else (None, 0)
        if trace:
            traces[key] = trace, distance
    assert set(got) == set(traces)
    for key, rows in got.items():
        trace, distance = traces[key]
        rows.sort(key=lambda r: r.percent)
        assert [r.percent for r in rows] == list(range(101))
        assert [r.elapsed for r in rows] == pytest.approx(trace, abs=1e-4)
        other = traces.get((*key[:3], fastest[key[:3]]))
        assert [r.fastest_elapsed for r in rows] == (pytest.approx(other[0], abs=1e-4) if other else [None] * 101)
        assert rows[0].speed is None
        assert sum(distance / 100 / r.speed * 3.6 for r in rows[1:]) == pytest.approx(trace[-1], rel=1e-6)
    assert Counter(len(r) for r in got.values()) == {101: len(got)}


def test_more_samples_are_summarised_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(stints, "SAMPLES_PER_TASK", 100)
    names = "series string, season long, round_number long, driver string, session_time double, lap_number double"
    values = "speed double, throttle double, brake boolean, n_gear long, drs long"
    rows = [("f", 2024, 1, "AAA", float(n % 10), n // 10 / 2, 90.0, 50.0, True, 3, 0) for n in range(2000)]
    tagged = spark.createDataFrame(rows, f"{names}, {values}")
    laps = stints.lap_telemetry_summary(tagged, 2000).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.lap_number for row in laps) == [n / 2 for n in range(200)]
    assert {(row.samples, row.distance_m) for row in laps} == {(10, 225.0)}
    of_task = Counter()
    for row in laps:
        of_task[row.task] += row.samples
    assert max(of_task.values()) <= 300


def test_samples_stay_where_they_met_their_laps(spark, data_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = jobs.lap_telemetry_summary(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    after_join = plan[: plan.index("SortMergeJoin")].splitlines()
    moved = [below for line, below in itertools.pairwise(after_join) if "Exchange" in line]
    assert len(moved) == 1 and "HashAggregate" in moved[0]  # summaries, not samples


def test_a_lap_is_summarised_whole_when_it_lies_in_several_stretches(spark):
    names = "series string, season long, round_number long, driver string, session_time double, lap_number double"
    values = "speed double, throttle double, brake boolean, n_gear long, drs long"
    lap = ("f", 2024, 1, None)
    readings = [(280.0, 36.0), (299.0, 72.0), (299.0, 144.0), (301.0, 36.0), (301.0, None), (650.0, 360.0), (651.0, 0.0)]
    rows = [(*lap, at, 7.0, speed, 50.0, at < 300, None, 0) for at, speed in readings]
    tagged = spark.createDataFrame([*rows, *rows[:3]], f"{names}, {values}")  # repeats count once
    (row,) = stints.lap_telemetry_summary(tagged, len(rows)).collect()
    metres = 10 * 19 + (20 + 40) / 2 * 2 + 10 / 2 * 349 + 100 * 1
    expected = (*lap, 7.0, 7, 360.0, 0.0, 648 / 7, 50.0, 3 / 7, None, metres)
    assert_same_rows([row], [expected])

"""A small invented season worked out by hand: four drivers, three rounds.

``DDD`` raced but is missing from the driver list; round 3 has standings but
no results; DDD's round 3 position is published as 0.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.plans import championship, constructor, driver, models, race, season
from pitwall.plans.quality import NOT_NULL_RULES
from pitwall.operators.quality import check_not_null

RESULTS = [
    # round, code, team, finish, grid, points, status
    (1, "AAA", "Red", 1, 2, 25.0, "Finished"),
    (1, "BBB", "Blue", 2, 1, 18.0, "Finished"),
    (1, "CCC", "Red", 3, 4, 15.0, "Finished"),
    (1, "DDD", "Blue", 4, 3, 12.0, "Lapped"),
    (2, "AAA", "Red", None, 1, 0.0, "Accident"),
    (2, "BBB", "Blue", 1, 3, 12.5, "Finished"),
    (2, "CCC", "Blue", 2, 2, 9.0, "Finished"),
    (2, "DDD", "Red", 3, 4, 7.5, "Lapped"),
]

STANDINGS = [
    # round, code, position, points, wins
    (1, "AAA", 1, 25.0, 1),
    (1, "BBB", 2, 18.0, 0),
    (1, "CCC", 3, 15.0, 0),
    (1, "DDD", 4, 12.0, 0),
    (2, "AAA", 2, 25.0, 1),
    (2, "BBB", 1, 30.5, 1),
    (2, "CCC", 3, 24.0, 0),
    (2, "DDD", 4, 19.5, 0),
    (3, "AAA", 1, 50.0, 2),
    (3, "BBB", 2, 48.5, 1),
    (3, "CCC", 3, 39.0, 0),
    (3, "DDD", 0, 19.5, 0),
]

STG_RESULTS = (
    "series string, season bigint, round_number bigint, event_name string, event_date string, "
    "circuit string, country string, driver_number string, driver_code string, driver_name string, "
    "team_name string, finish_position bigint, grid_position bigint, points double, status string"
)
STG_DRIVERS = (
    "series string, season bigint, driver_id string, driver_code string, permanent_number bigint, "
    "given_name string, family_name string, full_name string, date_of_birth date, nationality string"
)
STG_STANDINGS = (
    "series string, season bigint, round_number bigint, driver_id string, driver_code string, "
    "championship_position bigint, cumulative_points double, cumulative_wins bigint"
)


@pytest.fixture(scope="module")
def frames(spark):
    results = spark.createDataFrame(
        [
            ("f1", 2024, r, f"Race {r}", f"2024-0{r}-01 00:00:00", "C", "X", str(i), code, code, team, fin, grid, pts, st)
            for i, (r, code, team, fin, grid, pts, st) in enumerate(RESULTS)
        ],
        STG_RESULTS,
    )
    drivers = spark.createDataFrame(
        [
            ("f1", 2024, code.lower(), code, None, code, code, code, dt.date(1990, 1, 1), "N" + code)
            for code in ("AAA", "BBB", "CCC")
        ],
        STG_DRIVERS,
    )
    standings = spark.createDataFrame(
        [("f1", 2024, r, code.lower(), code, p, pts, w) for r, code, p, pts, w in STANDINGS],
        STG_STANDINGS,
    )
    enriched = models.race_results_enriched(results, drivers)
    mart = models.mart_race_results(enriched)
    meta = models.race_meta(results)
    progression = models.championship_progression(standings, drivers, meta)
    return {"enriched": enriched, "mart": mart, "progression": progression, "meta": meta}


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_positions_gained_keep_the_stored_sign(frames):
    rows = _by(frames["mart"].collect(), "round_number", "driver_code")
    expected = {
        "AAA": (-1, None),
        "BBB": (1, -2),
        "CCC": (-1, 0),
        "DDD": (1, -1),
    }
    for code, (r1, r2) in expected.items():
        assert rows[(1, code)]["positions_gained"] == r1
        assert rows[(2, code)]["positions_gained"] == r2


def test_progression_lags_and_round_points(frames):
    rows = frames["progression"].collect()
    assert len(rows) == 12
    by = _by(rows, "round_number", "driver_code")
    prev = {"AAA": (None, 1, 2), "BBB": (None, 2, 1), "CCC": (None, 3, 3), "DDD": (None, 4, 4)}
    delta = {"AAA": (None, 0, 25), "BBB": (None, 12.5, 18), "CCC": (None, 9, 15), "DDD": (None, 7.5, 0)}
    for code in prev:
        assert tuple(by[(r, code)]["prev_championship_position"] for r in (1, 2, 3)) == prev[code]
        assert tuple(by[(r, code)]["points_this_round"] for r in (1, 2, 3)) == delta[code]
    assert by[(1, "DDD")]["driver_name"] is None
    assert by[(3, "AAA")]["event_name"] is None


def test_final_standings_order_and_podium(frames):
    final = season.final_driver_standings(frames["progression"]).collect()
    assert [r["driver_code"] for r in final] == ["DDD", "AAA", "BBB", "CCC"]
    podium = season.season_podium(season.final_driver_rows(frames["progression"])).collect()
    assert sorted((r["place"], r["driver_code"]) for r in podium) == [(1, "AAA"), (2, "BBB"), (3, "CCC")]


def test_percent_of_leader(frames):
    finals = season.final_driver_rows(frames["progression"])
    teams = finals.limit(0).select(
        "series", "season", "pos", F.col("driver_name").alias("constructor_name"), "points"
    )
    rows = season.percent_of_leader(finals, teams).collect()
    pct = {r["name"]: r["pct"] for r in rows}
    assert pct == {"AAA": 100.0, "BBB": 96.0, "CCC": 78.0, None: 38.0}


def test_most_wins_and_podiums_break_ties_by_name(frames):
    wins = season.most_wins(frames["mart"]).collect()
    pods = season.most_podiums(frames["mart"]).collect()
    assert [(r["driver_name"], r["wins"]) for r in wins] == [("AAA", 1)]
    assert [(r["driver_name"], r["podiums"]) for r in pods] == [("BBB", 2)]


def test_driver_summary_and_primary_team(frames):
    summary = _by(driver.driver_season_summary(frames["mart"]).collect(), "driver_name")
    expected = {
        "AAA": (1, 1, 25, 1, 1.0),
        "BBB": (1, 2, 30, 0, 1.5),
        "CCC": (0, 2, 24, 0, 2.5),
        "DDD": (0, 1, 19, 2, None),
    }
    for name, values in expected.items():
        r = summary[(name,)]
        assert (r["wins"], r["podiums"], r["points_whole"], r["retirements"], r["mean_finish"]) == values
    teams = _by(driver.driver_primary_team(frames["mart"]).collect(), "driver_name")
    assert {k[0]: v["primary_team"] for k, v in teams.items()} == {
        "AAA": "Red",
        "BBB": "Blue",
        "CCC": "Blue",
        "DDD": "Blue",
    }


def test_race_summary_podium_and_gainer(frames):
    summary = _by(race.race_summary(frames["mart"]).collect(), "round_number")
    assert (summary[(1,)]["retirements"], summary[(1,)]["total_points"]) == (1, 70)
    assert (summary[(2,)]["retirements"], summary[(2,)]["total_points"]) == (2, 29)
    podium = race.race_podium(frames["mart"]).collect()
    assert sorted((r["round_number"], r["slot"], r["driver_name"]) for r in podium) == [
        (1, 1, "AAA"),
        (1, 2, "BBB"),
        (1, 3, "CCC"),
    ]
    gainer = _by(race.biggest_gainer(frames["mart"]).collect(), "round_number")
    assert gainer[(1,)]["driver_name"] == "BBB"
    assert gainer[(2,)]["driver_name"] == "CCC"


def test_podium_fallback_fills_a_slot_with_the_kth_finisher(spark):
    # Made-up race: nobody is classified second, so slot 2 falls back to the
    # second finisher, who also holds slot 3.
    mart = spark.createDataFrame(
        [
            ("f1", 2024, 1, "A", "A", "T", 1, 1, 25.0, False),
            ("f1", 2024, 1, "B", "B", "T", 3, 2, 15.0, False),
            ("f1", 2024, 1, "C", "C", "T", 4, 3, 12.0, False),
        ],
        "series string, season bigint, round_number bigint, driver_name string, driver_code string, "
        "team_name string, finish_position bigint, grid_position bigint, points double, did_not_finish boolean",
    )
    rows = race.race_podium(mart).collect()
    assert sorted((r["slot"], r["driver_name"]) for r in rows) == [(1, "A"), (2, "B"), (3, "B")]


def test_not_null_rules_find_the_missing_finish(frames):
    m = frames
    models_by_name = {
        "race_results_enriched": m["enriched"],
        "championship_progression": m["progression"],
        "mart_race_results": m["mart"],
        "mart_driver_standings": m["progression"],
        "mart_constructor_standings": m["progression"].withColumnRenamed("driver_code", "constructor_id"),
    }
    report = check_not_null(
        (name, models_by_name[name], cols) for name, cols in NOT_NULL_RULES.items()
    ).collect()
    assert len(report) == 20
    failing = [(r["model_name"], r["column_name"], r["failures"]) for r in report if not r["passed"]]
    assert failing == [("mart_race_results", "finish_position", 1)]


def test_top_drivers_let_a_zero_position_in(frames):
    finals = season.final_driver_rows(frames["progression"])
    top = championship.top_drivers(finals, 3).collect()
    assert [r["driver_code"] for r in top] == ["DDD", "AAA", "BBB"]
    progression = championship.top_drivers_progression(
        frames["progression"], championship.top_drivers(finals, 3)
    ).collect()
    # DDD has no name, so only AAA and BBB are matched, three rounds each.
    assert sorted({r["driver_name"] for r in progression}) == ["AAA", "BBB"]
    assert len(progression) == 6


def test_constructor_margin_without_runner_up(spark):
    finals = spark.createDataFrame(
        [("f1", 2024, 1, "Solo", "X", 40.7, 2)],
        "series string, season bigint, pos bigint, constructor_name string, "
        "constructor_nationality string, points double, wins bigint",
    )
    row = constructor.constructor_winning_margin(finals).collect()[0]
    assert (row["champion"], row["champion_points"], row["runner_up"], row["margin"]) == ("Solo", 40, None, 0)
    assert constructor.constructor_podium(finals).count() == 0


def test_documented_gain_sign_flips_the_stored_one(spark, frames):
    results = frames["mart"]
    stored = {(r["round_number"], r["driver_code"]): r["positions_gained"] for r in results.collect()}
    drivers = spark.createDataFrame([], STG_DRIVERS)
    stg = frames["enriched"].select(
        "series", "season", "round_number", "event_name", "event_date", "circuit", "country",
        "driver_number", "driver_code", "driver_name", "team_name", "finish_position",
        "grid_position", "points", "status",
    )
    documented = models.race_results_enriched(stg, drivers, gain_sign="documented").collect()
    for r in documented:
        s = stored[(r["round_number"], r["driver_code"])]
        assert r["positions_gained"] == (None if s is None else -s)

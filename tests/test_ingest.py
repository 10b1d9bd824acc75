"""Validation and flattening of API documents, and landing of session files.

All documents and session rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from pitwall.functions.columns import divide_half_even, snake_case
from pitwall.sources import api, lake, sessions
from pitwall.sources.landed import Archive

RESPONSES = (
    "response_id bigint, series string, season bigint, round_number bigint, endpoint string, "
    "request_url string, http_status bigint, fetched_at timestamp_ntz, payload string"
)


def _resp(rid, endpoint, payload, status=200, rnd=None, fetched=None, season=2024):
    fetched = fetched or dt.datetime(2024, 3, 4, 6, 0, 0) + dt.timedelta(seconds=rid)
    body = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    return (rid, "f1", season, rnd, endpoint, f"https://example.invalid/{rid}", status, fetched, body)


def _frame(spark, rows):
    return spark.createDataFrame(rows, RESPONSES)


DRIVER = {
    "driverId": "lindqvist",
    "code": "LIQ",
    "permanentNumber": "71",
    "givenName": "Åsa Maj",
    "familyName": "Lindqvist",
    "dateOfBirth": "2001-02-28",
    "nationality": "Swedish",
    "url": "https://example.invalid/liq",
}


def test_rejection_reasons_in_order(spark):
    rows = [
        _resp(1, "drivers", "Too Many Requests", status=429),
        _resp(2, "drivers", '{"MRData": {"total": "3"'),  # truncated body
        _resp(3, "drivers", '{"error": "no data"}'),
        _resp(4, "drivers", '{"MRData": "text"}'),
        _resp(5, "drivers", '[{"MRData": {}}]'),
        _resp(6, "drivers", '  {"MRData" : {"DriverTable": {"Drivers": []}}, "x": "ł"}  '),
        _resp(6, "drivers", '  {"MRData" : {"DriverTable": {"Drivers": []}}, "x": "ł"}  '),
        _resp(7, "drivers", '{"MRData": {"total": "1"}}', status=503),
        _resp(8, "drivers", '{"MRData": {"total": "1"}} trailing text'),
        _resp(9, "drivers", '{"MRData": "{}"}'),
        _resp(10, "drivers", '{"MRData": {"total": "1"}}, {"MRData": {}}'),
        _resp(11, "drivers", '{"MRData": {}}]'),
        _resp(12, "drivers", "{'MRData': {}}"),
        _resp(13, "drivers", '{"MRData": {"a": "tab\there"}}'),
        _resp(14, "drivers", '{"MRData": {}}, "x": {}'),
    ]
    out = {r["response_id"]: r["reason"] for r in api.validate_api_responses(_frame(spark, rows)).collect()}
    assert out == {
        1: "http_status",
        2: "invalid_json",
        3: "no_mrdata",
        4: "no_mrdata",
        5: "invalid_json",
        7: "http_status",
        8: "invalid_json",
        9: "no_mrdata",
        **dict.fromkeys(range(10, 15), "invalid_json"),
    }
    accepted = api.accepted_responses(_frame(spark, rows)).select("response_id").distinct().collect()
    assert [r["response_id"] for r in accepted] == [6]


def test_driver_fields_and_full_name(spark):
    missing = {"driverId": "solo", "familyName": "Solo", "permanentNumber": None}
    blank = {"driverId": "ghost"}
    rows = [
        _resp(1, "drivers", {"MRData": {"DriverTable": {"Drivers": [DRIVER]}}}),
        # A later fetch replaces the earlier list.
        _resp(2, "drivers", {"MRData": {"DriverTable": {"Drivers": [DRIVER, missing, blank, DRIVER]}}}),
    ]
    got = api.ingest_drivers(_frame(spark, rows)).collect()
    assert len(got) == 4
    full = [tuple(r) for r in got if r["driver_id"] == "lindqvist"]
    assert full == 2 * [
        ("f1", 2024, "lindqvist", "LIQ", "71", "Åsa Maj", "Lindqvist", "Åsa Maj Lindqvist", "2001-02-28", "Swedish", DRIVER["url"])
    ]
    solo = [r for r in got if r["driver_id"] == "solo"][0]
    assert (solo["full_name"], solo["given_name"], solo["permanent_number"]) == ("Solo", None, None)
    ghost = [r for r in got if r["driver_id"] == "ghost"][0]
    assert ghost["full_name"] is None


def test_constructor_fields(spark):
    team = {"constructorId": "north", "name": " Nørth ", "nationality": None, "url": "u"}
    rows = [_resp(1, "constructors", {"MRData": {"ConstructorTable": {"Constructors": [team]}}})]
    got = api.ingest_constructors(_frame(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("f1", 2024, "north", " Nørth ", None, "u")]


def test_standings_numbers_and_empty_lists(spark):
    items = [
        {"position": "1", "points": "12.5", "wins": "1", "Driver": {"driverId": "a", "code": "AAA"}},
        {"positionText": "-", "points": "3", "wins": None, "Driver": {"driverId": "b"}},
        {"position": "x", "points": "n/a", "wins": "0", "Driver": {"driverId": "c", "code": "CCC"}},
        *[{"position": "9", "points": text, "Driver": {"driverId": text}} for text in ("12.5d", "NaN", "inf", "1e2", " -.5 ", "7.")],
    ]
    doc = {"MRData": {"StandingsTable": {"StandingsLists": [{"DriverStandings": items}, {"DriverStandings": items}]}}}
    empty = {"MRData": {"StandingsTable": {"StandingsLists": []}}}
    rows = [
        _resp(1, "driverstandings", doc, rnd=1),
        _resp(2, "driverstandings", empty, rnd=2),
        _resp(3, "driverstandings", {"MRData": {}}, rnd=3),
        # An older fetch of round 1 never wins over the newer one.
        _resp(4, "driverstandings", empty, rnd=1, fetched=dt.datetime(2024, 1, 1)),
    ]
    got = {r["driver_id"]: r for r in api.ingest_driver_standings(_frame(spark, rows)).collect()}
    assert [got[x]["points"] for x in ("12.5d", "NaN", "inf", "1e2", " -.5 ", "7.")] == [None, None, None, 100.0, -0.5, 7.0]
    assert (got["a"]["position"], got["a"]["points"], got["a"]["wins"]) == (1, 12.5, 1)
    assert (got["b"]["position"], got["b"]["driver_code"], got["b"]["wins"]) == (0, None, 0)
    assert (got["c"]["position"], got["c"]["points"]) == (None, None)


def test_season_rounds_from_the_latest_count(spark):
    rows = [
        _resp(1, "races", {"MRData": {"total": "2"}}),
        _resp(2, "races", {"MRData": {"total": "3"}}),
        _resp(3, "races", {"MRData": {"total": "x"}}, season=2023),
        _resp(4, "races", {"MRData": {"total": "0"}}, season=2022),
    ]
    got = sorted((r["season"], r["round_number"]) for r in api.season_rounds(_frame(spark, rows)).collect())
    assert got == [(2024, 1), (2024, 2), (2024, 3)]


SCHEDULE = (
    "series string, season bigint, RoundNumber bigint, EventName string, EventDate timestamp_ntz, "
    "Location string, Country string, EventFormat string"
)
RESULTS = (
    "series string, season bigint, round_number bigint, DriverNumber string, Abbreviation string, "
    "FullName string, TeamName string, Position double, GridPosition double, Time bigint, Status string, "
    "Points double, landed_at timestamp_ntz"
)


def _schedule(spark):
    return sessions.season_schedule(
        spark.createDataFrame(
            [
                ("f1", 2024, 0, "Testing", dt.datetime(2024, 2, 21), "Sakhir", "Bahrain", "testing"),
                ("f1", 2024, 1, "Bahrain Grand Prix", dt.datetime(2024, 3, 2), "Sakhir", "Bahrain", "conventional"),
                ("f1", 2024, 2, "Saudi Grand Prix", dt.datetime(2024, 3, 9), "Jeddah", "Saudi Arabia", None),
                ("f1", 2024, 3, "Show Run", dt.datetime(2024, 3, 16), "Nowhere", "Nowhere", "unknown"),
            ],
            SCHEDULE,
        )
    )


def test_results_durations_and_missing_values(spark):
    landed = dt.datetime(2024, 3, 3, 6, 0)
    results = spark.createDataFrame(
        [
            ("f1", 2024, 1, "71", "LIQ", "Åsa Lindqvist", "North", 2.0, float("nan"), 83_250_000_001, "Finished", 18.0, landed),
            ("f1", 2024, 1, "8", "OKO", "Ada Okoro", "", None, 0.0, None, None, 0.0, landed),
            ("f1", 2024, 1, "8", "OKO", "Ada Okoro", "", None, 0.0, None, None, 0.0, landed),
            ("f1", 2024, 3, "8", "OKO", "Ada Okoro", "", 1.0, 0.0, 1, "Finished", 0.0, landed),
        ],
        RESULTS,
    )
    rows = sorted(sessions.ingest_race_results(results, _schedule(spark)).collect(), key=lambda r: r["driver_number"])
    event = ("f1", 2024, 1, "Bahrain Grand Prix", "2024-03-02 00:00:00", "Sakhir", "Bahrain")
    assert tuple(rows[1]) == (*event, "8", "OKO", "Ada Okoro", "", None, 0.0, None, None, 0.0, landed)
    assert [tuple(rows[0])[i] for i in (7, 11, 13)] == ["71", 2.0, 83.250000001] and math.isnan(rows[0]["grid_position"])
    assert len(rows) == 2


def test_a_later_landing_replaces_the_race_and_failed_rounds_are_reported(spark):
    early, late = dt.datetime(2024, 3, 10), dt.datetime(2024, 4, 1)
    results = spark.createDataFrame(
        [
            ("f1", 2024, 2, "1", "VER", "V", "T", 1.0, 1.0, None, "Finished", 25.0, early),
            ("f1", 2024, 2, "2", "NOR", "N", "T", 2.0, 2.0, None, "Finished", 18.0, early),
            ("f1", 2024, 2, "1", "VER", "V", "T", 1.0, 1.0, None, "Finished", 20.0, late),
        ],
        RESULTS,
    )
    schedule = _schedule(spark)
    got = sessions.ingest_race_results(results, schedule).collect()
    assert [(r["driver_number"], r["points"]) for r in got] == [("1", 20.0)]
    skipped = sessions.skipped_rounds(schedule, {"race_results": results}).collect()
    assert [(r["round_number"], r["table_name"]) for r in skipped] == [(1, "race_results")]


def test_schedule_keeps_null_formats_and_drops_testing_and_unknown(spark):
    got = sorted(r["round_number"] for r in _schedule(spark).collect())
    assert got == [1, 2]


def test_snake_case_names():
    assert [snake_case(n) for n in ["GridPosition", "SpeedFL", "Sector1Time", "nGear", "DRS", "IsPersonalBest"]] == [
        "grid_position",
        "speed_fl",
        "sector1_time",
        "n_gear",
        "drs",
        "is_personal_best",
    ]


def test_exact_halves_round_to_even(spark):
    rows = [(6225, 100), (6235, 100), (1, 3), (2, 3), (-6225, 100), (5, 0), (5, None)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(divide_half_even(F.col("n"), F.col("d"), 1)).collect()]
    assert got == [62.2, 62.4, 0.3, 0.7, -62.2, None, None]


def test_durations_to_seconds_and_name_collisions(spark):
    from pitwall.functions.columns import durations_to_seconds, snake_case_columns

    df = spark.createDataFrame([(1_500_000_000, None, "x")], "LapTime bigint, Sector1Time bigint, Driver string")
    row = durations_to_seconds(df, ["LapTime", "Sector1Time"]).collect()[0]
    assert (row["LapTime"], row["Sector1Time"], row["Driver"]) == (1.5, None, "x")
    assert snake_case_columns(df).columns == ["lap_time", "sector1_time", "driver"]
    clash = spark.createDataFrame([(1, 2)], "LapTime bigint, lap_time bigint")
    try:
        snake_case_columns(clash)
    except ValueError:
        pass
    else:
        raise AssertionError("colliding names were accepted")


def test_validated_documents_and_quarantine_partition_the_responses(spark, data_dir, scratch):
    responses = spark.read.parquet(f"{data_dir}/sf0.1/api_responses.parquet")
    for _ in range(2):  # a rerun leaves the same two sets
        api.write_validated(responses, f"{scratch}/accepted", f"{scratch}/quarantine")
    accepted = {r[0] for r in spark.read.parquet(f"{scratch}/accepted").select("response_id").collect()}
    rejected = [r[0] for r in spark.read.parquet(f"{scratch}/quarantine").select("response_id").collect()]
    assert len(rejected) == len(set(rejected))
    assert not accepted & set(rejected)
    assert accepted | set(rejected) == {r[0] for r in responses.select("response_id").distinct().collect()}


def test_validation_parses_bodies_once_and_does_not_sort_them(spark, data_dir, scratch):
    responses = Archive(spark, f"{data_dir}/sf0.1").api_responses
    verdicts = lake.stored(api.response_verdicts(responses), f"{scratch}/verdicts")
    assert "payload" not in verdicts.columns
    accepted = api.first_accepted(responses, verdicts)
    plan = accepted._jdf.queryExecution().executedPlan().toString()
    assert "json" not in plan and "SortMergeJoin" not in plan
    api.write_validated(responses, f"{scratch}/accepted", f"{scratch}/quarantine")
    kept = {r.response_id for r in responses.filter(F.expr(f"({api.REJECTION_REASON_SQL}) IS NULL")).collect()}
    assert sorted(r.response_id for r in spark.read.parquet(f"{scratch}/accepted").collect()) == sorted(kept)

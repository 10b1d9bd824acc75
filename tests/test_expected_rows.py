"""Jobs over a small archive against rows worked out by hand.

The archive is made up for the test: two races of one season, with a replaced landing,
copies, ties, NULL and NaN values, and numbers that lie half-way between two.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from pitwall import jobs
from pitwall.functions.schemas import LANDED

from helpers import assert_same_rows

NAN = float("nan")
EARLY, LATE = dt.datetime(2020, 3, 2), dt.datetime(2020, 4, 6, 12)
X = ("x1", 2020)
HARBOUR = ("Harbour Prix", "2020-03-01 00:00:00", "Dockside", "Norland")
S = 1_000_000_000


def _standing(kind, who, position, points, wins):
    item = {"points": points, "wins": wins, kind: who}
    return item if position is None else {**item, "position": position}


def _table(kind, items):
    return {"MRData": {"StandingsTable": {"StandingsLists": [{f"{kind}Standings": [_standing(kind, *i) for i in items]}]}}}


ANN, BO, CY = {"driverId": "ann", "code": "AND"}, {"driverId": "bo", "code": "BEK"}, {"driverId": "cy", "code": "CYR"}
NORTH, SOUTH = {"constructorId": "north", "name": "North"}, {"constructorId": "south", "name": "South"}
DOCUMENTS = [
    ("drivers", None, {"MRData": {"DriverTable": {"Drivers": [
        {**ANN, "permanentNumber": " 7 ", "givenName": "Ann", "familyName": "Dahl", "dateOfBirth": "1999-12-31", "nationality": "Norse", "url": "u"},
        {**BO, "permanentNumber": "8b", "familyName": "Ek", "dateOfBirth": "1999-02-30"},
    ]}}}),
    ("constructors", None, {"MRData": {"ConstructorTable": {"Constructors": [{**NORTH, "nationality": "Norse", "url": "u"}, SOUTH]}}}),
    ("driverstandings", 1, _table("Driver", [(ANN, "1", "25", "1"), (BO, "2", "18", "0"), (CY, None, "0", None)])),
    ("driverstandings", 2, _table("Driver", [(ANN, "1", "25.5", "1"), (BO, "1", "25.5", "1")])),
    ("constructorstandings", 1, _table("Constructor", [(NORTH, "1", "25", "1"), (SOUTH, "2", "18", "0")])),
    ("constructorstandings", 2, _table("Constructor", [(SOUTH, "1", "40.5", "1"), (NORTH, None, "x", "1")])),
]


def _lap(code, number, lap, time, start, best, compound="SOFT"):
    return (*X, 1, code, number, lap, time, None, None, 30 * S, 1.0, compound, 3.0, 301.5, best, False, start, dt.datetime(2020, 3, 1, 14, 0, 0, 500000), LATE)


def _result(number, code, name, team, position, grid, time, status, points, landed):
    return (*X, 1, number, code, None, None, name, team, None, "", position, None, grid, time, status, points, landed)


TABLES = {
    "api_responses": [(i, *X, rnd, endpoint, "u", 200, LATE, json.dumps(body)) for i, (endpoint, rnd, body) in enumerate(DOCUMENTS)],
    "session_schedule": [
        (*X, 0, "Warm-up", dt.datetime(2020, 2, 1), "Dockside", "Norland", "testing"),
        (*X, 1, "Harbour Prix", dt.datetime(2020, 3, 1), "Dockside", "Norland", "conventional"),
        (*X, 2, "Hill Prix", dt.datetime(2020, 3, 8), "Summit", "Norland", None),
    ],
    "session_results": [
        _result("7", "AND", "Ann Dahl", "North", 1.0, 1.0, None, "Finished", 18.0, EARLY),
        _result("7", "AND", "Ann Dahl", "North", 1.0, 2.5, 3600 * S, "Finished", 25.0, LATE),
        _result("7", "AND", "Ann Dahl", "North", 1.0, 2.5, 3600 * S, "Finished", 25.0, LATE),
        _result("8", "BEK", "Bo Ek", "South", 2.5, 1.0, None, "+1 Lap", 18.0, LATE),
        _result("9", "CYR", "Cy Roe", "South", NAN, None, None, None, -1.0, LATE),
    ],
    "session_weather": [(*X, 1, 60 * S + S // 2, NAN, None, 40.0, 1000.0, 1.5, 359, True, LATE)] * 2
    + [(*X, 1, 120 * S, 20.0, 31.0, 40.0, 1000.0, 1.5, None, None, LATE), (*X, 1, 5, 1.0, 1.0, 1.0, 1.0, 1.0, 1, True, EARLY)],
    "session_laps": [
        _lap("AND", "7", 1.0, None, 0, None),
        _lap("AND", "7", 2.0, 80 * S, 90 * S, True, None),
        _lap("AND", "7", 3.0, 79 * S + S // 2, 170 * S, True),
        _lap("BEK", "8", 1.0, 70 * S, 0, None),
        _lap("BEK", "8", 2.0, 79 * S + S // 2, 70 * S, True),
        _lap("BEK", "8", 2.0, 79 * S + S // 2, 70 * S, True),
    ],
    "car_telemetry": [
        (*X, 1, code, t, speed, 50.0, False, 7, 0)
        for code, t, speed in [("AND", 170 * S, 100.0), ("AND", 249 * S, 200.0), ("AND", 249 * S + S // 2, 300.0), ("BEK", 175 * S, 9.0), ("AND", 170 * S - 1, 8.0)]
    ],
    "team_palette": [("North", "#123456")],
}

LAP_1 = (*X, 1, "Harbour Prix", "Dockside")
DATE = "2020-03-01 14:00:00.5"
EXPECTED = {
    "ingest_constructor_standings": [
        (*X, 1, "north", "North", 1, 25.0, 1),
        (*X, 1, "south", "South", 2, 18.0, 0),
        (*X, 2, "south", "South", 1, 40.5, 1),
        (*X, 2, "north", "North", 0, None, 1),
    ],
    "ingest_race_weather": [
        (*LAP_1, 60.5, NAN, None, 40.0, 1000.0, 1.5, 359, True, LATE),
        (*LAP_1, 120.0, 20.0, 31.0, 40.0, 1000.0, 1.5, None, None, LATE),
    ],
    "ingest_race_laps": [
        (*LAP_1, code, number, lap, time, None, None, 30.0, 1.0, compound, 3.0, 301.5, best, False, start, DATE, LATE)
        for code, number, lap, time, compound, best, start in [
            ("AND", "7", 1.0, None, "SOFT", None, 0.0),
            ("AND", "7", 2.0, 80.0, None, True, 90.0),
            ("AND", "7", 3.0, 79.5, "SOFT", True, 170.0),
            ("BEK", "8", 1.0, 70.0, "SOFT", None, 0.0),
            ("BEK", "8", 2.0, 79.5, "SOFT", True, 70.0),
        ]
    ],
    "stg_race_results": [
        (*X, 1, *HARBOUR, "7", "AND", "Ann Dahl", "North", 1, 3, 25.0, "Finished"),
        (*X, 1, *HARBOUR, "8", "BEK", "Bo Ek", "South", 3, 1, 18.0, "+1 Lap"),
        (*X, 1, *HARBOUR, "9", "CYR", "Cy Roe", "South", None, None, -1.0, None),
    ],
    "stg_race_weather": [
        (*LAP_1, 60.5, NAN, None, 40.0, 1000.0, 1.5, 359, True),
        (*LAP_1, 120.0, 20.0, 31.0, 40.0, 1000.0, 1.5, None, None),
    ],
    "stg_drivers": [
        (*X, "ann", "AND", 7, "Ann", "Dahl", "Ann Dahl", dt.date(1999, 12, 31), "Norse"),
        (*X, "bo", "BEK", None, None, "Ek", "Ek", None, None),
    ],
    "stg_constructors": [(*X, "north", "North", "Norse"), (*X, "south", "South", None)],
    "stg_driver_standings": [
        (*X, 1, "ann", "AND", 1, 25.0, 1),
        (*X, 1, "bo", "BEK", 2, 18.0, 0),
        (*X, 1, "cy", "CYR", 0, 0.0, 0),
        (*X, 2, "ann", "AND", 1, 25.5, 1),
        (*X, 2, "bo", "BEK", 1, 25.5, 1),
    ],
    "stg_constructor_standings": [
        (*X, 1, "north", "North", 1, 25.0, 1),
        (*X, 1, "south", "South", 2, 18.0, 0),
        (*X, 2, "south", "South", 1, 40.5, 1),
        (*X, 2, "north", "North", 0, None, 1),
    ],
    "mart_constructor_standings": [
        (*X, 1, *HARBOUR[:2], "north", "North", "Norse", 1, 25.0, 1, None),
        (*X, 1, *HARBOUR[:2], "south", "South", None, 2, 18.0, 0, None),
        (*X, 2, None, None, "south", "South", None, 1, 40.5, 1, 22.5),
        (*X, 2, None, None, "north", "North", "Norse", 0, None, 1, None),
    ],
    "final_constructor_standings": [(*X, 0, "North", "Norse", None, 1), (*X, 1, "South", None, 40.5, 1)],
    "check_points_non_negative": [(*X, 1, *HARBOUR, "CYR", "Cy Roe", None, "South", None, None, None, -1.0, None, None, None, None)],
    "driver_laps": [
        (*X, 1, "AND", 1.0, None, "SOFT", 3.0, 301.5),
        (*X, 1, "AND", 2.0, 80.0, None, 3.0, 301.5),
        (*X, 1, "AND", 3.0, 79.5, "SOFT", 3.0, 301.5),
        (*X, 1, "BEK", 1.0, 70.0, "SOFT", 3.0, 301.5),
        (*X, 1, "BEK", 2.0, 79.5, "SOFT", 3.0, 301.5),
    ],
    "fastest_lap": [(*X, 1, "AND", "7", 3.0, 79.5, 170.0)],
    "fastest_lap_telemetry": [
        (*X, 1, "AND", 3.0, 170.0, 0.0, 100.0, 50.0, False, 7, 0),
        (*X, 1, "AND", 3.0, 249.0, 79.0, 200.0, 50.0, False, 7, 0),
    ],
    "standings_after_round": [(*X, 1, 0, "CYR", 0.0, 0), (*X, 1, 1, "AND", 25.0, 1), (*X, 1, 2, "BEK", 18.0, 0)],
    "race_calendar": [(*X, 1, "Harbour Prix", "Dockside", "Norland", "Round 1  ·  Harbour Prix")],
    "race_classification": [
        (*X, 1, None, "Cy Roe", None, "South", None, None, -1.0, None, None),
        (*X, 1, 1, "Ann Dahl", "Norse", "North", 3, -2, 25.0, "Finished", False),
        (*X, 1, 3, "Bo Ek", None, "South", 1, 2, 18.0, "+1 Lap", True),
    ],
    "driver_roster": [(*X, "Ann Dahl", "Norse"), (*X, "Bo Ek", None), (*X, "Cy Roe", None)],
    "driver_finish_series": [(*X, "Ann Dahl", 1, "finish", 1), (*X, "Bo Ek", 1, "retirement", 21)],
    "stg_race_weather_summary": [(*LAP_1, 20.0, 31.0, 2, 1)],
    "lap_time_by_compound": [(*X, 1, "SOFT", 4, 79.5), (*X, 1, None, 1, 80.0)],
    "race_strategy": [
        (*X, 1, "7", "AND", 1.0, 1.0, 3.0, 3, "SOFT", 80.0, None),
        (*X, 1, "8", "BEK", 1.0, 1.0, 2.0, 2, "SOFT", None, None),
    ],
    "mart_race_laps": [
        (*LAP_1, "7", "AND", "Ann Dahl", "North", 1.0, 1.0, "SOFT", 3.0, 0.0, None, 90.0, 2, 20.0, None, None, None),
        (*LAP_1, "7", "AND", "Ann Dahl", "North", 2.0, 1.0, None, 3.0, 90.0, 80.0, 170.0, 2, 20.5, NAN, None, True),
        (*LAP_1, "7", "AND", "Ann Dahl", "North", 3.0, 1.0, "SOFT", 3.0, 170.0, 79.5, 249.5, 1, 0.0, 20.0, 31.0, None),
        (*LAP_1, "8", "BEK", "Bo Ek", "South", 1.0, 1.0, "SOFT", 3.0, 0.0, 70.0, 70.0, 1, 0.0, None, None, None),
        (*LAP_1, "8", "BEK", "Bo Ek", "South", 2.0, 1.0, "SOFT", 3.0, 70.0, 79.5, 149.5, 1, 0.0, NAN, None, True),
    ],
    "lap_telemetry_summary": [
        (*X, 1, "AND", 2.0, 1, 8.0, 8.0, 8.0, 50.0, 0.0, 7, 0.0),
        (*X, 1, "AND", 3.0, 2, 200.0, 100.0, 150.0, 50.0, 0.0, 7, 100.0 / 3.6 * 79),
    ],
    "standings_corrections": [],
    "standings_reconciliation": [
        (*X, 1, "AND", "ann", 25.0, 25.0, 0, "equal"),
        (*X, 1, "BEK", "bo", 18.0, 18.0, 0, "equal"),
        (*X, 1, "CYR", "cy", 0.0, -1.0, 0, "different"),
        (*X, 2, "AND", "ann", 25.5, 25.0, 1, "different"),
        (*X, 2, "BEK", "bo", 25.5, 18.0, 1, "different"),
    ],
}


@pytest.fixture(scope="module")
def archive(spark):
    folder = tempfile.mkdtemp(prefix="pitwall-archive-")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, LANDED[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, archive, name):
    assert_same_rows(getattr(jobs, name)(spark, archive).collect(), EXPECTED[name])

"""Stateful jobs against brute-force replays built from the DuckDB statements.

The archive is replayed in DuckDB as it stood at each time (views restricted
by landing time), the staged and modelled tables come from the shared DuckDB
definitions, and increments and history are applied in plain Python.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from pitwall import jobs
from pitwall.oracle import oracle_queries

from helpers import assert_same_rows

LANDING_TIME = {
    "api_responses": "fetched_at",
    "session_results": "landed_at",
    "session_laps": "landed_at",
    "session_weather": "landed_at",
}
STATEMENTS = oracle_queries()


def _duck(folder: str, before: dt.datetime | None = None, inclusive: bool = False):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        where = ""
        if before is not None and name in LANDING_TIME:
            op = "<=" if inclusive else "<"
            where = f" WHERE {LANDING_TIME[name]} {op} TIMESTAMP '{before.isoformat(sep=' ')}'"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}'){where}")
    return con


def _rows(con, name):
    cur = con.execute(STATEMENTS[name])
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _as_tuples(rows, cols):
    return [tuple(r[c] for c in cols) for r in rows]


PROGRESSION_COLUMNS = [
    "series", "season", "round_number", "event_name", "event_date", "driver_id", "driver_code",
    "driver_name", "driver_nationality", "championship_position", "cumulative_points",
    "cumulative_wins", "prev_championship_position", "points_this_round",
]


@pytest.mark.parametrize("archive", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("mode", ["per_season", "single"])
def test_two_incremental_runs(spark, data_dir, archive, mode):
    folder = f"{data_dir}/{archive}"
    cutoff = jobs.INCREMENT_CUTOFF
    stored = _rows(_duck(folder, cutoff), "championship_progression")
    full = _rows(_duck(folder), "championship_progression")
    if mode == "per_season":
        marks = {}
        for r in stored:
            k = (r["series"], r["season"])
            marks[k] = max(marks.get(k, r["round_number"]), r["round_number"])
        added = [r for r in full if (r["series"], r["season"]) not in marks or r["round_number"] > marks[(r["series"], r["season"])]]
        got = jobs.mart_driver_standings_incremental(spark, folder)
    else:
        marks = {}
        for r in stored:
            s, rn = marks.get(r["series"], (r["season"], r["round_number"]))
            marks[r["series"]] = (max(s, r["season"]), max(rn, r["round_number"]))
        added = []
        for r in full:
            if r["series"] not in marks:
                added.append(r)
                continue
            s, rn = marks[r["series"]]
            if r["season"] > s or (r["season"] == s and r["round_number"] > rn):
                added.append(r)
        got = jobs.incremental_reference_mark(spark, folder)
    expected = _as_tuples(stored + added, PROGRESSION_COLUMNS)
    assert got.columns == PROGRESSION_COLUMNS
    assert_same_rows(got.collect(), expected)


KEY = ("series", "season", "round_number", "driver_code")
CHECKED = ("championship_position", "cumulative_points", "cumulative_wins")
STAGED = ("series", "season", "round_number", "driver_id", "driver_code") + CHECKED


@pytest.mark.parametrize("archive", ["sf0.01", "sf0.1"])
def test_history_equals_daily_runs(spark, data_dir, archive):
    folder = f"{data_dir}/{archive}"
    con = _duck(folder)
    rejected = {r["response_id"] for r in _rows(con, "validate_api_responses")}
    days = sorted(
        {
            fetched.date()
            for rid, fetched in con.execute(
                "SELECT response_id, fetched_at FROM api_responses WHERE endpoint = 'driverstandings'"
            ).fetchall()
            if rid not in rejected
        }
    )
    open_versions: dict = {}
    history = []
    for day in days:
        t = dt.datetime.combine(day, dt.time(23, 59, 59, 999999))
        source = _rows(_duck(folder, t, inclusive=True), "stg_driver_standings")
        counts: dict = {}
        for r in source:
            k = tuple(r[c] for c in KEY)
            counts[k] = counts.get(k, 0) + 1
        for r in source:
            k = tuple(r[c] for c in KEY)
            if counts[k] > 1:
                continue
            current = open_versions.get(k)
            if current is not None and all(current[c] == r[c] for c in CHECKED):
                continue
            if current is not None:
                current["valid_to"] = t
            version = {c: r[c] for c in STAGED}
            version.update(updated_at=t, valid_from=t, valid_to=None)
            history.append(version)
            open_versions[k] = version
    cols = list(STAGED) + ["updated_at", "valid_from", "valid_to"]
    got = jobs.snapshot_driver_standings(spark, folder)
    assert_same_rows(got.select(*cols).collect(), _as_tuples(history, cols))
    as_of = jobs.HISTORY_AS_OF
    current = [v for v in history if v["valid_from"] <= as_of and (v["valid_to"] is None or as_of < v["valid_to"])]
    assert_same_rows(jobs.snapshot_as_of(spark, folder).select(*cols).collect(), _as_tuples(current, cols))

"""Jobs over landed race-session files: schedule, results, laps and weather.

A race can land several times; a later landing replaces the race, and exact
copies of a row count once. Kept rows are stamped with their event from the
schedule (a small table, joined by a broadcast when its size allows), feed
names become snake_case and integer-nanosecond durations become float seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import nanos_to_seconds_sql, snake_case
from pitwall.operators.latest import keep_latest_rows

RACE_KEY = ("series", "season", "round_number")

LAP_KEY = ("DriverNumber", "LapNumber")

RESULT_DURATIONS = ("Time",)
WEATHER_DURATIONS = ("Time",)
LAP_DURATIONS = ("LapTime", "Sector1Time", "Sector2Time", "Sector3Time", "LapStartTime")
LAP_TIMESTAMPS = ("LapStartDate",)

# Report name of each session table, as the skipped-round report lists them.
SESSION_TABLES = {
    "race_results": "session_results",
    "race_laps": "session_laps",
    "race_weather": "session_weather",
}


def season_schedule(schedule: DataFrame) -> DataFrame:
    """Scheduled race events: testing and unknown-format events are left out
    (exact comparison; a NULL format is kept). No date filter: future rounds stay."""
    kept = schedule.filter("NOT EventFormat <=> 'testing' AND NOT EventFormat <=> 'unknown'")
    return kept.selectExpr(
        "series",
        "season",
        "RoundNumber AS round_number",
        "EventName AS event_name",
        "date_format(EventDate, 'yyyy-MM-dd HH:mm:ss') AS event_date",
        "Location AS circuit",
        "Country AS country",
        "EventFormat AS event_format",
    )


def current_landing(session: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Rows of each race's latest landing, copies counted once.

    Rows of one landing that agree on ``row_key`` are copies. Comparing the key
    alone lets Spark leave unread the columns that a job does not use.
    """
    return keep_latest_rows(session, RACE_KEY, "landed_at").dropDuplicates([*RACE_KEY, "landed_at", *row_key])


def _feed_columns(
    session: DataFrame, durations: Sequence[str], timestamps: Sequence[str], keep_nanos: bool
) -> list[str]:
    """Feed columns as SQL projections: snake_case names, durations in seconds,
    timestamps as text, in feed order."""
    cols = []
    for name in session.columns:
        if name in (*RACE_KEY, "landed_at"):
            continue
        out = snake_case(name)
        if name in durations:
            cols.append(f"{nanos_to_seconds_sql(f'`{name}`')} AS {out}")
            if keep_nanos:
                cols.append(f"`{name}` AS {out}_ns")
        elif name in timestamps:
            cols.append(f"CAST(`{name}` AS STRING) AS {out}")
        else:
            cols.append(f"`{name}` AS {out}")
    return cols


def _stamp(
    session: DataFrame,
    schedule: DataFrame,
    row_key: Sequence[str],
    context: Sequence[str],
    durations: Sequence[str],
    timestamps: Sequence[str] = (),
    keep_nanos: bool = False,
) -> DataFrame:
    races = schedule.select(*RACE_KEY, *context)
    current = current_landing(session, row_key)
    joined = current.join(races, list(RACE_KEY), "inner")
    return joined.selectExpr(
        *RACE_KEY,
        *context,
        *_feed_columns(session, durations, timestamps, keep_nanos),
        "landed_at",
    )


def ingest_race_results(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Latest results of each scheduled race with event context and race time in seconds.

    ``schedule`` is the output of ``season_schedule``.
    """
    return _stamp(results, schedule, ("DriverNumber",), ("event_name", "event_date", "circuit", "country"), RESULT_DURATIONS)


def ingest_race_weather(weather: DataFrame, schedule: DataFrame) -> DataFrame:
    """Latest weather readings of each scheduled race, session time in seconds."""
    return _stamp(weather, schedule, ("Time",), ("event_name", "circuit"), WEATHER_DURATIONS)


def current_laps(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """``ingest_race_laps`` plus the exact nanosecond columns ``lap_time_ns`` and
    ``lap_start_time_ns``, which interval joins with car samples compare."""
    return _stamp(laps, schedule, LAP_KEY, ("event_name", "circuit"), LAP_DURATIONS, LAP_TIMESTAMPS, True)


def ingest_race_laps(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Latest lap records of each scheduled race: durations in seconds, start dates as text."""
    return _stamp(laps, schedule, LAP_KEY, ("event_name", "circuit"), LAP_DURATIONS, LAP_TIMESTAMPS)


def skipped_rounds(schedule: DataFrame, sessions: dict[str, DataFrame]) -> DataFrame:
    """Scheduled rounds with no rows in a session table, one row per round and table.

    ``sessions`` maps a report name (``race_results``) to its landed table.
    Each table is first reduced to its distinct race keys, a partial aggregate
    a few rows per race, so the anti join never moves session rows.
    """
    rounds = schedule.select(*RACE_KEY)
    out = None
    for table_name, session in sessions.items():
        present = session.select(*RACE_KEY).distinct()
        missing = rounds.join(present, list(RACE_KEY), "left_anti").withColumn(
            "table_name", F.lit(table_name)
        )
        out = missing if out is None else out.unionByName(missing)
    return out

"""Schemas of the API documents.

Every leaf of a document is declared as a string, because the feed writes
numbers as strings and a quoted number read into a numeric field would become
NULL. Values are cast afterwards with the parsers in ``columns``.
Only the fields the jobs use are declared, so the JSON reader skips the rest.
"""

from __future__ import annotations

RACES_DOCUMENT = "STRUCT<MRData: STRUCT<total: STRING>>"

DRIVERS_DOCUMENT = (
    "STRUCT<MRData: STRUCT<DriverTable: STRUCT<Drivers: ARRAY<STRUCT<"
    "driverId: STRING, code: STRING, permanentNumber: STRING, givenName: STRING, "
    "familyName: STRING, dateOfBirth: STRING, nationality: STRING, url: STRING>>>>>"
)

CONSTRUCTORS_DOCUMENT = (
    "STRUCT<MRData: STRUCT<ConstructorTable: STRUCT<Constructors: ARRAY<STRUCT<"
    "constructorId: STRING, name: STRING, nationality: STRING, url: STRING>>>>>"
)

DRIVER_STANDINGS_DOCUMENT = (
    "STRUCT<MRData: STRUCT<StandingsTable: STRUCT<StandingsLists: ARRAY<STRUCT<"
    "DriverStandings: ARRAY<STRUCT<position: STRING, points: STRING, wins: STRING, "
    "Driver: STRUCT<driverId: STRING, code: STRING>>>>>>>>"
)

CONSTRUCTOR_STANDINGS_DOCUMENT = (
    "STRUCT<MRData: STRUCT<StandingsTable: STRUCT<StandingsLists: ARRAY<STRUCT<"
    "ConstructorStandings: ARRAY<STRUCT<position: STRING, points: STRING, wins: STRING, "
    "Constructor: STRUCT<constructorId: STRING, name: STRING>>>>>>>>"
)

# Landed tables as the archive stores them. Declaring them spares every job
# a footer read per table; durations are integer nanoseconds.
API_RESPONSES = (
    "response_id BIGINT, series STRING, season BIGINT, round_number BIGINT, endpoint STRING, "
    "request_url STRING, http_status BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING"
)

SESSION_SCHEDULE = (
    "series STRING, season BIGINT, RoundNumber BIGINT, EventName STRING, EventDate TIMESTAMP_NTZ, "
    "Location STRING, Country STRING, EventFormat STRING"
)

SESSION_RESULTS = (
    "series STRING, season BIGINT, round_number BIGINT, DriverNumber STRING, Abbreviation STRING, "
    "FirstName STRING, LastName STRING, FullName STRING, TeamName STRING, TeamColor STRING, "
    "CountryCode STRING, Position DOUBLE, ClassifiedPosition STRING, GridPosition DOUBLE, Time BIGINT, "
    "Status STRING, Points DOUBLE, landed_at TIMESTAMP_NTZ"
)

SESSION_LAPS = (
    "series STRING, season BIGINT, round_number BIGINT, Driver STRING, DriverNumber STRING, "
    "LapNumber DOUBLE, LapTime BIGINT, Sector1Time BIGINT, Sector2Time BIGINT, Sector3Time BIGINT, "
    "Stint DOUBLE, Compound STRING, TyreLife DOUBLE, SpeedFL DOUBLE, IsPersonalBest BOOLEAN, "
    "Deleted BOOLEAN, LapStartTime BIGINT, LapStartDate TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ"
)

SESSION_WEATHER = (
    "series STRING, season BIGINT, round_number BIGINT, Time BIGINT, AirTemp DOUBLE, TrackTemp DOUBLE, "
    "Humidity DOUBLE, Pressure DOUBLE, WindSpeed DOUBLE, WindDirection BIGINT, Rainfall BOOLEAN, "
    "landed_at TIMESTAMP_NTZ"
)

CAR_TELEMETRY = (
    "series STRING, season BIGINT, round_number BIGINT, Driver STRING, SessionTime BIGINT, "
    "Speed DOUBLE, Throttle DOUBLE, Brake BOOLEAN, nGear BIGINT, DRS BIGINT"
)

TEAM_PALETTE = "team_name STRING, colour STRING"

LANDED = {
    "api_responses": API_RESPONSES,
    "session_schedule": SESSION_SCHEDULE,
    "session_results": SESSION_RESULTS,
    "session_laps": SESSION_LAPS,
    "session_weather": SESSION_WEATHER,
    "car_telemetry": CAR_TELEMETRY,
    "team_palette": TEAM_PALETTE,
}

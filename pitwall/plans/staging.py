"""Staging: fixed names and types over the landed tables, one row per input row.

These are projections only, so Catalyst folds them into the scans and joins
that read them; nothing here is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.functions.columns import integer_sql, iso_date_sql, round_to_long_sql


def stg_race_results(race_results: DataFrame) -> DataFrame:
    """Results with driver and position names; positions rounded to whole numbers
    (halves away from zero), NULL and NaN giving NULL."""
    return race_results.selectExpr(
        "series",
        "season",
        "round_number",
        "event_name",
        "event_date",
        "circuit",
        "country",
        "CAST(driver_number AS STRING) AS driver_number",
        "abbreviation AS driver_code",
        "full_name AS driver_name",
        "team_name",
        f"{round_to_long_sql('position')} AS finish_position",
        f"{round_to_long_sql('grid_position')} AS grid_position",
        "CAST(points AS DOUBLE) AS points",
        "status",
    )


def stg_race_weather(race_weather: DataFrame) -> DataFrame:
    """Weather readings with unit-suffixed names."""
    return race_weather.selectExpr(
        "series",
        "season",
        "round_number",
        "event_name",
        "circuit",
        "CAST(`time` AS DOUBLE) AS session_time_seconds",
        "CAST(air_temp AS DOUBLE) AS air_temp_c",
        "CAST(track_temp AS DOUBLE) AS track_temp_c",
        "CAST(humidity AS DOUBLE) AS humidity_pct",
        "CAST(pressure AS DOUBLE) AS pressure_mbar",
        "CAST(wind_speed AS DOUBLE) AS wind_speed_ms",
        f"{round_to_long_sql('wind_direction')} AS wind_direction_deg",
        "CAST(rainfall AS BOOLEAN) AS is_raining",
    )


def stg_drivers(drivers: DataFrame) -> DataFrame:
    """Drivers with a typed number and birth date, without the encyclopedia link."""
    return drivers.selectExpr(
        "series",
        "season",
        "driver_id",
        "driver_code",
        f"{integer_sql('permanent_number')} AS permanent_number",
        "given_name",
        "family_name",
        "full_name",
        f"{iso_date_sql('date_of_birth')} AS date_of_birth",
        "nationality",
    )


def stg_constructors(constructors: DataFrame) -> DataFrame:
    return constructors.selectExpr(
        "series", "season", "constructor_id", "name AS constructor_name", "nationality"
    )


def stg_driver_standings(driver_standings: DataFrame) -> DataFrame:
    return driver_standings.selectExpr(
        "series",
        "season",
        "round_number",
        "driver_id",
        "driver_code",
        "position AS championship_position",
        "points AS cumulative_points",
        "wins AS cumulative_wins",
    )


def stg_constructor_standings(constructor_standings: DataFrame) -> DataFrame:
    return constructor_standings.selectExpr(
        "series",
        "season",
        "round_number",
        "constructor_id",
        "constructor_name",
        "position AS championship_position",
        "points AS cumulative_points",
        "wins AS cumulative_wins",
    )

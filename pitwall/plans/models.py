"""Intermediate models and marts: enriched results and standings per round.

Dimension joins are left joins on (series, season, code or id): unmatched rows
stay, NULL codes never match, and a code matching k rows gives k rows, as a
SQL left join does. Deltas between rounds come from one window per
driver or team and season, whose size is bounded by the rounds of a season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import by_season, with_previous

RACE_KEY = ["series", "season", "round_number"]


def race_meta(stg_results: DataFrame) -> DataFrame:
    """One event name and date per race, from its first row by finish position
    (NULL first). Picked with a partial aggregate rather than a window."""
    first = F.expr(
        "min_by(struct(event_name, event_date), struct(finish_position IS NOT NULL, finish_position))"
    )
    return stg_results.groupBy(*RACE_KEY).agg(first.alias("m")).selectExpr(
        *RACE_KEY, "m.event_name AS event_name", "m.event_date AS event_date"
    )


GAIN_STORED = "stored"
GAIN_DOCUMENTED = "documented"


def race_results_enriched(
    stg_results: DataFrame, stg_drivers: DataFrame, gain_sign: str = GAIN_STORED
) -> DataFrame:
    """Results with driver nationality and birth date, positions gained and a
    retirement flag (status other than exactly ``Finished``; NULL status gives
    NULL).

    ``positions_gained`` is finish minus grid by default, so a negative value
    means places gained; ``gain_sign='documented'`` gives grid minus finish.
    """
    if gain_sign == GAIN_STORED:
        gained = "finish_position - grid_position"
    elif gain_sign == GAIN_DOCUMENTED:
        gained = "grid_position - finish_position"
    else:
        raise ValueError(f"unknown gain sign {gain_sign!r}")
    drivers = stg_drivers.selectExpr(
        "series", "season", "driver_code", "nationality AS driver_nationality", "date_of_birth"
    )
    joined = stg_results.join(drivers, ["series", "season", "driver_code"], "left")
    return joined.selectExpr(
        "series",
        "season",
        "round_number",
        "event_name",
        "event_date",
        "circuit",
        "country",
        "driver_number",
        "driver_code",
        "driver_name",
        "driver_nationality",
        "date_of_birth",
        "team_name",
        "finish_position",
        "grid_position",
        f"{gained} AS positions_gained",
        "points",
        "status",
        "status <> 'Finished' AS did_not_finish",
    )


def mart_race_results(enriched: DataFrame) -> DataFrame:
    """Enriched results with podium and winner flags, whatever the status."""
    return enriched.selectExpr(
        "series",
        "season",
        "round_number",
        "event_name",
        "event_date",
        "circuit",
        "country",
        "driver_code",
        "driver_name",
        "driver_nationality",
        "team_name",
        "finish_position",
        "grid_position",
        "positions_gained",
        "points",
        "status",
        "did_not_finish",
        "finish_position <= 3 AS is_podium",
        "finish_position = 1 AS is_winner",
    )


def championship_progression(
    stg_standings: DataFrame, stg_drivers: DataFrame, meta: DataFrame
) -> DataFrame:
    """Driver standings per round with names, race labels, the previous
    position and the points scored since the driver's previous standings row
    (NULL on the first; after a gap it spans several rounds)."""
    drivers = stg_drivers.selectExpr(
        "series", "season", "driver_code", "full_name AS driver_name", "nationality AS driver_nationality"
    )
    joined = stg_standings.join(drivers, ["series", "season", "driver_code"], "left").join(
        meta, RACE_KEY, "left"
    )
    # One exchange by season serves the lag window here and every per-season
    # window of the pages built on this model.
    lagged = with_previous(
        by_season(joined),
        ["series", "season", "driver_code"],
        [F.col("round_number")],
        previous={"prev_championship_position": "championship_position"},
        deltas={"points_this_round": "cumulative_points"},
    )
    return lagged.selectExpr(
        "series",
        "season",
        "round_number",
        "event_name",
        "event_date",
        "driver_id",
        "driver_code",
        "driver_name",
        "driver_nationality",
        "championship_position",
        "cumulative_points",
        "cumulative_wins",
        "prev_championship_position",
        "points_this_round",
    )


def mart_constructor_standings(
    stg_standings: DataFrame, stg_constructors: DataFrame, meta: DataFrame
) -> DataFrame:
    """Team standings per round with nationality, race labels and points scored
    since the team's previous standings row. The name comes from the standings."""
    teams = stg_constructors.selectExpr(
        "series", "season", "constructor_id", "nationality AS constructor_nationality"
    )
    joined = stg_standings.join(teams, ["series", "season", "constructor_id"], "left").join(
        meta, RACE_KEY, "left"
    )
    lagged = with_previous(
        by_season(joined),
        ["series", "season", "constructor_id"],
        [F.col("round_number")],
        deltas={"points_this_round": "cumulative_points"},
    )
    return lagged.selectExpr(
        "series",
        "season",
        "round_number",
        "event_name",
        "event_date",
        "constructor_id",
        "constructor_name",
        "constructor_nationality",
        "championship_position",
        "cumulative_points",
        "cumulative_wins",
        "points_this_round",
    )

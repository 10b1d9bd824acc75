"""Driver profile: roster, race log, finishing series, season summary and
primary team, for every driver and season at once (names matched exactly)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import divide_half_even, truncate_to_long
from pitwall.operators.lookup import attach_attribute
from pitwall.operators.ranking import by_season, first_rows, first_value_by
from pitwall.plans.race import DEFAULT_TEAM_COLOUR

DRIVER = ["series", "season", "driver_name"]

# Where a retirement is drawn on the finishing-position chart.
RETIREMENT_POSITION = 21


def driver_roster(mart: DataFrame) -> DataFrame:
    """Distinct drivers and nationalities in each season's results."""
    rows = mart.select(*DRIVER, "driver_nationality").distinct()
    return rows.orderBy("series", "season", "driver_name")


def driver_race_log(mart: DataFrame, driver_name: str | None = None) -> DataFrame:
    """Each driver's races in round order with result, points and flags."""
    rows = mart.filter(F.col("driver_name").isNotNull())
    if driver_name is not None:
        rows = rows.filter(F.col("driver_name") == driver_name)
    rows = rows.select(
        *DRIVER,
        "round_number",
        "event_name",
        "team_name",
        "finish_position",
        "grid_position",
        "positions_gained",
        "points",
        "status",
        "did_not_finish",
        "is_podium",
        "is_winner",
    )
    return rows.orderBy(*DRIVER, "round_number")


def driver_finish_series(mart: DataFrame) -> DataFrame:
    """Plotted finishing position per driver and round; retirements at 21.
    Rows whose retirement flag is NULL are neither outcome and are left out."""
    rows = mart.filter(F.col("driver_name").isNotNull() & F.col("did_not_finish").isNotNull())
    dnf = F.col("did_not_finish")
    return rows.select(
        *DRIVER,
        "round_number",
        F.when(dnf, F.lit("retirement")).otherwise(F.lit("finish")).alias("outcome"),
        F.when(dnf, F.lit(RETIREMENT_POSITION).cast("bigint"))
        .otherwise(F.col("finish_position"))
        .alias("plotted_position"),
    )


def driver_season_summary(mart: DataFrame) -> DataFrame:
    """Wins, podiums, whole points, retirements and the mean finish over
    finished races (one decimal, exact halves to even) per driver and season."""
    finished = (F.col("did_not_finish") == F.lit(False)) & F.col("finish_position").isNotNull()
    summary = (
        mart.filter(F.col("driver_name").isNotNull())
        .groupBy(*DRIVER)
        .agg(
            F.count_if(F.col("is_winner")).alias("wins"),
            F.count_if(F.col("is_podium")).alias("podiums"),
            truncate_to_long(F.sum("points")).alias("points_whole"),
            F.count_if(F.col("did_not_finish")).alias("retirements"),
            F.sum(F.when(finished, F.col("finish_position"))).alias("__finish_sum"),
            F.count_if(finished).alias("__finishes"),
        )
    )
    return summary.select(
        *DRIVER,
        "wins",
        "podiums",
        "points_whole",
        "retirements",
        divide_half_even(F.col("__finish_sum"), F.col("__finishes"), 1).alias("mean_finish"),
    )


def driver_primary_team(mart: DataFrame) -> DataFrame:
    """The team on most of a driver's rows in a season (ties to the smallest
    name); NULL with 0 races when every team is NULL."""
    per_team = (
        mart.filter(F.col("driver_name").isNotNull())
        .groupBy(*DRIVER, "team_name")
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    top = first_rows(
        per_team,
        DRIVER,
        [F.col("team_name").isNull().asc(), F.desc("__rows"), F.asc("team_name")],
    )
    return top.select(
        *DRIVER,
        F.col("team_name").alias("primary_team"),
        F.when(F.col("team_name").isNull(), F.lit(0).cast("bigint"))
        .otherwise(F.col("__rows"))
        .alias("races"),
    )


def driver_profile_page(mart: DataFrame, palette: DataFrame) -> DataFrame:
    """Everything the driver page shows, one row per driver and race: the race
    log and plotted position, with the driver's season summary, primary team
    and that team's colour.

    The results are partitioned once by season; the summary and the primary
    team are windows over a driver's season within that partitioning, and the
    palette is broadcast.
    """
    driver = Window.partitionBy(*DRIVER)
    driver_team = Window.partitionBy(*DRIVER, "team_name")
    dnf = F.col("did_not_finish")
    finished = (dnf == F.lit(False)) & F.col("finish_position").isNotNull()
    rows = by_season(mart.filter(F.col("driver_name").isNotNull())).withColumn(
        "__team_rows", F.count(F.lit(1)).over(driver_team)
    )
    team, team_rows = F.col("team_name"), F.col("__team_rows")
    primary = first_value_by(team, [team.isNull(), -team_rows, team]).over(driver)
    page = rows.select(
        *DRIVER,
        "driver_nationality",
        "round_number",
        "event_name",
        "team_name",
        "finish_position",
        "grid_position",
        "positions_gained",
        "points",
        "status",
        "did_not_finish",
        "is_podium",
        "is_winner",
        F.when(dnf, F.lit(RETIREMENT_POSITION).cast("bigint"))
        .when(~dnf, F.col("finish_position"))
        .alias("plotted_position"),
        F.count_if(F.col("is_winner")).over(driver).alias("wins"),
        F.count_if(F.col("is_podium")).over(driver).alias("podiums"),
        truncate_to_long(F.sum("points").over(driver)).alias("points_whole"),
        F.count_if(dnf).over(driver).alias("retirements"),
        divide_half_even(
            F.sum(F.when(finished, F.col("finish_position"))).over(driver),
            F.count_if(finished).over(driver),
            1,
        ).alias("mean_finish"),
        primary.alias("primary_team"),
        F.coalesce(
            first_value_by(team_rows, [team.isNull(), -team_rows, team], keep=team.isNotNull()).over(driver),
            F.lit(0).cast("bigint"),
        ).alias("primary_team_races"),
    )
    return attach_attribute(
        page, palette, "primary_team", "team_name", "colour", "colour", DEFAULT_TEAM_COLOUR
    )

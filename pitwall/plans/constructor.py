"""Constructor battle: team progression, podium and winning margin per season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import divide_half_even, truncate_to_long
from pitwall.operators.lookup import attach_attribute
from pitwall.operators.ranking import first_value_by
from pitwall.plans.race import DEFAULT_TEAM_COLOUR

SEASON = ["series", "season"]


def constructor_progression(mart: DataFrame) -> DataFrame:
    """Cumulative points, position and points scored per round for every team."""
    rows = mart.select(
        *SEASON,
        "round_number",
        "event_name",
        "constructor_name",
        "cumulative_points",
        "championship_position",
        "points_this_round",
    )
    return rows.orderBy(*SEASON, "round_number", F.asc_nulls_first("championship_position"))


def _ranked_finals(final_constructors: DataFrame) -> DataFrame:
    order = Window.partitionBy(*SEASON).orderBy(
        F.asc_nulls_first("pos"), F.asc_nulls_last("constructor_name")
    )
    return final_constructors.withColumns(
        {
            "place": F.row_number().over(order).cast("bigint"),
            "__n": F.count(F.lit(1)).over(Window.partitionBy(*SEASON)),
        }
    )


def constructor_podium(final_constructors: DataFrame) -> DataFrame:
    """The first three teams of the final standings, only when there are three."""
    ranked = _ranked_finals(final_constructors).filter((F.col("place") <= 3) & (F.col("__n") >= 3))
    return ranked.select(
        *SEASON,
        "place",
        "constructor_name",
        "constructor_nationality",
        truncate_to_long("points").alias("points_whole"),
    )


def constructor_winning_margin(final_constructors: DataFrame) -> DataFrame:
    """Champion, runner-up and the gap between their whole points; the gap is
    0 when there is no runner-up and can be negative when positions and
    points disagree."""
    top2 = _ranked_finals(final_constructors).filter(F.col("place") <= 2)
    whole = truncate_to_long("points")
    first = F.col("place") == 1
    second = F.col("place") == 2
    summary = top2.groupBy(*SEASON).agg(
        F.max(F.when(first, F.col("constructor_name"))).alias("champion"),
        F.max(F.when(first, whole)).alias("champion_points"),
        F.max(F.when(second, F.col("constructor_name"))).alias("runner_up"),
        F.max(F.when(second, whole)).alias("runner_up_points"),
        F.count_if(second).alias("__has_second"),
    )
    return summary.select(
        *SEASON,
        "champion",
        "champion_points",
        "runner_up",
        "runner_up_points",
        F.when(F.col("__has_second") > 0, F.col("champion_points") - F.col("runner_up_points"))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("margin"),
    )


def constructor_battle_page(mart: DataFrame, palette: DataFrame) -> DataFrame:
    """Everything the team page shows, one row per team and round: the
    progression with the team's final position, whole points, percent of the
    leader, podium place (when the season has three teams), the season's
    champion, runner-up and margin, and the team colour.

    The constructor mart is partitioned by season, so all of these are windows
    over that one partitioning; the palette is a fixed lookup and is broadcast.
    """
    season = Window.partitionBy(*SEASON)
    rows = mart.withColumn("__final", F.col("round_number") == F.max("round_number").over(season))
    rank_order = Window.partitionBy(*SEASON, "__final").orderBy(
        F.asc_nulls_first("championship_position"), F.asc_nulls_last("constructor_name")
    )
    rows = rows.withColumn("__rank", F.when(F.col("__final"), F.row_number().over(rank_order)))
    rank, name = F.col("__rank"), F.col("constructor_name")
    whole = truncate_to_long("cumulative_points")
    finals = F.count_if(F.col("__final")).over(season)
    team = Window.partitionBy(*SEASON, "constructor_name")
    team_rank = F.min(rank).over(team)
    final_whole = first_value_by(whole, [rank], keep=rank.isNotNull()).over(team)
    champion_points = F.max(F.when(rank == 1, whole)).over(season)
    runner_up_points = F.max(F.when(rank == 2, whole)).over(season)
    page = rows.select(
        *SEASON,
        "round_number",
        "event_name",
        "constructor_name",
        "constructor_nationality",
        "cumulative_points",
        "championship_position",
        "points_this_round",
        first_value_by(F.col("cumulative_wins"), [rank], keep=rank.isNotNull()).over(team).alias("final_wins"),
        first_value_by(F.col("championship_position"), [rank], keep=rank.isNotNull()).over(team).alias("final_pos"),
        final_whole.alias("final_points_whole"),
        divide_half_even(final_whole * 100, F.max(F.when(F.col("__final"), whole)).over(season), 1).alias("pct"),
        F.when((finals >= 3) & (team_rank <= 3), team_rank.cast("bigint")).alias("place"),
        F.max(F.when(rank == 1, name)).over(season).alias("champion"),
        F.max(F.when(rank == 2, name)).over(season).alias("runner_up"),
        F.when(F.count_if(rank == 2).over(season) > 0, champion_points - runner_up_points)
        .otherwise(F.lit(0).cast("bigint"))
        .alias("margin"),
    )
    return attach_attribute(
        page, palette, "constructor_name", "team_name", "colour", "colour", DEFAULT_TEAM_COLOUR
    )

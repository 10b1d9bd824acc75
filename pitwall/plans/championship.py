"""Championship battle: the leading drivers of each season and their
round-by-round progression, for every series and season at once.

The top drivers are matched back to the standings by name with a semi join
inside the same plan, so nothing makes a round trip through the Spark driver
and names need no quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import divide_half_even, truncate_to_long
from pitwall.operators.ranking import first_rows, first_value_by

SEASON = ["series", "season"]
DEFAULT_TOP_N = 5


def top_drivers(final_drivers: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The first ``n`` rows of each season's final standings: by position with
    NULL first (a position published as 0 enters), then name and code."""
    top = first_rows(
        final_drivers,
        SEASON,
        [
            F.asc_nulls_first("pos"),
            F.asc_nulls_last("driver_name"),
            F.asc_nulls_last("driver_code"),
        ],
        n=n,
    )
    return top.select(*SEASON, "pos", "driver_name", "driver_code", "points", "wins")


def _top_rows(mart: DataFrame, top: DataFrame) -> DataFrame:
    names = top.filter(F.col("driver_name").isNotNull()).select(*SEASON, "driver_name")
    return mart.join(names, [*SEASON, "driver_name"], "left_semi")


def top_drivers_progression(mart: DataFrame, top: DataFrame) -> DataFrame:
    """Cumulative points and position in every round for each season's top
    drivers, matched by exact name; each standings row appears once."""
    rows = _top_rows(mart, top).select(
        *SEASON, "round_number", "driver_name", "cumulative_points", "championship_position"
    )
    return rows.orderBy(*SEASON, "round_number", F.asc_nulls_first("championship_position"))


def top_drivers_round_points(mart: DataFrame, top: DataFrame) -> DataFrame:
    """Points scored in each round by the same drivers (NULL on a driver's first row)."""
    rows = _top_rows(mart, top).select(*SEASON, "round_number", "driver_name", "points_this_round")
    return rows.orderBy(*SEASON, "round_number", "driver_name")


def standings_after_round(
    stg_driver_standings: DataFrame, round_number: int, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """The first ``n`` drivers of each season as they stood after a given round."""
    after = stg_driver_standings.filter(F.col("round_number") == round_number)
    top = first_rows(
        after,
        SEASON,
        [
            F.asc_nulls_first("championship_position"),
            F.asc_nulls_last("driver_code"),
            F.asc_nulls_last("driver_id"),
        ],
        n=n,
    )
    return top.select(
        *SEASON,
        "round_number",
        "championship_position",
        "driver_code",
        "cumulative_points",
        "cumulative_wins",
    )


def championship_battle_page(mart: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Everything the championship page shows, one row per round of each
    season's top ``n`` drivers (matched by name): cumulative points, position
    and points scored that round, with the driver's final position, wins, whole
    points, percent of the leader and medal.

    The standings model is partitioned by season, so the final round, the
    ranking, the set of top names (at most ``n`` per season) and the final
    values are windows over that one partitioning.
    """
    season = Window.partitionBy(*SEASON)
    final = F.col("round_number") == F.max("round_number").over(season)
    rows = mart.withColumn("__final", final)
    rank_order = Window.partitionBy(*SEASON, "__final").orderBy(
        F.asc_nulls_first("championship_position"),
        F.asc_nulls_last("driver_name"),
        F.asc_nulls_last("driver_code"),
    )
    rows = rows.withColumn("__rank", F.when(F.col("__final"), F.row_number().over(rank_order)))
    rank, name = F.col("__rank"), F.col("driver_name")
    top_names = F.collect_set(F.when((rank <= n) & name.isNotNull(), name)).over(season)
    whole = truncate_to_long("cumulative_points")
    leader = F.max(F.when(F.col("__final"), whole)).over(season)
    rows = rows.withColumns(
        {
            "__top": F.array_contains(top_names, name),
            "__leader": leader,
            "__whole": whole,
        }
    ).filter(F.col("__top"))
    driver = Window.partitionBy(*SEASON, "driver_name")
    final_pos = first_value_by(F.col("championship_position"), [rank], keep=rank.isNotNull()).over(driver)
    final_wins = first_value_by(F.col("cumulative_wins"), [rank], keep=rank.isNotNull()).over(driver)
    final_whole = first_value_by(F.col("__whole"), [rank], keep=rank.isNotNull()).over(driver)
    return rows.select(
        *SEASON,
        "round_number",
        "driver_name",
        "driver_code",
        "cumulative_points",
        "championship_position",
        "points_this_round",
        final_wins.alias("final_wins"),
        final_pos.alias("final_pos"),
        final_whole.alias("final_points_whole"),
        divide_half_even(final_whole * 100, F.col("__leader"), 1).alias("pct"),
        F.when(final_pos <= 3, final_pos).alias("medal"),
    )

"""Season overview: final standings, most wins and podiums, the podium and
each entrant's share of the leader's points, for every series and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import divide_half_even, truncate_to_long
from pitwall.operators.ranking import by_season, first_rows, first_value_by, with_group_max

SEASON = ["series", "season"]


def _at_last_round(mart: DataFrame) -> DataFrame:
    """Rows at the season's highest stored round; a driver without a row in
    that round is absent, even if present earlier."""
    marked = with_group_max(mart, SEASON, "round_number", "__last")
    return marked.filter(F.col("round_number") == F.col("__last")).drop("__last")


def final_driver_rows(mart_driver_standings: DataFrame) -> DataFrame:
    """Driver standings at each season's highest round, in no particular order."""
    return _at_last_round(mart_driver_standings).select(
        *SEASON,
        F.col("championship_position").alias("pos"),
        "driver_name",
        "driver_nationality",
        "driver_code",
        F.col("cumulative_points").alias("points"),
        F.col("cumulative_wins").alias("wins"),
    )


def final_driver_standings(mart_driver_standings: DataFrame) -> DataFrame:
    """Driver standings at each season's highest round, by position (NULL first,
    so a position published as 0 comes before the leader)."""
    return final_driver_rows(mart_driver_standings).orderBy(*SEASON, F.asc_nulls_first("pos"))


def final_constructor_rows(mart_constructor_standings: DataFrame) -> DataFrame:
    """Team standings at each season's highest round, in no particular order."""
    return _at_last_round(mart_constructor_standings).select(
        *SEASON,
        F.col("championship_position").alias("pos"),
        "constructor_name",
        "constructor_nationality",
        F.col("cumulative_points").alias("points"),
        F.col("cumulative_wins").alias("wins"),
    )


def final_constructor_standings(mart_constructor_standings: DataFrame) -> DataFrame:
    """Team standings at each season's highest round, by position, NULL first."""
    return final_constructor_rows(mart_constructor_standings).orderBy(
        *SEASON, F.asc_nulls_first("pos")
    )


def _most(mart: DataFrame, flag: str, name: str) -> DataFrame:
    counts = (
        mart.groupBy(*SEASON, "driver_name")
        .agg(F.count_if(F.col(flag)).alias(name))
        .filter(F.col(name) > 0)
    )
    return first_rows(counts, SEASON, [F.desc(name), F.asc_nulls_last("driver_name")]).select(
        *SEASON, "driver_name", name
    )


def most_wins(mart_race_results: DataFrame) -> DataFrame:
    """The driver with most wins per season; ties to the smallest name."""
    return _most(mart_race_results, "is_winner", "wins")


def most_podiums(mart_race_results: DataFrame) -> DataFrame:
    """The driver with most podium finishes per season, whatever the status."""
    return _most(mart_race_results, "is_podium", "podiums")


def season_podium(final_drivers: DataFrame) -> DataFrame:
    """Champion, runner-up and third: for place k the row with position k (the
    smallest name, then code, when several); a place nobody holds is omitted."""
    places = final_drivers.filter(F.col("pos").isin(1, 2, 3))
    firsts = first_rows(
        places,
        [*SEASON, "pos"],
        [F.asc_nulls_last("driver_name"), F.asc_nulls_last("driver_code")],
    )
    return firsts.select(
        *SEASON,
        F.col("pos").alias("place"),
        "driver_name",
        "driver_code",
        "points",
        "wins",
    )


def _share_of_leader(rows: DataFrame, kind: str) -> DataFrame:
    whole = truncate_to_long("points")
    leader = F.max(whole).over(Window.partitionBy(*SEASON))
    return rows.select(
        F.lit(kind).alias("kind"),
        *SEASON,
        "pos",
        "name",
        whole.alias("points_whole"),
        divide_half_even(whole * 100, leader, 1).alias("pct"),
        F.when(F.col("pos") <= 3, F.col("pos")).alias("medal"),
    )


def percent_of_leader(final_drivers: DataFrame, final_constructors: DataFrame) -> DataFrame:
    """Whole points as a percentage of the season leader's whole points, one
    decimal with exact halves to even; NULL when the leader has 0. Medal for
    the first three positions.

    Each kind is computed on its own before the union, where its rows are
    still partitioned by season, so the leader needs no further exchange.
    """
    drivers = _share_of_leader(final_drivers.withColumnRenamed("driver_name", "name"), "driver")
    teams = _share_of_leader(final_constructors.withColumnRenamed("constructor_name", "name"), "team")
    return drivers.unionByName(teams)


def season_overview_page(mart_driver_standings: DataFrame, mart_race_results: DataFrame) -> DataFrame:
    """Everything the season page shows, one row per final driver standing:
    nationality, wins, whole points, percent of the leader and medal, the season's podium names,
    and its most-wins and most-podiums drivers.

    Both marts are partitioned by season (the standings model already is), so
    the final round, leader, podium and the win and podium counts are windows
    and aggregates over that partitioning, and the two sides join without
    another exchange.
    """
    season = Window.partitionBy(*SEASON)
    finals = final_driver_rows(mart_driver_standings)
    name, code, pos = F.col("driver_name"), F.col("driver_code"), F.col("pos")
    whole = truncate_to_long("points")
    by_name = [name.isNull(), name, code.isNull(), code]
    standings = finals.select(
        *SEASON,
        "pos",
        "driver_name",
        "driver_code",
        "driver_nationality",
        "wins",
        whole.alias("points_whole"),
        divide_half_even(whole * 100, F.max(whole).over(season), 1).alias("pct"),
        F.when(pos <= 3, pos).alias("medal"),
        first_value_by(name, by_name, keep=pos == 1).over(season).alias("champion"),
        first_value_by(name, by_name, keep=pos == 2).over(season).alias("runner_up"),
        first_value_by(name, by_name, keep=pos == 3).over(season).alias("third"),
    )
    counts = (
        by_season(mart_race_results)
        .groupBy(*SEASON, "driver_name")
        .agg(F.count_if(F.col("is_winner")).alias("wins"), F.count_if(F.col("is_podium")).alias("podiums"))
    )
    wins, podiums = F.col("wins"), F.col("podiums")
    leaders = counts.groupBy(*SEASON).agg(
        first_value_by(name, [-wins, name.isNull(), name], keep=wins > 0).alias("most_wins_driver"),
        F.max(F.when(wins > 0, wins)).alias("most_wins"),
        first_value_by(name, [-podiums, name.isNull(), name], keep=podiums > 0).alias("most_podiums_driver"),
        F.max(F.when(podiums > 0, podiums)).alias("most_podiums"),
    )
    return standings.join(leaders, SEASON, "left")

"""Comparing drivers across teams and seasons: strengths from who beat whom, and chains of team-mates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import work_folder
from pitwall.sources import lake

RACE = ["series", "season", "round_number"]
POINTS_PER_STRENGTH = 400 / np.log(10)


def duels(stg_race_results: DataFrame) -> DataFrame:
    """How often one driver finished ahead of another, for each pair of drivers and their teams.

    A race's finishers are gathered in one row, a field of cars at most; counts are added up
    before they are moved.
    """
    field = stg_race_results.filter("finish_position IS NOT NULL").groupBy(*RACE).agg(
        F.collect_list(F.struct("finish_position", "driver_number", "team_name")).alias("field")
    )
    winners = field.select("series", "field", F.explode("field").alias("a"))
    beaten = F.explode(F.filter("field", lambda b: b["finish_position"] > F.col("a.finish_position"))).alias("b")
    return winners.select("series", "a", beaten).groupBy(
        "series",
        F.col("a.driver_number").alias("driver"),
        F.col("a.team_name").alias("team"),
        F.col("b.driver_number").alias("other_driver"),
        F.col("b.team_name").alias("other_team"),
    ).agg(F.count("*").alias("wins"))


def fit_strengths(sides: np.ndarray, wins: np.ndarray, size: int) -> np.ndarray:
    """The strengths under which ``wins`` are likeliest, less half the sum of their squares.

    ``sides`` has the winner's driver and team and the loser's, as places in the result. The
    problem is strictly concave: Newton steps, halved while they don't improve, reach its only maximum.
    """
    rows = np.arange(len(sides))
    signs = np.zeros((len(sides), size))
    for column, sign in enumerate((1, 1, -1, -1)):
        np.add.at(signs, (rows, sides[:, column]), sign)

    def value(s: np.ndarray) -> float:
        return -(wins * np.logaddexp(0, -signs @ s)).sum() - s @ s / 2

    strengths = np.zeros(size)
    for _ in range(100):
        upset = 1 / (1 + np.exp(signs @ strengths))  # the chance that the loser had won
        slope = signs.T @ (wins * upset) - strengths
        if np.abs(slope).max(initial=0) < 1e-10:
            break
        bend = (signs * (wins * upset * (1 - upset))[:, None]).T @ signs + np.eye(size)
        step, now = np.linalg.solve(bend, slope), value(strengths)
        while value(strengths + step) < now and np.abs(step).max() > 1e-12:
            step = step / 2
        strengths = strengths + step
    return strengths


def driver_ratings(stg_race_results: DataFrame) -> DataFrame:
    """Rating of each driver and team of a series, 1500 on average.

    A driver's result is put down to the sum of the driver's and the team's strength. What a
    series' fit needs is one row for each pair that met, however many races there were.
    """

    def fit(key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
        names = [
            *[("driver", name) for name in pd.unique(pd.concat([pairs.driver, pairs.other_driver]))],
            *[("team", name) for name in pd.unique(pd.concat([pairs.team, pairs.other_team]))],
        ]
        place = {name: i for i, name in enumerate(names)}
        kinds = (("driver", pairs.driver), ("team", pairs.team), ("driver", pairs.other_driver), ("team", pairs.other_team))
        sides = np.column_stack([[place[kind, name] for name in column] for kind, column in kinds])
        strengths = fit_strengths(sides, pairs.wins.to_numpy(float), len(names))
        return pd.DataFrame(
            {
                "series": key[0],
                "kind": [kind for kind, _ in names],
                "name": [name for _, name in names],
                "rating": 1500 + POINTS_PER_STRENGTH * strengths,
            }
        )

    fitted = duels(stg_race_results).groupBy("series").applyInPandas(
        fit, "series string, kind string, name string, rating double"
    )
    finished = stg_race_results.filter("finish_position IS NOT NULL")
    entrants = finished.select(
        *RACE,
        F.explode(F.create_map(F.lit("driver"), F.col("driver_number"), F.lit("team"), F.col("team_name"))).alias("kind", "name"),
    )
    races = entrants.groupBy("series", "kind", "name").agg(F.count_distinct("season", "round_number").alias("races"))
    # Whoever only finished alone was compared with nobody and keeps the average.
    return races.join(fitted, ["series", "kind", "name"], "left").select(
        "series", "kind", "name", "races", F.coalesce("rating", F.lit(1500.0)).alias("rating")
    )


def driver_comparison_paths(stg_race_results: DataFrame) -> DataFrame:
    """Shortest chains of team-mates between drivers of a series who never met in a race.

    A breadth-first search from all drivers at once: each round extends the chains found last
    by one team-mate and keeps one chain to every driver not reached before. Rounds end
    when no chain grows; each is stored, so that no plan holds more than one of them.
    """
    spark = stg_race_results.sparkSession
    work = work_folder(spark, "comparison-paths")
    drivers = stg_race_results.select(*RACE, "driver_number", "team_name")
    field = drivers.groupBy(*RACE).agg(F.collect_list(F.struct("driver_number", "team_name")).alias("field"))
    meeting = field.select("series", "field", F.explode("field").alias("a")).select(
        "series", "a", F.explode("field").alias("b")
    ).filter("a.driver_number != b.driver_number")
    met = meeting.groupBy(
        "series", F.col("a.driver_number").alias("driver_a"), F.col("b.driver_number").alias("driver_b")
    ).agg(F.max(F.col("a.team_name") == F.col("b.team_name")).alias("team_mates"))
    met = lake.stored(met, f"{work}/met")
    pair = ["series", "driver_a", "driver_b"]
    mates = met.filter("team_mates").select(pair)
    newest = lake.stored(mates.withColumn("path", F.array("driver_a", "driver_b")), f"{work}/links-1")
    reached, links = newest, 1
    step = mates.select("series", F.col("driver_a").alias("driver_b"), F.col("driver_b").alias("next"))
    while not newest.isEmpty():
        links += 1
        longer = newest.join(step, ["series", "driver_b"]).filter("next != driver_a").groupBy(
            "series", "driver_a", F.col("next").alias("driver_b")
        ).agg(F.min(F.concat("path", F.array("next"))).alias("path"))
        newest = lake.stored(longer.join(reached, pair, "left_anti"), f"{work}/links-{links}")
        reached = reached.unionByName(newest)
    apart = reached.filter("driver_a < driver_b").join(met, pair, "left_anti")
    return apart.select(*pair, (F.size("path") - 1).cast("long").alias("links"), "path")

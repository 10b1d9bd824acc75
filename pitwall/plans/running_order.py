"""Fights and changes of place on track, from when cars complete their laps.

Cars are compared within one lap of one race, so every group has at most a field of cars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nanos_to_seconds
from pitwall.plans.stints import lap_ends

RACE = ["series", "season", "round_number"]
CLOSE_SECONDS = 1.0


def battles(race_laps_with_nanos: DataFrame, close_seconds: float = CLOSE_SECONDS) -> DataFrame:
    """Runs of two or more laps in which a car ended each lap close behind the same car.

    ``passed`` tells whether it was ahead of that car one lap later; NULL if one of the two
    didn't complete that lap.
    """
    laps = lap_ends(race_laps_with_nanos).filter("end IS NOT NULL")
    in_order = Window.partitionBy(*RACE, "lap_number").orderBy("end", "driver_number")
    placed = laps.select(
        *RACE,
        "driver_number",
        "lap_number",
        F.row_number().over(in_order).alias("place"),
        F.lag("driver_number").over(in_order).alias("ahead_number"),
        (F.col("end") - F.lag("end").over(in_order)).alias("gap"),
    )
    duel = [*RACE, "driver_number", "ahead_number"]
    # Consecutive laps keep the same distance from their rank among the duel's close laps.
    run = F.col("lap_number") - F.row_number().over(Window.partitionBy(*duel).orderBy("lap_number"))
    runs = (
        placed.filter(F.col("gap") <= round(close_seconds * 1e9))
        .withColumn("run", run)
        .groupBy(*duel, "run")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.count("*").alias("laps"),
            nanos_to_seconds(F.min("gap")).alias("closest_gap"),
        )
        .filter("laps >= 2")
    )
    after = placed.select(*RACE, (F.col("lap_number") - 1).alias("last_lap"), "driver_number", "place")
    own = runs.join(after, [*RACE, "last_lap", "driver_number"], "left")
    other = after.withColumnsRenamed({"driver_number": "ahead_number", "place": "other_place"})
    return own.join(other, [*RACE, "last_lap", "ahead_number"], "left").select(
        *duel, "first_lap", "last_lap", "laps", "closest_gap", (F.col("place") < F.col("other_place")).alias("passed")
    )


def overtakes_by_lap(race_laps_with_nanos: DataFrame) -> DataFrame:
    """Pairs of cars that changed order on each lap, and those in which one of them pitted.

    A driver pits on the last lap of a stint and on the first of the next. The pairs of a lap
    are counted inside its row, over an array of the cars that completed it and the lap before.
    """
    in_turn = Window.partitionBy(*RACE, "driver_number").orderBy("lap_number")

    def neighbour(column: str, step: int):
        there = F.lag("lap_number", step).over(in_turn) == F.col("lap_number") - step
        return F.when(there, F.lag(column, step).over(in_turn))

    laps = lap_ends(race_laps_with_nanos).select(
        *RACE,
        "lap_number",
        "end",
        neighbour("end", 1).alias("before"),
        F.coalesce(F.col("stint") != neighbour("stint", 1), F.lit(False)).alias("came_out"),
        F.coalesce(F.col("stint") != neighbour("stint", -1), F.lit(False)).alias("goes_in"),
    )
    cars = laps.filter("end IS NOT NULL AND before IS NOT NULL").groupBy(*RACE, "lap_number").agg(
        F.collect_list(F.struct("before", "end", (F.col("came_out") | F.col("goes_in")).alias("pits"))).alias("cars")
    )
    lost_to = "filter(cars, y -> y.before > x.before AND y.end < x.end {and_pits})"
    changes = "aggregate(cars, 0L, (n, x) -> n + size(" + lost_to + "))"
    return cars.select(
        *RACE,
        "lap_number",
        F.size("cars").cast("long").alias("drivers"),
        F.expr(changes.format(and_pits="")).alias("order_changes"),
        F.expr(changes.format(and_pits="AND (x.pits OR y.pits)")).alias("pit_changes"),
    )

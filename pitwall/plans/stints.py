"""Race analysis from laps: stints, compounds, running order and car samples per lap.

Every group here is a race, or a driver's race: its size is bounded by the sport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nanos_to_seconds
from pitwall.plans.laps import STRETCH_SECONDS

RACE = ["series", "season", "round_number"]
SAMPLES_PER_TASK = 200_000  # which a task summarises in about 500 MB


def lap_time_by_compound(race_laps: DataFrame) -> DataFrame:
    """Laps driven and median lap time of each race and tyre compound; laps
    without a compound form a group of their own."""
    return race_laps.groupBy(*RACE, "compound").agg(
        F.count("*").alias("laps"), F.median("lap_time").alias("median_lap_time")
    )


def race_strategy(race_laps: DataFrame) -> DataFrame:
    """Each driver's tyre stints: first and last lap, most frequent compound, median
    lap time, and the seconds by which laps get slower from one to the next.

    Times come from the laps between the stint's first and last, which lead out of
    and into the pits.
    """
    stint = [*RACE, "driver_number", "driver", "stint"]
    whole = Window.partitionBy(*stint)
    running = (
        F.col("lap_number") > F.min("lap_number").over(whole)
    ) & (F.col("lap_number") < F.max("lap_number").over(whole))
    laps = race_laps.select(
        *stint, "lap_number", "compound", F.when(running, F.col("lap_time")).alias("running_time")
    )
    return laps.groupBy(*stint).agg(
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        F.count("*").alias("laps"),
        F.mode("compound", True).alias("compound"),
        F.median("running_time").alias("median_lap_time"),
        F.round(F.regr_slope("running_time", "lap_number"), 6).alias("fade_per_lap"),
    )


def lap_ends(race_laps_with_nanos: DataFrame) -> DataFrame:
    """Laps with ``end``, the session time in nanoseconds at which each was completed:
    after its lap time or, when that is missing, where the driver's next lap starts."""
    start = F.col("lap_start_time_ns")
    next_lap = Window.partitionBy(*RACE, "driver_number").orderBy("lap_number")
    follows = F.lead("lap_number").over(next_lap) == F.col("lap_number") + 1
    return race_laps_with_nanos.withColumn(
        "end", F.coalesce(start + F.col("lap_time_ns"), F.when(follows, F.lead(start).over(next_lap)))
    )


def mart_race_laps(race_laps_with_nanos: DataFrame, stg_results: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Every lap with driver, team, running position, gap to the leader and weather.

    Cars are ranked by when they end the same lap (``lap_ends``). The weather is the race's last
    reading up to the lap's start: readings and laps are put in one order and the
    last reading is carried forward, so no lap meets more than one reading.
    """
    laps = lap_ends(race_laps_with_nanos)
    same_lap = Window.partitionBy(*RACE, "lap_number", F.col("end").isNull())
    ended = F.col("end").isNotNull()
    ranked = laps.withColumns(
        {
            "running_position": F.when(ended, F.rank().over(same_lap.orderBy("end"))).cast("bigint"),
            "gap_to_leader": nanos_to_seconds(F.col("end") - F.min("end").over(same_lap)),
            "lap_end": nanos_to_seconds("end"),
        }
    )
    reading = F.struct("air_temp_c", "track_temp_c", "is_raining")
    readings = stg_weather.select(*RACE, F.col("session_time_seconds").alias("at"), reading.alias("reading"))
    timeline = ranked.withColumns(
        {"at": F.col("lap_start_time"), "is_lap": F.lit(True)}
    ).unionByName(readings, allowMissingColumns=True)
    in_order = Window.partitionBy(*RACE).orderBy("at", F.col("is_lap").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weather = timeline.withColumn("weather", F.last("reading", ignorenulls=True).over(in_order)).filter("is_lap")
    drivers = stg_results.select(*RACE, "driver_number", "driver_name", "team_name")
    return weather.join(drivers, [*RACE, "driver_number"], "left").select(
        *RACE,
        "event_name",
        "circuit",
        "driver_number",
        F.col("driver").alias("driver_code"),
        "driver_name",
        "team_name",
        "lap_number",
        "stint",
        "compound",
        "tyre_life",
        "lap_start_time",
        "lap_time",
        "lap_end",
        "running_position",
        "gap_to_leader",
        "weather.*",
    )


def summary_tasks(n_samples: int) -> int:
    """Tasks that keep about :data:`SAMPLES_PER_TASK` of ``n_samples`` car samples each."""
    return max(1, -(-n_samples // SAMPLES_PER_TASK))


def lap_telemetry_summary(tagged_samples: DataFrame, n_samples: int) -> DataFrame:
    """Speed, throttle, braking, gear and distance of every lap from its car samples.

    Repeated samples count once, and samples without a reading of speed or throttle
    not at all. Distance is the mean speed at each moment times the time to
    the next.

    Each stretch of a lap is summarised where its samples lie, and only these summaries meet
    by lap. So samples that come dealt out by ``stretch`` (``telemetry_by_lap``) do not move again;
    others are dealt out first. ``n_samples`` is about how many there are: it sets the number of
    tasks (``summary_tasks``), so a task's memory stays the same however many races there are.
    """
    tasks = summary_tasks(n_samples)
    # Windows do not accept rows dealt out by a fractional number, so laps are told apart by the whole one first.
    race_lap = [*RACE, "driver", "whole_lap"]
    lap = [*race_lap, "lap_number"]
    samples = tagged_samples.filter("lap_number IS NOT NULL AND NOT isnan(speed) AND NOT isnan(throttle)").withColumn(
        "whole_lap", F.floor("lap_number")
    )
    if "stretch" not in samples.columns:
        stretch = F.floor(F.col("session_time") / STRETCH_SECONDS)
        samples = samples.withColumn("stretch", stretch).repartition(tasks, *race_lap, "stretch")
    in_order = Window.partitionBy(*lap, "stretch").orderBy("session_time")
    same_moment = in_order.rangeBetween(Window.currentRow, Window.currentRow)
    pace = F.sum("speed").over(same_moment) / F.count("*").over(same_moment) / 3.6
    # Between samples of one moment no time passes, so each moment's pace counts once.
    seconds = F.lead("session_time").over(in_order) - F.col("session_time")
    stretches = (
        samples.distinct()
        .withColumns({"pace": pace, "seconds": seconds})
        .groupBy(*lap, "stretch")
        .agg(
            F.count("*").alias("n"),
            F.max("speed").alias("top"),
            F.min("speed").alias("lowest"),
            F.sum("speed").alias("speed"),
            F.sum("throttle").alias("throttle"),
            F.count_if("brake").alias("braking"),
            F.max("n_gear").alias("gear"),
            F.sum(F.col("pace") * F.col("seconds")).alias("metres"),
            F.min("session_time").alias("first_moment"),
            F.max("session_time").alias("last_moment"),
            F.max_by("pace", "session_time").alias("last_pace"),
        )
    )
    next_stretch = F.lead("first_moment").over(Window.partitionBy(*lap).orderBy("stretch"))
    crossing = F.col("last_pace") * (next_stretch - F.col("last_moment"))
    n = F.sum("n")
    return stretches.repartition(tasks, *race_lap).withColumn("crossing", crossing).groupBy(*lap).agg(
        n.alias("samples"),
        F.max("top").alias("top_speed"),
        F.min("lowest").alias("lowest_speed"),
        (F.sum("speed") / n).alias("mean_speed"),
        (F.sum("throttle") / n).alias("mean_throttle"),
        (F.sum("braking") / n).alias("brake_share"),
        F.max("gear").alias("top_gear"),
        (F.coalesce(F.sum("metres"), F.lit(0.0)) + F.coalesce(F.sum("crossing"), F.lit(0.0))).alias("distance_m"),
    ).drop("whole_lap")

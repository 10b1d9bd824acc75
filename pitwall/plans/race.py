"""Race page: calendar, classification, podium, summary, biggest gainer,
display labels and team colours, computed for every race at once.

A race holds a bounded number of entrants, so per-race windows are small; the
selection of one race becomes an optional filter that Catalyst pushes down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import truncate_to_long
from pitwall.operators.lookup import attach_attribute
from pitwall.operators.ranking import by_season, first_rows, first_value_by

RACE = ["series", "season", "round_number"]

# Colour shown for a team the palette does not know.
DEFAULT_TEAM_COLOUR = "#444"


def select_race(df: DataFrame, season: int | None = None, round_number: int | None = None):
    if season is not None:
        df = df.filter(F.col("season") == season)
    if round_number is not None:
        df = df.filter(F.col("round_number") == round_number)
    return df


def race_calendar(mart: DataFrame) -> DataFrame:
    """Distinct races with a ``Round N  ·  Event`` label, in round order."""
    races = mart.select(*RACE, "event_name", "circuit", "country").distinct()
    label = F.concat(
        F.lit("Round "), F.col("round_number").cast("string"), F.lit("  ·  "), F.col("event_name")
    )
    return races.withColumn("round_label", label).orderBy(*RACE)


def race_classification(
    mart: DataFrame, season: int | None = None, round_number: int | None = None
) -> DataFrame:
    """Each race in finish order (NULL positions first)."""
    rows = select_race(mart, season, round_number).select(
        *RACE,
        F.col("finish_position").alias("pos"),
        "driver_name",
        "driver_nationality",
        "team_name",
        F.col("grid_position").alias("grid"),
        "positions_gained",
        "points",
        "status",
        "did_not_finish",
    )
    return rows.orderBy(*RACE, F.asc_nulls_first("pos"))


def race_podium(mart: DataFrame) -> DataFrame:
    """Podium slots among finishers, for races with at least three finishers.

    Slot k is the first finisher placed k; slots 2 and 3 fall back to the k-th
    finisher in finish order, so one driver can fill two slots, and slot 1 is
    left empty when nobody is placed first.
    """
    finishers = mart.filter(F.col("did_not_finish") == F.lit(False))
    order = Window.partitionBy(*RACE).orderBy(
        F.asc_nulls_first("finish_position"),
        F.asc_nulls_last("driver_name"),
        F.asc_nulls_last("driver_code"),
    )
    ranked = finishers.withColumns(
        {
            "__rank": F.row_number().over(order),
            "__n": F.count(F.lit(1)).over(Window.partitionBy(*RACE)),
        }
    ).filter(F.col("__n") >= 3)
    slots = ranked.withColumn("slot", F.explode(F.array(*[F.lit(k).cast("bigint") for k in (1, 2, 3)])))
    exact = F.col("finish_position") == F.col("slot")
    fallback = (F.col("slot") > 1) & (F.col("__rank") == F.col("slot"))
    candidates = slots.filter(exact | fallback).withColumn("__exact", exact)
    chosen = first_rows(
        candidates, [*RACE, "slot"], [F.desc("__exact"), F.asc("__rank")]
    )
    return chosen.select(
        *RACE,
        "slot",
        "driver_name",
        "team_name",
        truncate_to_long("points").alias("points_whole"),
    )


def race_summary(mart: DataFrame) -> DataFrame:
    """Retirements and total points (truncated after summing) per race."""
    return mart.groupBy(*RACE).agg(
        F.count_if(F.col("did_not_finish")).alias("retirements"),
        truncate_to_long(F.sum("points")).alias("total_points"),
    )


def biggest_gainer(mart: DataFrame) -> DataFrame:
    """The row with the greatest positions_gained per race (NULL below every
    number; ties to the smallest name, then code). With the stored sign this
    is the driver who dropped most places."""
    top = first_rows(
        mart,
        RACE,
        [
            F.desc_nulls_last("positions_gained"),
            F.asc_nulls_last("driver_name"),
            F.asc_nulls_last("driver_code"),
        ],
    )
    return top.select(*RACE, "driver_name", "driver_code", "team_name", "positions_gained")


def _labels() -> dict[str, Column]:
    """Display values of a result, by name."""
    dnf = F.col("did_not_finish")
    not_dnf = dnf.isNull() | ~dnf
    gain = F.coalesce(F.col("positions_gained"), F.lit(0).cast("bigint"))
    direction = F.when(gain > 0, F.lit("up")).when(gain < 0, F.lit("down")).otherwise(F.lit("none"))
    labels = {
        "position_label": F.when(dnf, F.lit("DNF")).otherwise(F.col("finish_position").cast("string")),
        "medal": F.when(not_dnf & (F.col("finish_position") <= 3), F.col("finish_position")),
        "gain": gain,
        "gain_direction": direction,
        "finished_status": F.coalesce(F.col("status") == F.lit("Finished"), F.lit(False)),
        "points_whole": F.when(not_dnf, truncate_to_long("points")),
    }
    return {name: value.alias(name) for name, value in labels.items()}


def classification_labels(mart: DataFrame) -> DataFrame:
    """Display values of every result: position or DNF, medal, gain and its
    direction, finished flag, and whole points (none for a retirement)."""
    return mart.select(*RACE, "driver_code", "driver_name", *_labels().values())


def team_colour_lookup(mart: DataFrame, palette: DataFrame) -> DataFrame:
    """A display colour per result by exact team name, ``#444`` when unknown.

    The palette is a fixed lookup of a few dozen teams that does not grow with
    the archive, so it is broadcast.
    """
    coloured = attach_attribute(
        mart, palette, "team_name", "team_name", "colour", "colour", DEFAULT_TEAM_COLOUR
    )
    return coloured.select(*RACE, "driver_code", "team_name", "colour")


def race_results_page(mart: DataFrame, palette: DataFrame) -> DataFrame:
    """Everything the race page shows, one row per result: classification,
    labels, medal and colour, with the race's place, label, retirements, total
    points, podium (names, teams and points) and biggest gainer.

    The results are partitioned once by season; every race-level value is a
    window over that partitioning, so the page costs one exchange however many
    metrics it shows. The palette is a fixed lookup and is broadcast.
    """
    race = Window.partitionBy(*RACE)
    labels = _labels()
    dnf = F.col("did_not_finish")
    finisher = F.coalesce(dnf == F.lit(False), F.lit(False))
    name, code, gain, pos = (F.col(c) for c in ("driver_name", "driver_code", "positions_gained", "finish_position"))
    finish_order = Window.partitionBy(*RACE, "__finisher").orderBy(
        F.asc_nulls_first("finish_position"), F.asc_nulls_last("driver_name"), F.asc_nulls_last("driver_code")
    )
    rows = by_season(mart).withColumn("__finisher", finisher)
    rows = rows.withColumn("__rank", F.when(F.col("__finisher"), F.row_number().over(finish_order)))
    rank = F.col("__rank")
    enough = F.count_if(F.col("__finisher")).over(race) >= 3
    podium = {}
    for k in (1, 2, 3):
        placed_k = F.col("__finisher") & (pos == k)
        shown = F.struct(name, F.col("team_name"), truncate_to_long("points").alias("points"))
        exact = first_value_by(shown, [rank], keep=placed_k).over(race)
        fallback = F.max(F.when(rank == k, shown)).over(race) if k > 1 else F.lit(None)
        place = F.when(enough, F.coalesce(exact, fallback))
        podium |= {
            f"podium_{k}": place["driver_name"],
            f"podium_{k}_team": place["team_name"],
            f"podium_{k}_points": place["points"],
        }
    page = rows.select(
        *RACE,
        "event_name",
        "circuit",
        "country",
        F.concat(F.lit("Round "), F.col("round_number").cast("string"), F.lit("  ·  "), F.col("event_name")).alias(
            "round_label"
        ),
        pos.alias("pos"),
        "driver_code",
        "driver_name",
        "driver_nationality",
        "team_name",
        F.col("grid_position").alias("grid"),
        "positions_gained",
        "points",
        "status",
        "did_not_finish",
        labels["position_label"],
        *[labels[c] for c in ("medal", "gain", "gain_direction", "finished_status", "points_whole")],
        F.count_if(dnf).over(race).alias("retirements"),
        truncate_to_long(F.sum("points").over(race)).alias("total_points"),
        *[c.alias(n) for n, c in podium.items()],
        first_value_by(
            name, [gain.isNull(), -gain, name.isNull(), name, code.isNull(), code]
        ).over(race).alias("biggest_gainer"),
        F.max(gain).over(race).alias("biggest_gain"),
    )
    return attach_attribute(page, palette, "team_name", "team_name", "colour", "colour", DEFAULT_TEAM_COLOUR)


def race_weather_summary(stg_race_weather: DataFrame) -> DataFrame:
    """Mean air and track temperature and the number of rain readings of each race."""

    def mean(c: str) -> Column:
        return F.avg(F.nanvl(c, F.lit(None).cast("double"))).alias(f"mean_{c}")

    return stg_race_weather.groupBy(*RACE).agg(
        F.first("event_name").alias("event_name"),
        F.first("circuit").alias("circuit"),
        mean("air_temp_c"),
        mean("track_temp_c"),
        F.count("*").alias("readings"),
        F.count_if("is_raining").alias("rain_readings"),
    )

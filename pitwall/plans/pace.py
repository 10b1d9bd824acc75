"""Pace over laps: where it changed during a race, and how it spreads at each circuit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RACE = ["series", "season", "round_number"]
SEGMENT_COST = 10.0

SKETCH_SIZE = 800  # of a quantile sketch: ranks are off by about 0.4 %
SHARES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def cut_into_segments(times: np.ndarray, segment_cost: float = SEGMENT_COST) -> list[int]:
    """Where each segment of the cheapest cut ends.

    A cut costs the squared distances of all times from their segment's mean, plus
    ``segment_cost`` for each segment. Of equal cuts the one with fewer segments is taken,
    then that with the longest first segments. The best cut from each lap on is built
    from those of later laps.
    """
    n = len(times)
    centred = times - times.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))
    cost, count, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + segment_cost + cost[ends]
        cheapest = ends[total <= total.min() + 1e-9]
        fewest = cheapest[count[cheapest] == count[cheapest].min()]
        end[start] = fewest[-1]
        cost[start], count[start] = total[end[start] - start - 1], count[end[start]] + 1
    cuts, at = [], 0
    while at < n:
        at = int(end[at])
        cuts.append(at)
    return cuts


def pace_changes(race_laps: DataFrame, segment_cost: float = SEGMENT_COST) -> DataFrame:
    """Stretches of even pace of each driver in each race, and the change from one to the next.

    A driver's laps of one race are gathered in one row; races bound their number.
    """
    driver = [*RACE, "driver_number"]
    laps = race_laps.filter("lap_time IS NOT NULL").groupBy(*driver).agg(
        F.array_sort(F.collect_list(F.struct("lap_number", "lap_time"))).alias("laps")
    )

    @F.arrow_udf("array<int>")
    def cut(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(
                [cut_into_segments(np.array(times, float), segment_cost) for times in column.to_pylist()],
                pa.list_(pa.int32()),
            )

    cut_once = cut.asNondeterministic()  # else it runs again for a filter on its result
    ends = laps.withColumn("ends", cut_once(F.expr("transform(laps, l -> l.lap_time)")))
    segments = ends.select(*driver, "laps", "ends", F.posexplode("ends").alias("place", "upto")).selectExpr(
        *driver,
        "CAST(place + 1 AS BIGINT) AS segment",
        "slice(laps, coalesce(get(ends, place - 1), 0) + 1, upto - coalesce(get(ends, place - 1), 0)) AS own",
        "IF(place > 0, slice(laps, coalesce(get(ends, place - 2), 0) + 1, get(ends, place - 1) - coalesce(get(ends, place - 2), 0)), NULL) AS earlier",
    )
    mean = "aggregate({0}, 0D, (s, l) -> s + l.lap_time) / size({0})"
    return segments.selectExpr(
        *driver,
        "segment",
        "own[0].lap_number AS first_lap",
        "element_at(own, -1).lap_number AS last_lap",
        "CAST(size(own) AS BIGINT) AS laps",
        f"{mean.format('own')} AS mean_lap_time",
        f"{mean.format('own')} - {mean.format('earlier')} AS change",
    )


def lap_time_summaries(race_laps: DataFrame) -> DataFrame:
    """One small, mergeable summary of the lap times of each race: number, extremes and a quantile sketch."""
    return race_laps.groupBy(*RACE, "circuit").agg(
        F.count("lap_time").alias("laps"),
        F.min("lap_time").alias("fastest"),
        F.max("lap_time").alias("slowest"),
        F.kll_sketch_agg_double("lap_time", SKETCH_SIZE).alias("sketch"),
    )


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Add the summaries to a stored table, each replacing only that of its own race."""
    by_race = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*RACE)
    by_race.parquet(path)


def lap_time_distribution(summaries: DataFrame) -> DataFrame:
    """Spread of lap times at each circuit over all seasons, from stored summaries alone."""
    merged = summaries.filter("laps > 0").groupBy("series", "circuit").agg(
        F.count_distinct("season", "round_number").alias("races"),
        F.sum("laps").alias("laps"),
        F.min("fastest").alias("fastest"),
        F.max("slowest").alias("slowest"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    shares = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in SHARES.items()]
    return merged.select("series", "circuit", "races", "laps", "fastest", "slowest", *shares)

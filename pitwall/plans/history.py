"""Driver standings over time: the incremental mart and the Type 2 history.

The mart keeps rows once stored: a run appends only rounds past each season's
stored high-water mark, so later corrections to stored rounds do not reach
it. The history records those corrections instead, as versions with validity
ranges, one run per day on which standings were fetched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators.history import fold_versions, replay_history, snapshot_changes, versions_as_of
from pitwall.operators.incremental import rows_past_group_mark, rows_past_single_mark
from pitwall.sources import api, lake
from pitwall.sources.lake import lake_schema

STANDINGS_KEY = ["series", "season", "round_number", "driver_code"]
CHECKED = ["championship_position", "cumulative_points", "cumulative_wins"]

MARK_PER_SEASON = "per_season"
MARK_SINGLE = "single"


def increment(source: DataFrame, target: DataFrame | None, mode: str = MARK_PER_SEASON) -> DataFrame:
    """Rows of a full progression build that a run appends to the target.

    ``per_season``: rows past the greatest stored round of their series and
    season; seasons absent from the target pass whole. ``single``: one mark per
    series, greatest season and greatest round taken independently, so rounds
    of a new season up to the old round count, and older seasons, never load.
    Lags must be computed on the full source before this filter.
    """
    if target is None:
        return source
    if mode == MARK_PER_SEASON:
        return rows_past_group_mark(source, target, ["series", "season"], "round_number")
    if mode == MARK_SINGLE:
        return rows_past_single_mark(source, target, "series", "season", "round_number")
    raise ValueError(f"unknown mark mode {mode!r}")


def run_incremental(
    spark: SparkSession, source: DataFrame, target_path: str, mode: str = MARK_PER_SEASON
) -> None:
    """One incremental run: append the increment of ``source`` to the stored
    mart at ``target_path`` (created when absent). Stored rows are never
    rewritten, so rerunning with no new rounds appends nothing."""
    schema = lake_schema(source)
    target = lake.try_read(spark, target_path, schema)
    rows = increment(source, target, mode)
    lake.append_rows(rows, target_path)


def seasons_with_news(rounds: DataFrame, target_path: str, mode: str = MARK_PER_SEASON) -> DataFrame | None:
    """The (series, season) pairs with ``rounds`` (series, season, round_number) that a
    run would append to the stored mart, or None before the first run.

    Only these seasons need a progression: its lags never cross a season.
    """
    target = lake.try_read(rounds.sparkSession, target_path, lake_schema(rounds))
    return None if target is None else increment(rounds, target, mode).select("series", "season").distinct()


def published_rounds(responses: DataFrame) -> DataFrame:
    """Rounds for which driver standings were requested, found without reading a body."""
    asked = responses.filter("endpoint = 'driverstandings' AND round_number IS NOT NULL")
    return asked.select("series", "season", "round_number").distinct()


def standings_observations(responses: DataFrame) -> DataFrame:
    """The staged driver standings each daily snapshot run would see, stamped
    with the run time ``run_ts`` (the last microsecond of the fetch day, UTC).

    A round's source only changes on days a new document for it was fetched,
    so each round contributes one observation per such day: the latest
    document fetched that day.
    """
    day_end = F.date_add(F.to_date("fetched_at"), 1).cast("timestamp_ntz") - F.expr(
        "INTERVAL '0.000001' SECOND"
    )
    stamped = responses.withColumn("run_ts", day_end)
    latest = api.latest_documents(stamped, "driverstandings", per_round=True, by=("run_ts",))
    flat = api.flatten_driver_standings(latest, carry=("run_ts",))
    return flat.select(
        "series",
        "season",
        "round_number",
        "driver_id",
        "driver_code",
        F.col("position").alias("championship_position"),
        F.col("points").alias("cumulative_points"),
        F.col("wins").alias("cumulative_wins"),
        "run_ts",
    )


def snapshot_history(observations: DataFrame) -> DataFrame:
    """The Type 2 history after every daily run, built in one pass."""
    return replay_history(observations, STANDINGS_KEY, CHECKED, "run_ts")


def read_history(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The stored history, or None before the first run."""
    changes = lake.try_read(spark, path, schema)
    return None if changes is None else fold_versions(changes)


def record_run(history: DataFrame | None, source: DataFrame, run_ts: dt.datetime, path: str) -> None:
    """Add what one snapshot run of staged driver standings changes to the log at ``path``.

    Stored files are never touched, so a run that fails leaves the history as it
    was, and a run that finds nothing new adds no version.
    """
    changes = snapshot_changes(history, source, run_ts, STANDINGS_KEY, CHECKED)
    changes.hint("rebalance").write.mode("append").parquet(path)


def snapshot_as_of(history: DataFrame, ts: dt.datetime) -> DataFrame:
    """The standings versions that were current at ``ts``."""
    return versions_as_of(history, ts)


def standings_corrections(versions: DataFrame) -> DataFrame:
    """Every published correction: each version of the history that replaced an
    earlier one of its key, with the old and new position, points and wins."""
    w = Window.partitionBy(*STANDINGS_KEY).orderBy("valid_from")
    names = {"championship_position": "position", "cumulative_points": "points", "cumulative_wins": "wins"}
    old = {f"old_{name}": F.lag(c).over(w) for c, name in names.items()}
    later = versions.withColumns({**old, "earlier": F.lag("valid_from").over(w)}).filter("earlier IS NOT NULL")
    values = [c for column, name in names.items() for c in (F.col(f"old_{name}"), F.col(column).alias(f"new_{name}"))]
    change = (F.col("cumulative_points") - F.col("old_points")).alias("points_change")
    return later.select(*STANDINGS_KEY, "driver_id", F.col("valid_from").alias("corrected_at"), *values, change)

"""The whole refresh as one job: validate the API responses (accepted
documents to the lake, rejected ones to a quarantine), land both feeds in the
lake, load the raw tables, build the staging views, intermediate models and
marts, then run the checks and the history snapshot. A round whose session file
cannot be read is reported and the others load. A failed check blocks
neither the marts nor the snapshot; its findings are stored next to them, and
standings keys the snapshot set aside as duplicates are written to the
quarantine.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.schemas import API_RESPONSES
from pitwall.operators.history import duplicate_keys, snapshot_changes
from pitwall.plans import history, quality
from pitwall.plans.graph import RaceModels
from pitwall.sources import api, lake, sessions
from pitwall.sources.landed import Archive

# Raw tables and the feed each is landed from.
RAW_TABLES = {
    "drivers": "api",
    "constructors": "api",
    "driver_standings": "api",
    "constructor_standings": "api",
    "race_results": "session",
    "race_weather": "session",
    "race_laps": "session",
}

STAGING_VIEWS = (
    "stg_race_results",
    "stg_race_weather",
    "stg_drivers",
    "stg_constructors",
    "stg_driver_standings",
    "stg_constructor_standings",
    "race_results_enriched",
    "championship_progression",
)


def ingest_to_lake(
    models: RaceModels, lake_root: str, season: int | None = None
) -> dict[str, tuple[str, StructType]]:
    """Land the seven raw tables; with ``season`` only that season's partition
    is replaced (emptied when it has no rows), otherwise every season present.

    The seven writes are independent, so they are submitted as concurrent
    Spark jobs and share the cluster instead of running one after another.
    """
    # Plans are built here in the calling thread; only the writes run on the pool.
    tables = {name: (source, getattr(models, name)) for name, source in RAW_TABLES.items()}

    def land(name: str) -> None:
        source, df = tables[name]
        path = lake.table_path(lake_root, source, name)
        if season is None:
            lake.replace_seasons(df, path)
        else:
            lake.replace_season(df, path, season)

    lake.run_concurrently([lambda n=name: land(n) for name in tables])
    return {name: (source, lake.lake_schema(df)) for name, (source, df) in tables.items()}


def _latest_fetch_day_end(responses: DataFrame) -> dt.datetime:
    last = responses.agg(F.max("fetched_at")).first()[0]
    day = (last or dt.datetime(1970, 1, 1)).date()
    return dt.datetime.combine(day, dt.time(23, 59, 59, 999999))


def refresh(
    spark: SparkSession,
    archive: Archive,
    root: str,
    season: int | None = None,
    run_ts: dt.datetime | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the refresh into the folder ``root`` and report the rows of every
    table it wrote (``stage, table_name, row_count``).

    ``run_ts`` stamps the snapshot run; it defaults to the end of the day of
    the latest archived fetch, so reruns over the same archive agree.
    """
    accepted = f"{root}/lake/api/accepted_responses"
    api.write_validated(archive.api_responses, accepted, f"{root}/quarantine/api_responses")
    documents = spark.read.schema(API_RESPONSES).parquet(accepted)
    landed = RaceModels(archive, documents=documents)
    tables = ingest_to_lake(landed, f"{root}/lake", season)
    skipped = sessions.skipped_rounds(
        landed.season_schedule, {name: archive.table(t) for name, t in sessions.SESSION_TABLES.items()}
    )
    namespace = namespace or "raw_" + re.sub(r"\W", "_", root.rstrip("/").rsplit("/", 1)[-1])
    loaded = lake.load_raw_tables(spark, f"{root}/lake", namespace, f"{root}/warehouse", tables)
    raw = {name: spark.table(f"{namespace}.{name}") for name in tables}
    models = RaceModels(archive, raw)
    for view in STAGING_VIEWS:
        lake.materialize(getattr(models, view), view, "view")

    marts = f"{root}/marts"
    checks = f"{root}/checks"
    run_ts = run_ts or _latest_fetch_day_end(archive.api_responses)
    snap = f"{root}/history/snap_driver_standings"

    # Plans are built here; only the writes run on the pool. The marts, the
    # checks and the snapshot read only the loaded raw tables, so they run as
    # concurrent jobs, and a failing check stops none of them.
    mart_race_results = models.mart_race_results
    mart_constructor_standings = models.mart_constructor_standings
    driver_mart = f"{marts}/mart_driver_standings"
    rounds = raw["driver_standings"].select("series", "season", "round_number").distinct()
    news = history.seasons_with_news(rounds, driver_mart)
    progression = RaceModels(archive, raw, seasons=news).championship_progression
    not_null = quality.check_models(models)
    negative_points = quality.points_non_negative(mart_race_results)
    standings = models.stg_driver_standings
    versions = snapshot_changes(None, standings, run_ts, history.STANDINGS_KEY, history.CHECKED).schema
    previous = history.read_history(spark, snap, versions)
    set_aside = duplicate_keys(standings, history.STANDINGS_KEY)
    lake.run_concurrently(
        [
            lambda: lake.materialize(
                mart_race_results, "mart_race_results", "table", f"{marts}/mart_race_results"
            ),
            lambda: lake.materialize(
                mart_constructor_standings,
                "mart_constructor_standings",
                "table",
                f"{marts}/mart_constructor_standings",
            ),
            lambda: history.run_incremental(spark, progression, driver_mart),
            lambda: skipped.write.mode("overwrite").parquet(f"{checks}/skipped_rounds"),
            lambda: not_null.write.mode("overwrite").parquet(f"{checks}/not_null"),
            lambda: negative_points.write.mode("overwrite").parquet(f"{checks}/points_non_negative"),
            lambda: history.record_run(previous, standings, run_ts, snap),
            lambda: set_aside.write.mode("overwrite").parquet(
                f"{root}/quarantine/snapshot_keys/run={run_ts:%Y%m%dT%H%M%S%f}"
            ),
        ]
    )

    written = {
        "mart_race_results": spark.read.parquet(f"{marts}/mart_race_results"),
        "mart_constructor_standings": spark.read.parquet(f"{marts}/mart_constructor_standings"),
        "mart_driver_standings": spark.read.parquet(f"{marts}/mart_driver_standings"),
        "check_not_null": spark.read.parquet(f"{checks}/not_null"),
        "check_points_non_negative": spark.read.parquet(f"{checks}/points_non_negative"),
        "check_skipped_rounds": spark.read.schema(skipped.schema).parquet(f"{checks}/skipped_rounds"),
        "snap_driver_standings": history.read_history(spark, snap, versions),
        "quarantine_api_responses": spark.read.schema(
            api.validate_api_responses(archive.api_responses).schema
        ).parquet(f"{root}/quarantine/api_responses"),
    }
    report = loaded.select(
        F.lit("raw").alias("stage"), "table_name", F.col("row_count").alias("row_count")
    )
    for name, df in written.items():
        report = report.unionByName(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit("model").alias("stage"), F.lit(name).alias("table_name"), "row_count"
            )
        )
    return report

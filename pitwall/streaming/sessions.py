"""Race results, laps and weather kept current as session files keep landing.

Each micro-batch of a table is added to a log of landed rows. Only the races in the
batch are then landed again, from their logged rows, so an older landing that
arrives late changes nothing and one that arrives in parts is whole in the end. The
stored table is partitioned by race, and writing a race replaces its partition alone.

A batch that is repeated after a stop overwrites its own part of the log, so
restarting from the checkpoints neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.schemas import LANDED
from pitwall.sources import lake, sessions

# How each session table is landed, by the name of its stored table.
INGEST: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "race_results": sessions.ingest_race_results,
    "race_laps": sessions.ingest_race_laps,
    "race_weather": sessions.ingest_race_weather,
}
RACE = list(sessions.RACE_KEY)


def _land_races(table: str, schedule: DataFrame, work: str):
    log_path, stored_path = f"{work}/log/{table}", f"{work}/{table}"

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logged = batch.withColumn("batch_id", F.lit(batch_id))
        replace = {"partitionOverwriteMode": "dynamic"}
        logged.write.mode("overwrite").options(**replace).partitionBy("season", "batch_id").parquet(log_path)
        log = lake.read_table(spark, log_path, logged.schema)
        news = log.filter(F.col("batch_id") == batch_id).select(*RACE).distinct()
        rows = INGEST[table](log.drop("batch_id").join(news, RACE, "left_semi"), schedule)
        by_race = rows.hint("rebalance", *RACE)
        by_race.write.mode("overwrite").options(**replace).partitionBy(*RACE).parquet(stored_path)

    return land


def start_session_streams(
    spark: SparkSession,
    paths: dict[str, str],
    schedule: DataFrame,
    work: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list:
    """Start (or resume from ``work``) one query for each stored table in ``paths``.

    A path is a landing folder, or a pattern that matches files and folders of files;
    ``schedule`` is the output of ``season_schedule``.
    """
    queries = []
    for table, path in paths.items():
        reader = spark.readStream.schema(LANDED[sessions.SESSION_TABLES[table]])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(path).writeStream.foreachBatch(_land_races(table, schedule, work))
        writer = writer.option("checkpointLocation", f"{work}/checkpoints/{table}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return queries


def stored_table(spark: SparkSession, table: str, schedule: DataFrame, work: str) -> DataFrame:
    """A stored table as it stands; no rows before anything has landed."""
    landed = spark.createDataFrame([], LANDED[sessions.SESSION_TABLES[table]])
    schema: StructType = INGEST[table](landed, schedule).schema
    found = lake.try_read(spark, f"{work}/{table}", schema)
    return spark.createDataFrame([], schema) if found is None else found

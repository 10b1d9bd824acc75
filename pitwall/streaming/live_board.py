"""Live timing board kept current while laps and car samples of races keep arriving.

What is stored can be merged in any order and any number of times without changing the
result: stretches on track with their top speed, and the laps of a race's latest landing.
So late rows count like all others, and a batch that is repeated after a stop does no harm.

Each micro-batch is merged with what is known of its own races and written beside it, in a
partition of its own; the newest rows of a race (or of a driver's race) are current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.columns import nanos_to_seconds
from pitwall.functions.schemas import LANDED
from pitwall.operators.latest import keep_latest_rows
from pitwall.sources import lake

RACE = ["series", "season", "round_number"]
DRIVER = [*RACE, "driver"]
PAUSE_SECONDS = 10  # without a sample, after which a new stretch on track begins

STRETCHES = (
    "series STRING, season BIGINT, round_number BIGINT, driver STRING, begin BIGINT, end BIGINT, top_speed DOUBLE, "
    "batch_id BIGINT"
)
LAPS = (
    "series STRING, season BIGINT, round_number BIGINT, driver STRING, driver_number STRING, lap_number DOUBLE, "
    "lap_time BIGINT, deleted BOOLEAN, landed_at TIMESTAMP_NTZ, batch_id BIGINT"
)


def merge_stretches(stretches: DataFrame) -> DataFrame:
    """Stretches of a driver joined where no more than ``PAUSE_SECONDS`` lie between them.

    A single sample is a stretch that ends where it begins.
    """
    in_turn = Window.partitionBy(*DRIVER).orderBy("begin", "end")
    known_end = F.max("end").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("begin") - known_end > PAUSE_SECONDS * 10**9, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn(
        "stretch", F.sum("starts").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*DRIVER, "stretch").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.max("top_speed").alias("top_speed")
    ).drop("stretch")


def _samples(telemetry: DataFrame) -> DataFrame:
    time = F.col("SessionTime")
    speed = F.when(~F.isnan("Speed"), F.col("Speed"))
    return telemetry.select(
        *RACE, F.col("Driver").alias("driver"), time.alias("begin"), time.alias("end"), speed.alias("top_speed")
    )


def latest_laps(laps: DataFrame) -> DataFrame:
    """Laps of each race's latest landing, copies counted once."""
    return keep_latest_rows(laps, RACE, "landed_at").dropDuplicates([*RACE, "driver_number", "lap_number"])


def _laps(laps: DataFrame) -> DataFrame:
    names = {"Driver": "driver", "DriverNumber": "driver_number", "LapNumber": "lap_number", "LapTime": "lap_time", "Deleted": "deleted"}
    return laps.select(*RACE, *[F.col(c).alias(name) for c, name in names.items()], "landed_at")


# For each table: its rows in the stored form, how stored rows are merged, what a merge needs together.
TABLES = {
    "car_telemetry": (_samples, merge_stretches, DRIVER, STRETCHES),
    "session_laps": (_laps, latest_laps, RACE, LAPS),
}


def _log(spark: SparkSession, work: str, table: str) -> DataFrame:
    schema = StructType.fromDDL(TABLES[table][3])
    found = lake.try_read(spark, f"{work}/{table}", schema)
    return spark.createDataFrame([], schema) if found is None else found


def _merge_batch(table: str, work: str):
    to_stored, merge, together, _ = TABLES[table]

    def write(batch: DataFrame, batch_id: int) -> None:
        new = to_stored(batch)
        known = _log(batch.sparkSession, work, table).filter(F.col("batch_id") < batch_id)
        touched = known.join(new.select(*together).distinct(), together, "left_semi")
        current = keep_latest_rows(touched, together, "batch_id").drop("batch_id")
        merged = merge(new.unionByName(current)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        by_batch = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        by_batch.partitionBy("batch_id").parquet(f"{work}/{table}")

    return write


def start_board_streams(
    spark: SparkSession, paths: dict[str, str], work: str, files_per_batch: int | None = None, available_now: bool = True
) -> list:
    """Start (or resume from ``work``) a query for each table in ``paths``: ``session_laps`` and ``car_telemetry``."""
    queries = []
    for table, path in paths.items():
        reader = spark.readStream.schema(LANDED[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(path).writeStream.foreachBatch(_merge_batch(table, work))
        writer = writer.option("checkpointLocation", f"{work}/checkpoints/{table}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return queries


def current_board(spark: SparkSession, work: str) -> DataFrame:
    """Laps, best time, top speed, time last seen and stretches on track of every driver's race so far."""
    laps = keep_latest_rows(_log(spark, work, "session_laps"), RACE, "batch_id").groupBy(*DRIVER).agg(
        F.count("*").alias("laps"),
        F.max("lap_number").alias("last_lap"),
        nanos_to_seconds(F.min(F.when(~F.col("deleted"), F.col("lap_time")))).alias("best_lap_time"),
    )
    stretches = keep_latest_rows(_log(spark, work, "car_telemetry"), DRIVER, "batch_id").groupBy(*DRIVER).agg(
        nanos_to_seconds(F.max("end")).alias("last_seen"),
        F.max("top_speed").alias("top_speed"),
        F.count("*").alias("runs"),
    )
    return laps.join(stretches, DRIVER, "full").fillna(0, ["laps", "runs"]).select(
        *DRIVER, "laps", "last_lap", "best_lap_time", "last_seen", "top_speed", "runs"
    )

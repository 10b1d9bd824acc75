"""Driver standings kept current as API responses keep landing.

Two Structured Streaming queries read the landing folder:

* the quarantine query writes each rejected response once (stateful
  de-duplication on response_id) to a Parquet sink;
* the standings query keeps, in the state store, the latest valid standings
  document per series, season and round (greatest fetched_at, then
  response_id), so a late older document never replaces a newer one. Each
  micro-batch writes the standings of the rounds it changed into a log
  partitioned by batch id; overwriting that partition makes a replayed batch
  idempotent.

Checkpoints give restart after a stop without loss or duplicates. The current
standings are the log rows of each round's latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.schemas import API_RESPONSES
from pitwall.operators.latest import keep_latest_rows
from pitwall.sources import api, lake

ROUND_KEY = ["series", "season", "round_number"]
STANDINGS_COLUMNS = [
    "series",
    "season",
    "round_number",
    "driver_id",
    "driver_code",
    "position",
    "points",
    "wins",
]


STANDINGS_LOG = (
    "series STRING, season BIGINT, round_number BIGINT, driver_id STRING, driver_code STRING, "
    "position BIGINT, points DOUBLE, wins BIGINT, has_item BOOLEAN, batch_id BIGINT"
)


def landed_responses(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Responses as a stream of Parquet files; each new file is read once.

    ``path`` is a landing folder, or a pattern that matches files and folders of files.
    """
    reader = spark.readStream.schema(API_RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _write_changed_rounds(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(*ROUND_KEY, "d.payload")
        rows = api.flatten_driver_standings(docs, keep_empty=True).withColumn("batch_id", F.lit(batch_id))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path)
        )

    return write


def start_standings_streams(
    spark: SparkSession,
    path: str,
    work: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start (or resume from ``work``) the quarantine and standings queries
    over response files landing at ``path``."""
    responses = landed_responses(spark, path, files_per_batch)
    classified = api.classify_responses(responses)

    rejected = (
        classified.filter(F.col("reason").isNotNull())
        .select(*api.RESPONSE_COLUMNS, "reason")
        .dropDuplicates(["response_id"])
    )
    quarantine = rejected.writeStream.format("parquet").option(
        "checkpointLocation", f"{work}/checkpoints/quarantine"
    ).option("path", f"{work}/quarantine").outputMode("append")

    latest = (
        classified.filter(
            F.col("reason").isNull()
            & (F.col("endpoint") == "driverstandings")
            & F.col("round_number").isNotNull()
        )
        .groupBy(*ROUND_KEY)
        .agg(F.max(F.struct("fetched_at", "response_id", "payload")).alias("d"))
    )
    standings = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoints/standings")
        .foreachBatch(_write_changed_rounds(f"{work}/standings_log"))
    )
    if available_now:
        quarantine = quarantine.trigger(availableNow=True)
        standings = standings.trigger(availableNow=True)
    return quarantine.start(), standings.start()


def current_standings(spark: SparkSession, work: str) -> DataFrame:
    """The standings of each round's latest document seen so far."""
    log = lake.try_read(spark, f"{work}/standings_log", StructType.fromDDL(STANDINGS_LOG))
    if log is None:  # no standings document has landed yet
        log = spark.createDataFrame([], STANDINGS_LOG)
    latest = keep_latest_rows(log, ROUND_KEY, "batch_id")
    return latest.filter(F.col("has_item")).select(*STANDINGS_COLUMNS)


def quarantined(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/quarantine")


def standings_stream_job(spark: SparkSession, path: str, work: str) -> DataFrame:
    """Process every landed response available now, then return the current standings."""
    queries = start_standings_streams(spark, path, work)
    for q in queries:
        q.awaitTermination()
    return current_standings(spark, work)

"""Alerts for races whose results have not landed in time, from the schedule and results as they arrive.

Time is what the landed results say it is: the clock is the latest landing of any race. One query
reads both tables; every micro-batch adds the scheduled races and first landings it
brings to a log, then compares all overdue races with the alerts raised before. So an
alert needs no further row of its own race, and one that a late row disproves is
withdrawn. A batch repeated after a stop overwrites its own part of both logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.schemas import LANDED
from pitwall.operators.latest import keep_latest_rows
from pitwall.sources import lake, sessions

RACE = ["series", "season", "round_number"]
ALERT = [*RACE, "event_name", "due_at", "first_landed_at"]

NEWS = (
    "series STRING, season BIGINT, round_number BIGINT, event_name STRING, due_at TIMESTAMP_NTZ, "
    "first_landed_at TIMESTAMP_NTZ, last_landed_at TIMESTAMP_NTZ, batch_id BIGINT"
)
ALERTS = (
    "series STRING, season BIGINT, round_number BIGINT, event_name STRING, due_at TIMESTAMP_NTZ, "
    "first_landed_at TIMESTAMP_NTZ, event STRING, batch_id BIGINT"
)

# Results are loaded on the first Monday at 06:00 after the race and are overdue a day later.
_MONDAY = "CAST(trunc(CAST(event_date AS DATE), 'WEEK') AS TIMESTAMP_NTZ) + INTERVAL '6' HOUR"
DUE_AT_SQL = f"""{_MONDAY} + INTERVAL '1' DAY
    + IF({_MONDAY} > CAST(event_date AS TIMESTAMP_NTZ), INTERVAL '0' DAY, INTERVAL '7' DAY)"""


def news(schedule: DataFrame, results: DataFrame) -> DataFrame:
    """Scheduled races and landings in one form, as rows or as a stream."""
    none = "CAST(NULL AS TIMESTAMP_NTZ)"
    races = sessions.season_schedule(schedule).selectExpr(
        *RACE, "event_name", f"{DUE_AT_SQL} AS due_at", f"{none} AS landed_at"
    )
    landings = results.selectExpr(*RACE, "CAST(NULL AS STRING) AS event_name", f"{none} AS due_at", "landed_at")
    return races.unionByName(landings)


def by_race(rows: DataFrame, first: str = "landed_at", last: str = "landed_at") -> DataFrame:
    """One row for each race: its name and due time, if scheduled, and its first and last landing."""
    return rows.groupBy(*RACE).agg(
        F.max("event_name").alias("event_name"),
        F.max("due_at").alias("due_at"),
        F.min(first).alias("first_landed_at"),
        F.max(last).alias("last_landed_at"),
    )


def overdue(races: DataFrame) -> DataFrame:
    """Scheduled races (``by_race``) that were due before the latest landing of all and hadn't landed by then."""
    clock = races.agg(F.max("last_landed_at").alias("clock"))
    due = races.filter("due_at IS NOT NULL AND (first_landed_at IS NULL OR first_landed_at > due_at)")
    return due.join(F.broadcast(clock), F.col("due_at") < F.col("clock")).select(ALERT)


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    found = lake.try_read(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _replace_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    stamped = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    by_batch = stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_batch.partitionBy("batch_id").parquet(path)


def _watch(work: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _replace_batch(by_race(batch), batch_id, f"{work}/news")
        known = _read(spark, f"{work}/news", NEWS).filter(F.col("batch_id") <= batch_id)
        now = overdue(by_race(known, "first_landed_at", "last_landed_at"))
        log = _read(spark, f"{work}/alerts", ALERTS).filter(F.col("batch_id") < batch_id)
        before = keep_latest_rows(log, RACE, "batch_id").filter("event != 'withdrawn'").select(
            *RACE, *[F.col(c).alias(f"old_{c}") for c in ALERT[3:]], F.lit(True).alias("known")
        )
        event = (
            F.when(F.col("known").isNull(), "raised")
            .when(F.col("due_at").isNull(), "withdrawn")
            .when(~F.col("first_landed_at").eqNullSafe(F.col("old_first_landed_at")), "landed late")
        )
        changes = now.join(before, RACE, "full").withColumn("event", event).filter("event IS NOT NULL")
        _replace_batch(
            changes.select(*RACE, *[F.coalesce(c, f"old_{c}").alias(c) for c in ALERT[3:]], "event"),
            batch_id,
            f"{work}/alerts",
        )

    return write


def start_overdue_stream(
    spark: SparkSession,
    schedule_path: str,
    results_path: str,
    work: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start (or resume from ``work``) the watch over schedule and result files as they land."""

    def read(table: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(LANDED[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    arriving = news(read("session_schedule", schedule_path), read("session_results", results_path))
    writer = arriving.writeStream.foreachBatch(_watch(work)).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def alert_log(spark: SparkSession, work: str) -> DataFrame:
    """Everything that was told of alerts, by batch: raised, landed late, withdrawn."""
    return _read(spark, f"{work}/alerts", ALERTS)


def current_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The alerts that stand, one for each overdue race."""
    latest = keep_latest_rows(alert_log(spark, work), RACE, "batch_id")
    return latest.filter("event != 'withdrawn'").select(ALERT)

"""Access to the landed tables of one archive folder.

The archive holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of files). The known tables are read with their
declared schemas (``pitwall.functions.schemas.LANDED``), which spares a footer
read per table; ``declared=False`` takes the schemas from the footers
instead, so extra feed columns pass through.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import ntz_literal
from pitwall.functions.schemas import LANDED

API_RESPONSES = "api_responses"
SESSION_SCHEDULE = "session_schedule"
SESSION_RESULTS = "session_results"
SESSION_LAPS = "session_laps"
SESSION_WEATHER = "session_weather"
CAR_TELEMETRY = "car_telemetry"
TEAM_PALETTE = "team_palette"

# Landing-time column of each table, used to look at the archive as of a time.
_LANDING_TIME = {
    API_RESPONSES: "fetched_at",
    SESSION_RESULTS: "landed_at",
    SESSION_LAPS: "landed_at",
    SESSION_WEATHER: "landed_at",
}


_SESSION_FILES = (SESSION_RESULTS, SESSION_LAPS, SESSION_WEATHER, CAR_TELEMETRY)


@dataclass(frozen=True)
class Archive:
    """The landed tables under ``folder``.

    ``landed_before`` narrows every table with a landing time to the rows that
    had landed before that instant, which replays the archive as it stood then.
    With ``skip_unreadable`` a session file that cannot be read is skipped, so
    the rounds in the other files still load; ``skipped_rounds`` then reports
    the rounds that are missing.
    """

    spark: SparkSession
    folder: str
    landed_before: dt.datetime | None = None
    declared: bool = True
    skip_unreadable: bool = False

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        reader = self.spark.read
        if self.skip_unreadable and table in _SESSION_FILES:
            reader = reader.option("ignoreCorruptFiles", "true")
        if self.declared and table in LANDED:
            reader = reader.schema(LANDED[table])
        df = reader.parquet(self.path(table))
        column = _LANDING_TIME.get(table)
        if self.landed_before is not None and column is not None:
            df = df.filter(F.col(column) < ntz_literal(self.landed_before))
        return df

    def as_of(self, landed_before: dt.datetime) -> Archive:
        return Archive(self.spark, self.folder, landed_before, self.declared, self.skip_unreadable)

    @property
    def api_responses(self) -> DataFrame:
        return self.table(API_RESPONSES)

    @property
    def session_schedule(self) -> DataFrame:
        return self.table(SESSION_SCHEDULE)

    @property
    def session_results(self) -> DataFrame:
        return self.table(SESSION_RESULTS)

    @property
    def session_laps(self) -> DataFrame:
        return self.table(SESSION_LAPS)

    @property
    def session_weather(self) -> DataFrame:
        return self.table(SESSION_WEATHER)

    @property
    def car_telemetry(self) -> DataFrame:
        return self.table(CAR_TELEMETRY)

    @property
    def team_palette(self) -> DataFrame:
        return self.table(TEAM_PALETTE)

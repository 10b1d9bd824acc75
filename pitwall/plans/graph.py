"""The model graph over one archive, built lazily.

Each property is a DataFrame defined from the ones it reads; nothing runs
until a job asks for rows, and Catalyst sees each job as one plan, pruning the
columns and documents it does not need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from pitwall.plans import models, staging
from pitwall.sources import api, sessions
from pitwall.sources.landed import Archive


class RaceModels:
    """Landed tables, staging views, intermediate models and marts of one archive."""

    def __init__(
        self,
        archive: Archive,
        raw: dict[str, DataFrame] | None = None,
        documents: DataFrame | None = None,
        seasons: DataFrame | None = None,
    ):
        """``raw`` replaces ingested raw tables by name (``drivers``,
        ``race_results`` ...), for models built from a loaded namespace;
        ``documents`` are accepted responses to read instead of the archived ones;
        ``seasons`` (series, season) narrows everything to some seasons."""
        self.archive = archive
        self.spark = archive.spark
        self._raw = {name: self._narrowed(df, seasons) for name, df in (raw or {}).items()}
        self._validated = documents is not None
        self._documents = documents
        self._seasons = seasons

    @staticmethod
    def _narrowed(df: DataFrame, seasons: DataFrame | None) -> DataFrame:
        return df if seasons is None else df.join(seasons, ["series", "season"], "left_semi")

    # Feeds as landed.
    @cached_property
    def api_responses(self) -> DataFrame:
        return self._narrowed(self._documents if self._validated else self.archive.api_responses, self._seasons)

    @cached_property
    def season_schedule(self) -> DataFrame:
        return sessions.season_schedule(self._narrowed(self.archive.session_schedule, self._seasons))

    def _session(self, table: str) -> DataFrame:
        return self._narrowed(self.archive.table(table), self._seasons)

    # Raw tables.
    @cached_property
    def drivers(self) -> DataFrame:
        if "drivers" in self._raw:
            return self._raw["drivers"]
        return api.ingest_drivers(self.api_responses, self._validated)

    @cached_property
    def constructors(self) -> DataFrame:
        if "constructors" in self._raw:
            return self._raw["constructors"]
        return api.ingest_constructors(self.api_responses, self._validated)

    @cached_property
    def driver_standings(self) -> DataFrame:
        if "driver_standings" in self._raw:
            return self._raw["driver_standings"]
        return api.ingest_driver_standings(self.api_responses, self._validated)

    @cached_property
    def constructor_standings(self) -> DataFrame:
        if "constructor_standings" in self._raw:
            return self._raw["constructor_standings"]
        return api.ingest_constructor_standings(self.api_responses, self._validated)

    @cached_property
    def race_results(self) -> DataFrame:
        if "race_results" in self._raw:
            return self._raw["race_results"]
        return sessions.ingest_race_results(self._session("session_results"), self.season_schedule)

    @cached_property
    def race_weather(self) -> DataFrame:
        if "race_weather" in self._raw:
            return self._raw["race_weather"]
        return sessions.ingest_race_weather(self._session("session_weather"), self.season_schedule)

    @cached_property
    def race_laps(self) -> DataFrame:
        if "race_laps" in self._raw:
            return self._raw["race_laps"]
        return sessions.ingest_race_laps(self._session("session_laps"), self.season_schedule)

    @cached_property
    def race_laps_with_nanos(self) -> DataFrame:
        return sessions.current_laps(self._session("session_laps"), self.season_schedule)

    # Staging.
    @cached_property
    def stg_race_results(self) -> DataFrame:
        return staging.stg_race_results(self.race_results)

    @cached_property
    def stg_race_weather(self) -> DataFrame:
        return staging.stg_race_weather(self.race_weather)

    @cached_property
    def stg_drivers(self) -> DataFrame:
        return staging.stg_drivers(self.drivers)

    @cached_property
    def stg_constructors(self) -> DataFrame:
        return staging.stg_constructors(self.constructors)

    @cached_property
    def stg_driver_standings(self) -> DataFrame:
        return staging.stg_driver_standings(self.driver_standings)

    @cached_property
    def stg_constructor_standings(self) -> DataFrame:
        return staging.stg_constructor_standings(self.constructor_standings)

    # Intermediate models and marts.
    @cached_property
    def race_meta(self) -> DataFrame:
        return models.race_meta(self.stg_race_results)

    @cached_property
    def race_results_enriched(self) -> DataFrame:
        return models.race_results_enriched(self.stg_race_results, self.stg_drivers)

    @cached_property
    def mart_race_results(self) -> DataFrame:
        return models.mart_race_results(self.race_results_enriched)

    @cached_property
    def championship_progression(self) -> DataFrame:
        return models.championship_progression(
            self.stg_driver_standings, self.stg_drivers, self.race_meta
        )

    @cached_property
    def mart_driver_standings(self) -> DataFrame:
        """The standings mart after a full load: the progression rows."""
        return self.championship_progression

    @cached_property
    def mart_constructor_standings(self) -> DataFrame:
        return models.mart_constructor_standings(
            self.stg_constructor_standings, self.stg_constructors, self.race_meta
        )

    @cached_property
    def team_palette(self) -> DataFrame:
        return self.archive.team_palette

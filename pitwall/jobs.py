"""Named jobs: each takes a Spark session and an archive folder and returns
its result as a DataFrame, leaving it to the caller to collect or write it.

Jobs that keep state (increments, history, the lake, raw tables) run their
writes before returning and read their result back from the shared work
folder (see ``pitwall.session.work_folder``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.history import duplicate_keys
from pitwall.operators.incremental import sync_columns as align_and_append
from pitwall.plans import (
    championship,
    constructor,
    driver,
    history,
    identities,
    laps,
    pace,
    quality,
    race,
    ratings,
    running_order,
    season,
    speed_traces,
    stints,
)
from pitwall.plans.graph import RaceModels
from pitwall.plans.refresh import ingest_to_lake, refresh
from pitwall.session import work_folder
from pitwall.sources import api, lake, sessions
from pitwall.sources.landed import Archive
from pitwall.streaming import live_board, overdue
from pitwall.streaming.sessions import start_session_streams, stored_table
from pitwall.streaming.standings import standings_stream_job

# Defaults of the parameterised jobs.
TOP_N = 5
AFTER_ROUND = 1
FIRST_LAPS = 5
INCREMENT_CUTOFF = dt.datetime(2025, 3, 10)
HISTORY_AS_OF = dt.datetime(2025, 3, 20)
SYNC_SPLIT_ROUND = 3


def _models(spark: SparkSession, folder: str) -> RaceModels:
    return RaceModels(Archive(spark, folder))


# Feeds: validation, flattening and landing.


def validate_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Store the accepted documents and the quarantine; returns the quarantine: rejected
    responses (one per response_id) with the first failing reason."""
    responses = Archive(spark, folder).api_responses
    work = work_folder(spark, "validated")
    api.write_validated(responses, f"{work}/accepted", f"{work}/quarantine")
    columns = api.validate_api_responses(responses).schema
    return spark.read.schema(columns).parquet(f"{work}/quarantine").select(columns.names)


def season_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds 1..n of each series and season, n from the latest race-count document."""
    return api.season_rounds(Archive(spark, folder).api_responses)


def ingest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per driver of the latest driver list of each series and season."""
    return _models(spark, folder).drivers


def ingest_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per team of the latest team list of each series and season."""
    return _models(spark, folder).constructors


def ingest_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Driver standings as published after each round (latest document per round)."""
    return _models(spark, folder).driver_standings


def ingest_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Team standings as published after each round (latest document per round)."""
    return _models(spark, folder).constructor_standings


def season_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled race events without testing and unknown-format events."""
    return _models(spark, folder).season_schedule


def _landed(df: DataFrame, table: str) -> DataFrame:
    """A landed table written to a lake by season and read back."""
    path = lake.table_path(work_folder(df.sparkSession, "lake"), "session", table)
    lake.replace_seasons(df, path)
    return lake.read_table(df.sparkSession, path, lake.lake_schema(df))


def ingest_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landing of each scheduled race's results, with event context and seconds."""
    return _landed(_models(spark, folder).race_results, "race_results")


def ingest_race_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landing of each scheduled race's weather readings."""
    return _landed(_models(spark, folder).race_weather, "race_weather")


def ingest_race_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landing of each scheduled race's laps, durations in seconds, start dates as text."""
    return _landed(_models(spark, folder).race_laps, "race_laps")


def skipped_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled rounds with no rows in a session table, per table; a session file
    that cannot be read counts as having none."""
    m = RaceModels(Archive(spark, folder, skip_unreadable=True))
    return sessions.skipped_rounds(
        m.season_schedule,
        {report: m.archive.table(table) for report, table in sessions.SESSION_TABLES.items()},
    )


def lake_replace_season(spark: SparkSession, folder: str, season: int | None = None) -> DataFrame:
    """Land race results into a fresh lake: every season present, then one
    season again (the latest, unless given); returns the lake table."""
    results = _models(spark, folder).race_results
    path = lake.table_path(work_folder(spark, "lake"), "session", "race_results")
    lake.replace_seasons(results, path)
    landed = lake.read_table(spark, path, lake.lake_schema(results))
    if season is None:
        season = landed.agg(F.max("season")).first()[0]
    if season is not None:
        lake.replace_season(results, path, int(season))
    return lake.read_table(spark, path, lake.lake_schema(results))


def raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both feeds into a fresh lake, then load the seven raw tables."""
    root = work_folder(spark, "raw-load")
    m = _models(spark, folder)
    tables = ingest_to_lake(m, f"{root}/lake")
    namespace = "raw_" + root.rsplit("-", 1)[-1]
    return lake.load_raw_tables(spark, f"{root}/lake", namespace, f"{root}/warehouse", tables)


def refresh_season(
    spark: SparkSession, folder: str, season: int | None = None, root: str | None = None
) -> DataFrame:
    """The whole refresh; reports the rows of every table written.

    ``root`` holds what earlier refreshes stored (a new work folder if not given);
    with ``season`` only that season's landed rows are replaced.
    """
    archive = Archive(spark, folder, skip_unreadable=True)
    return refresh(spark, archive, root or work_folder(spark, "refresh"), season)


def standings_ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Driver standings from a stream over the archive's response files, as many as there are."""
    return standings_stream_job(spark, f"{folder}/api_responses*.parquet", work_folder(spark, "stream"))


def session_ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Race results, laps and weather from streams over the archive's session files;
    returns the stored race results."""
    schedule, work = _models(spark, folder).season_schedule, work_folder(spark, "session-stream")
    paths = {name: f"{folder}/{table}*.parquet" for name, table in sessions.SESSION_TABLES.items()}
    for query in start_session_streams(spark, paths, schedule, work):
        query.awaitTermination()
    return stored_table(spark, "race_results", schedule, work)


# Staging and models.


def stg_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Staged results: driver and position names, whole-number positions."""
    return _models(spark, folder).stg_race_results


def stg_race_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Staged weather readings with unit-suffixed names."""
    return _models(spark, folder).stg_race_weather


def stg_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged drivers: typed number and birth date."""
    return _models(spark, folder).stg_drivers


def stg_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """Staged teams."""
    return _models(spark, folder).stg_constructors


def stg_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged driver standings with championship names."""
    return _models(spark, folder).stg_driver_standings


def stg_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged team standings with championship names."""
    return _models(spark, folder).stg_constructor_standings


def race_meta(spark: SparkSession, folder: str) -> DataFrame:
    """One event name and date per race, for labelling standings."""
    return _models(spark, folder).race_meta


def race_results_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Results with driver details, positions gained and a retirement flag."""
    return _models(spark, folder).race_results_enriched


def _mart(df: DataFrame, name: str) -> DataFrame:
    """A mart rebuilt as a stored table by season and read back."""
    return lake.materialize(df, name, "table", f"{work_folder(df.sparkSession, 'marts')}/{name}")


def mart_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """The race results mart with podium and winner flags."""
    return _mart(_models(spark, folder).mart_race_results, "mart_race_results")


def championship_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Driver standings per round with names, labels, previous position and round points."""
    return _models(spark, folder).championship_progression


def mart_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Team standings per round with nationality, labels and round points."""
    return _mart(_models(spark, folder).mart_constructor_standings, "mart_constructor_standings")


# State across runs.


def _two_runs(spark: SparkSession, folder: str, mode: str, cutoff: dt.datetime) -> DataFrame:
    archive = Archive(spark, folder)
    target = f"{work_folder(spark, 'mart-driver-standings')}/mart_driver_standings"
    first = RaceModels(archive.as_of(cutoff)).championship_progression
    history.run_incremental(spark, first, target, mode)
    news = history.seasons_with_news(history.published_rounds(archive.api_responses), target, mode)
    full = RaceModels(archive, seasons=news).championship_progression
    history.run_incremental(spark, full, target, mode)
    return lake.read_table(spark, target, lake.lake_schema(full))


def mart_driver_standings_incremental(
    spark: SparkSession, folder: str, cutoff: dt.datetime = INCREMENT_CUTOFF
) -> DataFrame:
    """The standings mart after a run before the cut-off and an incremental run after it."""
    return _two_runs(spark, folder, history.MARK_PER_SEASON, cutoff)


def incremental_reference_mark(
    spark: SparkSession, folder: str, cutoff: dt.datetime = INCREMENT_CUTOFF
) -> DataFrame:
    """The same two runs with the single (greatest season, greatest round) mark."""
    return _two_runs(spark, folder, history.MARK_SINGLE, cutoff)


def sync_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Store the early rounds, then append later rounds whose columns changed
    (one dropped, one added): the stored copy follows the new columns."""
    progression = _models(spark, folder).championship_progression
    base = work_folder(spark, "sync-columns")
    stored_path = f"{base}/v1"
    stored_rows = progression.filter(F.col("round_number") <= SYNC_SPLIT_ROUND)
    stored_rows.write.mode("overwrite").parquet(stored_path)
    source = (
        progression.filter(F.col("round_number") > SYNC_SPLIT_ROUND)
        .drop("prev_championship_position")
        .withColumn("round_label", F.concat(F.lit("R"), F.col("round_number").cast("string")))
    )
    stored = spark.read.parquet(stored_path)
    synced_path = f"{base}/v2"
    align_and_append(stored, source).write.mode("overwrite").parquet(synced_path)
    return spark.read.parquet(synced_path)


def snapshot_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of driver standings after every daily run.

    The history is stored, and so are the standings rows that a run set aside
    because their key was not unique.
    """
    work = work_folder(spark, "driver-standings-history")
    seen = lake.stored(history.standings_observations(Archive(spark, folder).api_responses), f"{work}/observations")
    duplicate_keys(seen, [*history.STANDINGS_KEY, "run_ts"]).write.parquet(f"{work}/duplicate_keys")
    return lake.stored(history.snapshot_history(seen), f"{work}/versions")


def snapshot_as_of(spark: SparkSession, folder: str, ts: dt.datetime = HISTORY_AS_OF) -> DataFrame:
    """The history versions current at a given time."""
    return history.snapshot_as_of(snapshot_driver_standings(spark, folder), ts)


# Checks.


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts of the twenty not-null rules."""
    return quality.check_models(_models(spark, folder))


def check_points_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows with negative points; empty when the check passes."""
    return quality.points_non_negative(_models(spark, folder).mart_race_results)


# Race page.


def race_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Each season's races with a display label."""
    return race.race_calendar(_models(spark, folder).mart_race_results)


def race_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Each race in finish order."""
    return race.race_classification(_models(spark, folder).mart_race_results)


def race_podium(spark: SparkSession, folder: str) -> DataFrame:
    """The podium slots of each race among finishers."""
    return race.race_podium(_models(spark, folder).mart_race_results)


def race_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Retirements and whole total points per race."""
    return race.race_summary(_models(spark, folder).mart_race_results)


def biggest_gainer(spark: SparkSession, folder: str) -> DataFrame:
    """Per race, the row with the greatest positions_gained."""
    return race.biggest_gainer(_models(spark, folder).mart_race_results)


def classification_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of every result."""
    return race.classification_labels(_models(spark, folder).mart_race_results)


def team_colour_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """A display colour per result by exact team name."""
    m = _models(spark, folder)
    return race.team_colour_lookup(m.mart_race_results, m.team_palette)


def race_results_page(spark: SparkSession, folder: str) -> DataFrame:
    """The race page workload, one row per result."""
    m = _models(spark, folder)
    return race.race_results_page(m.mart_race_results, m.team_palette)


# Season page.


def final_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Driver standings at each season's highest stored round."""
    return season.final_driver_standings(_models(spark, folder).mart_driver_standings)


def final_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Team standings at each season's highest stored round."""
    return season.final_constructor_standings(_models(spark, folder).mart_constructor_standings)


def most_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The driver with most wins per season."""
    return season.most_wins(_models(spark, folder).mart_race_results)


def most_podiums(spark: SparkSession, folder: str) -> DataFrame:
    """The driver with most podium finishes per season."""
    return season.most_podiums(_models(spark, folder).mart_race_results)


def season_podium(spark: SparkSession, folder: str) -> DataFrame:
    """Champion, runner-up and third per season."""
    finals = season.final_driver_rows(_models(spark, folder).mart_driver_standings)
    return season.season_podium(finals)


def _finals(m: RaceModels) -> tuple[DataFrame, DataFrame]:
    return (
        season.final_driver_rows(m.mart_driver_standings),
        season.final_constructor_rows(m.mart_constructor_standings),
    )


def percent_of_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Whole points as a share of the leader's, for drivers and teams."""
    return season.percent_of_leader(*_finals(_models(spark, folder)))


def season_overview_page(spark: SparkSession, folder: str) -> DataFrame:
    """The season page workload, one row per final driver standing."""
    m = _models(spark, folder)
    return season.season_overview_page(m.mart_driver_standings, m.mart_race_results)


# Championship page.


def top_drivers(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The first n drivers of each season's final standings."""
    m = _models(spark, folder)
    return championship.top_drivers(season.final_driver_rows(m.mart_driver_standings), n)


def top_drivers_progression(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Cumulative points and position per round of each season's top n drivers."""
    m = _models(spark, folder)
    top = championship.top_drivers(season.final_driver_rows(m.mart_driver_standings), n)
    return championship.top_drivers_progression(m.mart_driver_standings, top)


def top_drivers_round_points(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Points per round of each season's top n drivers."""
    m = _models(spark, folder)
    top = championship.top_drivers(season.final_driver_rows(m.mart_driver_standings), n)
    return championship.top_drivers_round_points(m.mart_driver_standings, top)


def standings_after_round(
    spark: SparkSession, folder: str, round_number: int = AFTER_ROUND, n: int = TOP_N
) -> DataFrame:
    """The first n drivers of each season after a given round."""
    return championship.standings_after_round(
        _models(spark, folder).stg_driver_standings, round_number, n
    )


def championship_battle_page(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The championship page workload, one row per top driver and round."""
    return championship.championship_battle_page(_models(spark, folder).mart_driver_standings, n)


# Constructor page.


def constructor_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Team championship progression per round."""
    return constructor.constructor_progression(_models(spark, folder).mart_constructor_standings)


def constructor_podium(spark: SparkSession, folder: str) -> DataFrame:
    """The first three teams of each season, when there are three."""
    m = _models(spark, folder)
    return constructor.constructor_podium(season.final_constructor_rows(m.mart_constructor_standings))


def constructor_winning_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Team champion, runner-up and the gap between their whole points."""
    m = _models(spark, folder)
    return constructor.constructor_winning_margin(
        season.final_constructor_rows(m.mart_constructor_standings)
    )


def constructor_battle_page(spark: SparkSession, folder: str) -> DataFrame:
    """The team page workload, one row per team and round."""
    m = _models(spark, folder)
    return constructor.constructor_battle_page(m.mart_constructor_standings, m.team_palette)


# Driver page.


def driver_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct drivers and nationalities per season."""
    return driver.driver_roster(_models(spark, folder).mart_race_results)


def driver_race_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's races in round order."""
    return driver.driver_race_log(_models(spark, folder).mart_race_results)


def driver_finish_series(spark: SparkSession, folder: str) -> DataFrame:
    """Plotted finishing position per driver and round; retirements at 21."""
    return driver.driver_finish_series(_models(spark, folder).mart_race_results)


def driver_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Wins, podiums, whole points, retirements and mean finish per driver and season."""
    return driver.driver_season_summary(_models(spark, folder).mart_race_results)


def driver_primary_team(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's most frequent team per season."""
    return driver.driver_primary_team(_models(spark, folder).mart_race_results)


def driver_profile_page(spark: SparkSession, folder: str) -> DataFrame:
    """The driver page workload, one row per driver and race."""
    m = _models(spark, folder)
    return driver.driver_profile_page(m.mart_race_results, m.team_palette)


# Laps and telemetry.


def driver_laps(spark: SparkSession, folder: str, n: int = FIRST_LAPS) -> DataFrame:
    """Each driver's first n laps of every race."""
    return laps.driver_laps(_models(spark, folder).race_laps, n)


def fastest_lap(spark: SparkSession, folder: str) -> DataFrame:
    """The quickest personal-best lap of each race."""
    return laps.fastest_lap(_models(spark, folder).race_laps)


def fastest_lap_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """The car samples recorded during each race's fastest lap."""
    m = _models(spark, folder)
    spans = lake.stored(laps.fastest_lap_spans(m.race_laps_with_nanos), work_folder(spark, "fastest-laps"))
    return laps.fastest_lap_telemetry(spans, m.archive.car_telemetry)


def telemetry_by_lap(spark: SparkSession, folder: str, tasks: int | None = None) -> DataFrame:
    """Every car sample tagged with the lap it was recorded in (``tasks``: see ``laps.telemetry_by_lap``)."""
    m = _models(spark, folder)
    spans = lake.stored(laps.lap_spans(m.race_laps_with_nanos), work_folder(spark, "lap-spans"))
    return laps.telemetry_by_lap(spans, m.archive.car_telemetry, tasks)


# Race analysis.


def stg_race_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperatures and rain readings of every race."""
    return race.race_weather_summary(_models(spark, folder).stg_race_weather)


def lap_time_by_compound(spark: SparkSession, folder: str) -> DataFrame:
    """Laps and median lap time per race and tyre compound."""
    return stints.lap_time_by_compound(_models(spark, folder).race_laps)


def race_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's tyre stints with typical lap time and fading pace."""
    return stints.race_strategy(_models(spark, folder).race_laps)


def mart_race_laps(spark: SparkSession, folder: str) -> DataFrame:
    """The lap mart: every lap with driver, team, running position, gap and weather."""
    m = _models(spark, folder)
    laps_mart = stints.mart_race_laps(m.race_laps_with_nanos, m.stg_race_results, m.stg_race_weather)
    return _mart(laps_mart, "mart_race_laps")


def lap_telemetry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Speed, throttle, braking, gear and distance of every lap."""
    n_samples = Archive(spark, folder).car_telemetry.count()
    tagged = telemetry_by_lap(spark, folder, stints.summary_tasks(n_samples))
    return stints.lap_telemetry_summary(tagged, n_samples)


def standings_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Every published correction of driver standings, with the old and new values."""
    return history.standings_corrections(snapshot_driver_standings(spark, folder))


def standings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Published standings compared with the points summed from race results."""
    m = _models(spark, folder)
    return quality.standings_reconciliation(m.stg_driver_standings, m.stg_race_results, m.season_schedule)


def battles(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of laps that a car spent within a second of the same car ahead, and whether it got past."""
    return running_order.battles(_models(spark, folder).race_laps_with_nanos)


def overtakes_by_lap(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of running order on every lap, and how many came from pit stops."""
    return running_order.overtakes_by_lap(_models(spark, folder).race_laps_with_nanos)


def pace_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's stretches of even pace in every race."""
    return pace.pace_changes(_models(spark, folder).race_laps)


def lap_time_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of lap times at every circuit, merged from one stored summary per race."""
    stored = f"{work_folder(spark, 'lap-time-summaries')}/summaries"
    summaries = pace.lap_time_summaries(_models(spark, folder).race_laps)
    pace.store_summaries(summaries, stored)
    return pace.lap_time_distribution(lake.read_table(spark, stored, summaries.schema))


def lap_speed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's best lap against the race's fastest, at each percent of the distance."""
    m = _models(spark, folder)
    best = lake.stored(speed_traces.best_laps(m.race_laps_with_nanos), work_folder(spark, "best-laps"))
    return speed_traces.lap_speed_comparison(best, m.archive.car_telemetry)


# Comparing drivers.


def driver_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of every driver and team, told apart by who beat whom."""
    return ratings.driver_ratings(_models(spark, folder).stg_race_results)


def driver_comparison_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest chains of team-mates between drivers who never raced each other."""
    return ratings.driver_comparison_paths(_models(spark, folder).stg_race_results)


def driver_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers of the standings feed linked to those of the session feed, by number, code and name."""
    m = _models(spark, folder)
    return identities.driver_identities(m.drivers, m.stg_race_results)


# Watching what lands.


def live_lap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The live timing board after streaming all laps and car samples of the archive."""
    work = work_folder(spark, "live-board")
    paths = {table: f"{folder}/{table}*.parquet" for table in live_board.TABLES}
    for query in live_board.start_board_streams(spark, paths, work):
        query.awaitTermination()
    return live_board.current_board(spark, work)


def overdue_results(spark: SparkSession, folder: str) -> DataFrame:
    """Races whose results had not landed in time, after streaming the schedule and all results."""
    work = work_folder(spark, "overdue-results")
    paths = [f"{folder}/{table}*.parquet" for table in ("session_schedule", "session_results")]
    overdue.start_overdue_stream(spark, *paths, work).awaitTermination()
    return overdue.current_alerts(spark, work)

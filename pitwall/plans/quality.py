"""The model checks: twenty not-null rules and the non-negative points rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.quality import check_not_null, failing_rows
from pitwall.plans.graph import RaceModels

# Not-null rules: model name and the columns that must be filled.
NOT_NULL_RULES = {
    "race_results_enriched": ["season", "round_number", "driver_code"],
    "championship_progression": ["season", "round_number", "driver_code"],
    "mart_race_results": ["season", "round_number", "driver_code", "finish_position", "points"],
    "mart_driver_standings": [
        "season",
        "round_number",
        "driver_code",
        "championship_position",
        "cumulative_points",
    ],
    "mart_constructor_standings": [
        "season",
        "round_number",
        "constructor_id",
        "championship_position",
    ],
}


def check_models(models: RaceModels) -> DataFrame:
    """Failure count of every not-null rule, one row per rule, zero counts included."""
    return check_not_null(
        (name, getattr(models, name), columns) for name, columns in NOT_NULL_RULES.items()
    )


def points_non_negative(mart_race_results: DataFrame) -> DataFrame:
    """Result rows with negative points (NULL and -0.0 pass)."""
    return failing_rows(mart_race_results, F.col("points") < 0)


def standings_reconciliation(standings: DataFrame, results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Published driver standings beside the points summed from race results.

    One row per standings row, and one per result that no standings row covers.
    ``outcome`` tells whether the sums agree, differ, or one side lacks data;
    ``missing_rounds`` counts the scheduled rounds so far without any result, the usual
    reason for a difference. Standings and results of a driver's season are put in
    round order and the points summed up to each row.
    """
    season, driver = ["series", "season"], ["series", "season", "driver_code"]
    published = standings.select(
        *driver, "round_number", "driver_id", "cumulative_points", F.lit(True).alias("published")
    )
    scored = results.groupBy(*driver, "round_number").agg(F.sum("points").alias("points"))
    so_far = Window.partitionBy(*driver).orderBy("round_number").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_round = Window.partitionBy(*driver, "round_number")
    rows = (
        published.unionByName(scored, allowMissingColumns=True)
        .withColumn("results_points", F.when(F.col("driver_code").isNotNull(), F.sum("points").over(so_far)))
        .withColumn("covered", F.col("driver_code").isNotNull() & (F.count("published").over(same_round) > 0))
        .filter("published OR NOT covered")
    )
    rounds = schedule.select(*season, "round_number")
    missing = (
        rounds.join(results.select(*season, "round_number").distinct(), [*season, "round_number"], "left_anti")
        .groupBy(*season)
        .agg(F.collect_list("round_number").alias("missing"))  # at most the rounds of a season
    )
    a, b = F.col("cumulative_points"), F.col("results_points")
    outcome = (
        F.when(F.col("published").isNull(), "no_standings")
        .when(b.isNull(), "no_results")
        .when(~F.isnan(a) & ~F.isnan(b) & (F.abs(a - b) < 0.01), "equal")
        .otherwise("different")
    )
    count = F.coalesce(F.expr("size(filter(missing, r -> r <= round_number))"), F.lit(0)).cast("bigint")
    return rows.join(missing, season, "left").select(
        *season, "round_number", "driver_code", "driver_id", a, b, F.when(
            F.col("missing").isNull(), 0
        ).otherwise(count).cast("bigint").alias("missing_rounds"), outcome.alias("outcome")
    )

"""Race jobs: weather, pace, projected race time, finishing order, leaderboard and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import filters, finish_odds, form, pit_plan, pits, race, weather
from pitlane.plans import inputs
from pitlane.session import output_path
from pitlane.sources import tables
from pitlane.sources.reports import write_report


def race_circuit_locations(spark: SparkSession, root: str) -> DataFrame:
    return weather.race_circuit_locations(tables.read_races(spark, root), tables.read_circuits(spark, root))


def race_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather.race_weather(
        tables.read_races(spark, root), tables.read_weather_responses(spark, root), tables.read_circuits(spark, root)
    )


def override_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather.override_weather(race_weather(spark, root))


def weather_impact(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_impact(race_weather(spark, root), tables.read_circuits(spark, root))


def race_start_epoch(spark: SparkSession, root: str) -> DataFrame:
    return weather.race_start_epoch(tables.read_races(spark, root))


def cleaned_laps(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, imputed laps with degradation rate, roster team and ratings (written once)."""
    return inputs.cleaned_laps(spark, root)


def kept_laps(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Cleaned laps strictly faster than their race's 95th-percentile lap time."""
    return filters.trim_slow_laps(cleaned if cleaned is not None else cleaned_laps(spark, root))


def race_pace(spark: SparkSession, root: str) -> DataFrame:
    return race.race_pace(kept_laps(spark, root))


def theoretical_best_lap(spark: SparkSession, root: str) -> DataFrame:
    """Reads only lap and sector times from the lap store."""
    sectors = [f"Sector{i}Time" for i in (1, 2, 3)]
    kept = filters.trim_slow_laps(inputs.imputed_laps(spark, root, "LapTime", *sectors))
    bests = kept.groupBy("RaceId", "Driver").agg(*(F.min(c).alias(f"{c}_min") for c in sectors))
    return race.theoretical_best_lap(bests).select("RaceId", "Driver", "TheoreticalBestLap")


def _impact(spark: SparkSession, root: str) -> DataFrame:
    return weather_impact(spark, root)


def race_time_components(spark: SparkSession, root: str) -> DataFrame:
    pace = race.race_pace(kept_laps(spark, root))
    comps = race.race_time_components(pace, tables.read_races(spark, root), _impact(spark, root))
    return comps.select(*race.COMPONENT_COLUMNS)


def race_table(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    """The projected race table for every race (default mode: no known result is used)."""
    kept = kept_laps(spark, root, cleaned)
    out = race.project_race(kept, tables.read_races(spark, root), _impact(spark, root))
    return out.select(*race.RACE_TABLE_COLUMNS)


def race_outcome_prediction(
    spark: SparkSession, root: str, laps: DataFrame | None = None, report: str = "race_predictions"
) -> DataFrame:
    """Flagship job: clean once, project every race, write the race table and its CSV report.

    The cleaned laps are written as a table and read back, which both cuts the
    lineage and lets every later step reuse them without recomputation.
    ``laps`` are distinct laps from another source than the folder's lap store.
    """
    return _reported(race_table(spark, root, inputs.cleaned_laps(spark, root, laps=laps)), report)


def _reported(table: DataFrame, report: str) -> DataFrame:
    """The race table, written once and also as a CSV report."""
    spark = table.sparkSession
    table_path = output_path(spark, "race_table", unique=True)
    table.write.mode("overwrite").parquet(table_path)
    result = spark.read.parquet(table_path)
    write_report(result, output_path(spark, f"reports/{report}"))
    return result


def topic_race_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The same projection straight from the laps on the telemetry topic, without a lap store."""
    laps = inputs.topic_laps(spark, root, *inputs.RACE_FIELDS)
    return race_outcome_prediction(spark, root, laps, "topic_race_predictions")


def race_prediction_v1(spark: SparkSession, root: str) -> DataFrame:
    return race.race_prediction_v1(inputs.imputed_laps(spark, root, "LapTime"))


def anchored_race_times(spark: SparkSession, root: str) -> DataFrame:
    comps = race_time_components(spark, root)
    out = race.anchor_results(comps, tables.read_race_results(spark, root))
    return out.select(
        "RaceId", "Driver", "TheoreticalRaceTime", "AnchoredTime", "Anchored", "PredictedPosition", "GapToLeader"
    )


def finish_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Chances of a win and a podium for every driver of the projected race table."""
    kept, races = kept_laps(spark, root), tables.read_races(spark, root)
    comps = race.race_time_components(race.race_pace(kept), races, _impact(spark, root))
    return finish_odds.finish_probabilities(kept, comps, races)


def race_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return race.leaderboard(race_table(spark, root), tables.read_teams(spark, root))


def position_comparison(spark: SparkSession, root: str) -> DataFrame:
    return race.compare_positions(race_table(spark, root), tables.read_race_results(spark, root))


def position_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return race.position_accuracy(position_comparison(spark, root))


def team_recent_form(spark: SparkSession, root: str) -> DataFrame:
    return form.team_recent_form(
        tables.read_races(spark, root), tables.read_race_results(spark, root), tables.read_drivers(spark, root)
    )


def best_pit_plan(spark: SparkSession, root: str) -> DataFrame:
    """The fastest plan with 0 to 3 stops for every race, from the laps and stops driven in it."""
    laps = inputs.shared_laps(spark, root, "LapTime", "TyreLife", "Compound", "PitInTime", "PitOutTime")
    clean = filters.degradation_laps(laps)
    return pit_plan.best_pit_plan(clean, pits.paired_pit_stops(laps), tables.read_races(spark, root))

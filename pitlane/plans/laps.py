"""Lap-level jobs: typing, de-duplication, imputation, enrichment, stints and pit stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import battles, cleaning, dedupe, filters, pits, ratings, stints, weather
from pitlane.plans import inputs
from pitlane.schema import LAP_KEY, PIT_FIELDS

from pitlane.session import materialize, output_path
from pitlane.sources import tables
from pitlane.sources.lap_store import type_laps

# Lap fields the stint tables and the degradation slopes read.
STINT_FIELDS = ("Stint", "Compound", "LapTime")
SLOPE_FIELDS = ("LapTime", "PitInTime", "Stint", "TyreLife")


def load_lap_store(spark: SparkSession, root: str) -> DataFrame:
    """Every stored lap, copies included, typed and without the store id."""
    return type_laps(inputs.store(spark, root))


def dedupe_laps(spark: SparkSession, root: str) -> DataFrame:
    """Writes the de-duplicated store (one document per lap, earliest stored) and returns it."""
    out = dedupe.dedupe_laps(inputs.store(spark, root))
    path = output_path(spark, "dedupe_laps", unique=True)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def normalize_session_times(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_session_times(inputs.laps(spark, root, "Time", "LapStartDate", "LapStartTime", "LapTime"))


def impute_race_medians(spark: SparkSession, root: str) -> DataFrame:
    return inputs.imputed_laps(spark, root)


def lap_sector_features(spark: SparkSession, root: str) -> DataFrame:
    out = cleaning.sector_features(inputs.laps(spark, root, "LapTime", "Sector1Time", "Sector2Time", "Sector3Time"))
    return out.select(*LAP_KEY, "Sector1Ratio", "Sector2Ratio", "Sector3Ratio", "SectorConsistency")


def lap_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Average speed of every lap that was timed and measured, else NULL."""
    laps = cleaning.attach_distance(inputs.laps(spark, root, "LapTime"), tables.read_lap_distances(spark, root))
    return cleaning.avg_speed(laps).select(*LAP_KEY, "Distance", "AvgSpeed")


def stint_features(spark: SparkSession, root: str) -> DataFrame:
    out = cleaning.stint_features(inputs.laps(spark, root, "Stint", "LapTime"))
    return out.select(*LAP_KEY, "Stint", "StintLaps", "StintAvgLapTime", "StintLapTimeStd", "StintBestLap")


def assign_team(spark: SparkSession, root: str) -> DataFrame:
    out = ratings.assign_team(inputs.laps(spark, root, "Team"), tables.read_drivers(spark, root))
    return out.select(*LAP_KEY, "Team")


def lap_ratings(spark: SparkSession, root: str) -> DataFrame:
    drivers = tables.read_drivers(spark, root)
    teamed = ratings.assign_team(inputs.laps(spark, root, "Team"), drivers)
    out = ratings.attach_ratings(teamed, drivers, tables.read_teams(spark, root))
    return out.select(*LAP_KEY, "Team", "TeamPerformance", "DriverPerformance")


def trim_slow_laps(spark: SparkSession, root: str) -> DataFrame:
    return filters.trim_slow_laps(inputs.shared_laps(spark, root))


def degradation_laps(spark: SparkSession, root: str) -> DataFrame:
    return filters.degradation_laps(inputs.shared_laps(spark, root))


def lap_degradation_rate(spark: SparkSession, root: str) -> DataFrame:
    imputed = materialize(inputs.imputed_laps(spark, root, *SLOPE_FIELDS, "Compound"), "imputed_laps")
    out = stints.lap_degradation_rate(imputed)
    return out.select(*LAP_KEY, "TireDegradationRate")


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    return stints.stint_summary(inputs.laps(spark, root, *STINT_FIELDS))


def stint_endpoint_degradation(spark: SparkSession, root: str) -> DataFrame:
    return stints.stint_endpoint_degradation(inputs.laps(spark, root, *STINT_FIELDS))


def stint_degradation_slope(spark: SparkSession, root: str) -> DataFrame:
    return stints.stint_degradation_slope(inputs.shared_laps(spark, root, *SLOPE_FIELDS))


def compound_degradation(spark: SparkSession, root: str) -> DataFrame:
    laps = inputs.shared_laps(spark, root, *SLOPE_FIELDS, "Compound")
    return stints.compound_degradation(laps, stints.stint_degradation_slope(laps))


def paired_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return pits.paired_pit_stops(inputs.shared_laps(spark, root, *PIT_FIELDS))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    return pits.pit_stop_summary(pits.paired_pit_stops(inputs.shared_laps(spark, root, *PIT_FIELDS)))


def pit_stop_summary_compat(spark: SparkSession, root: str) -> DataFrame:
    """Pit statistics under the legacy definitions: every stored copy, pit times median-filled."""
    rows = inputs.store(spark, root).select("RaceId", "Driver", *PIT_FIELDS)
    return pits.same_row_pit_summary(type_laps(rows, complete=False))


def lap_weather(spark: SparkSession, root: str) -> DataFrame:
    """The weather last reported from its circuit before each lap started."""
    return weather.lap_weather(
        normalize_session_times(spark, root), tables.read_races(spark, root), tables.read_weather_responses(spark, root)
    )


def track_battles(spark: SparkSession, root: str) -> DataFrame:
    """Two drivers who stay within a second of each other for three laps or more."""
    return battles.track_battles(normalize_session_times(spark, root))

"""Jobs that compare races, circuits, seasons and tyres: quantiles, subtotals, tyre life and race phases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import filters, phases, ratings, seasons, tyre_life
from pitlane.plans import inputs
from pitlane.session import output_path
from pitlane.sources import tables


def circuit_lap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Stores a summary of each race's lap times, and merges these into quantiles of circuits and seasons."""
    path = output_path(spark, "race_summaries", unique=True)
    seasons.add_race_summaries(inputs.laps(spark, root, "LapTime"), path)
    return seasons.circuit_lap_quantiles(spark.read.parquet(path), tables.read_races(spark, root))


def pace_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Pace by season, team and compound over laps below their race's 95th-percentile time, with every subtotal."""
    kept = filters.trim_slow_laps(inputs.imputed_laps(spark, root, "LapTime", "Team", "Compound"))
    return seasons.pace_subtotals(ratings.assign_team(kept, tables.read_drivers(spark, root)), tables.read_races(spark, root))


def tyre_life_curve(spark: SparkSession, root: str) -> DataFrame:
    """How many tyres of each compound last beyond each age."""
    return tyre_life.tyre_life_curve(tyre_life.stint_lives(inputs.shared_laps(spark, root, "Stint", "TyreLife", "Compound")))


def race_phases(spark: SparkSession, root: str) -> DataFrame:
    """Where the whole field of each race slowed down and sped up again."""
    return phases.race_phases(phases.field_times(inputs.laps(spark, root, "LapTime")))

"""Exploration jobs over distinct laps: profiles, distributions, box summaries and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import explore, pits, stints
from pitlane.plans import inputs
from pitlane.schema import DOUBLE_FIELDS


def lap_profile(spark: SparkSession, root: str) -> DataFrame:
    return explore.lap_profile(inputs.laps(spark, root, *DOUBLE_FIELDS))


def driver_performance(spark: SparkSession, root: str) -> DataFrame:
    return explore.driver_performance(inputs.laps(spark, root, "LapTime"))


def lap_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    return explore.lap_time_histogram(inputs.shared_laps(spark, root, "LapTime"))


def lap_time_density(spark: SparkSession, root: str) -> DataFrame:
    return explore.lap_time_density(inputs.shared_laps(spark, root, "LapTime"))


def lap_time_box_by_driver(spark: SparkSession, root: str) -> DataFrame:
    return explore.box_summary(inputs.shared_laps(spark, root, "LapTime"), ["RaceId", "Driver"], "LapTime")


def degradation_box_by_compound(spark: SparkSession, root: str) -> DataFrame:
    per_stint = stints.stint_endpoint_degradation(inputs.laps(spark, root, "Stint", "Compound", "LapTime"))
    return explore.box_summary(per_stint, ["RaceId", "Compound"], "DegradationPerLap")


def stint_length_box_by_compound(spark: SparkSession, root: str) -> DataFrame:
    per_stint = stints.stint_summary(inputs.laps(spark, root, "Stint", "Compound", "LapTime"))
    return explore.box_summary(per_stint, ["RaceId", "Compound"], "StintLength")


def top_drivers_by_pace(spark: SparkSession, root: str) -> DataFrame:
    perf = explore.driver_performance(inputs.laps(spark, root, "LapTime"))
    out = explore.top_k(perf, 10, [F.asc_nulls_last("AvgLapTime"), F.asc("Driver")])
    return out.select("RaceId", "Rank", "Driver", "AvgLapTime", "BestLapTime", "WorstLapTime", "LapTimeStdDev")


def top_pit_times(spark: SparkSession, root: str) -> DataFrame:
    summary = pits.pit_stop_summary(pits.paired_pit_stops(inputs.shared_laps(spark, root, "PitInTime", "PitOutTime")))
    out = explore.top_k(summary, 10, [F.asc_nulls_last("AvgPitStopTime"), F.asc("Driver")])
    return out.select("RaceId", "Rank", "Driver", "AvgPitStopTime", "BestPitStopTime", "PitStopCount")


def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return explore.approx_lap_time_quantiles(inputs.laps(spark, root, "LapTime"))

"""Stint tables and tyre degradation estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.filters import degradation_laps
from pitlane.operators.race_values import join_stint_values
from pitlane.schema import STINT_KEY

STINT_COMPOUND_KEY = ["RaceId", "Driver", "Stint", "Compound"]
DEFAULT_RATE = 0.05


def stint_summary(laps: DataFrame) -> DataFrame:
    """Per driver stint and compound: lap range and count, mean/best/worst lap, length and spread."""
    rows = laps.where(F.col("Stint").isNotNull() & F.col("Compound").isNotNull())
    out = rows.groupBy(*STINT_COMPOUND_KEY).agg(
        F.min("LapNumber").alias("LapNumber_min"),
        F.max("LapNumber").alias("LapNumber_max"),
        F.count("LapNumber").alias("LapNumber_count"),
        F.avg("LapTime").alias("LapTime_mean"),
        F.min("LapTime").alias("LapTime_min"),
        F.max("LapTime").alias("LapTime_max"),
    )
    return out.withColumns(
        {
            "StintLength": F.col("LapNumber_max") - F.col("LapNumber_min") + F.lit(1.0),
            "LapTimeDegradation": F.col("LapTime_max") - F.col("LapTime_min"),
        }
    )


def stint_endpoint_degradation(laps: DataFrame) -> DataFrame:
    """Per stint: last minus first lap time, and that change divided by the number of laps."""
    rows = laps.where(F.col("Stint").isNotNull() & F.col("Compound").isNotNull() & F.col("LapTime").isNotNull())
    out = rows.groupBy(*STINT_COMPOUND_KEY).agg(
        F.count(F.lit(1)).alias("StintLength"),
        F.min_by("LapTime", "LapNumber").alias("FirstLapTime"),
        F.max_by("LapTime", "LapNumber").alias("LastLapTime"),
    )
    out = out.withColumn("TimeDegradation", F.col("LastLapTime") - F.col("FirstLapTime"))
    return out.withColumn("DegradationPerLap", F.col("TimeDegradation") / F.col("StintLength"))


def stint_degradation_slope(laps: DataFrame, q: float = 0.95, min_laps: int = 5) -> DataFrame:
    """Least-squares slope of lap time on tyre age per stint, over clean racing laps.

    Clean laps are below the race's ``q`` lap-time quantile and not in-laps.
    Stints with fewer than ``min_laps`` such laps get no row; a constant tyre
    age gives slope 0.  One ``regr_slope`` aggregate replaces a per-stint fit.
    """
    rows = degradation_laps(laps, q).where(F.col("Stint").isNotNull() & F.col("TyreLife").isNotNull())
    out = rows.groupBy(*STINT_KEY).agg(
        F.count(F.lit(1)).alias("Laps"),
        F.regr_slope("LapTime", "TyreLife").alias("_slope"),
    )
    return out.where(F.col("Laps") >= min_laps).select(
        *STINT_KEY, "Laps", F.coalesce("_slope", F.lit(0.0)).alias("TireDegradationRate")
    )


def compound_degradation(laps: DataFrame, slopes: DataFrame) -> DataFrame:
    """Lap-weighted mean stint slope per race and compound: the fallback for unfitted stints."""
    rated = laps.where(F.col("Compound").isNotNull()).select(*STINT_KEY, "Compound").join(
        slopes.select(*STINT_KEY, "TireDegradationRate"), STINT_KEY, "inner"
    )
    return rated.groupBy("RaceId", "Compound").agg(
        F.count(F.lit(1)).alias("Laps"),
        F.count_distinct("Driver", "Stint").alias("Stints"),
        F.avg("TireDegradationRate").alias("LapWeightedRate"),
    )


def lap_degradation_rate(
    laps: DataFrame,
    q: float = 0.95,
    min_laps: int = 5,
    default: float = DEFAULT_RATE,
    initial: float | None = None,
    slopes: DataFrame | None = None,
) -> DataFrame:
    """Give every lap ``TireDegradationRate``: its stint's slope, else the race-compound mean, else ``default``.

    With ``initial`` set, laps of unfitted stints take that value instead and
    the fallbacks never apply (the legacy definition, which started every
    rate at 0).
    """
    if slopes is None:
        slopes = stint_degradation_slope(laps, q, min_laps)
    stint_rate = slopes.select(*STINT_KEY, F.col("TireDegradationRate").alias("_stint_rate"))
    with_rate = join_stint_values(laps, stint_rate, STINT_KEY)
    if initial is not None:
        rate = F.coalesce(F.col("_stint_rate"), F.lit(float(initial)))
        return with_rate.select(*laps.columns, rate.alias("TireDegradationRate"))
    fallback = compound_degradation(laps, slopes).select(
        F.col("RaceId").alias("_race"), F.col("Compound").alias("_compound"),
        F.col("LapWeightedRate").alias("_compound_rate"),
    )
    joined = with_rate.join(
        fallback, (F.col("RaceId") == F.col("_race")) & (F.col("Compound") == F.col("_compound")), "left"
    )
    rate = F.coalesce(F.col("_stint_rate"), F.col("_compound_rate"), F.lit(float(default)))
    return joined.select(*laps.columns, rate.alias("TireDegradationRate"))

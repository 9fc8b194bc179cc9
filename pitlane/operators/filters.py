"""Row filters: slow-lap trimming and the laps usable for tyre-wear fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.race_values import join_race_values

RACE = ("RaceId",)


def race_quantile(
    laps: DataFrame, q: float = 0.95, value: str = "LapTime", keys: Sequence[str] = RACE, name: str = "_threshold"
) -> DataFrame:
    """Per race, the exact ``q`` quantile of ``value`` with linear interpolation (one row per race)."""
    return laps.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.percentile(value, q).alias(name))


def trim_slow_laps(laps: DataFrame, q: float = 0.95, keys: Sequence[str] = RACE) -> DataFrame:
    """Keep laps strictly faster than their race's ``q`` lap-time quantile; untimed laps are dropped."""
    threshold = race_quantile(laps, q, keys=keys)
    return join_race_values(laps, threshold, keys, "inner").where(F.col("LapTime") < F.col("_threshold")).select(
        *laps.columns
    )


def degradation_laps(laps: DataFrame, q: float = 0.95, keys: Sequence[str] = RACE) -> DataFrame:
    """Trimmed laps that do not enter the pits; the quantile is taken before the pit filter."""
    return trim_slow_laps(laps, q, keys).where(F.col("PitInTime").isNull())


def plausible_degradation(df: DataFrame, bound: float = 0.5, col: str = "TireDegradationRate") -> DataFrame:
    """Keep rates strictly inside (-bound, bound)."""
    return df.where(F.abs(F.col(col)) < F.lit(bound))

"""Roster teams and performance ratings from the fixed dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DEFAULT_DRIVER_RATING = 10.0


def assign_team(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """The roster team overwrites the feed's team; drivers off the roster keep the lap's own team
    (``"Unknown"`` when the laps carry no team column at all)."""
    if "Team" not in laps.columns:
        laps = laps.withColumn("Team", F.lit("Unknown"))
    roster = drivers.where(F.col("Team").isNotNull()).select(
        "Driver", F.col("Team").alias("_roster_team")
    )
    joined = laps.join(roster, "Driver", "left")
    return joined.select(
        *[F.coalesce("_roster_team", "Team").alias("Team") if c == "Team" else F.col(c) for c in laps.columns]
    )


def attach_ratings(
    laps: DataFrame, drivers: DataFrame, teams: DataFrame, default_driver: float = DEFAULT_DRIVER_RATING
) -> DataFrame:
    """Team rating by exact team name (NULL when unknown); driver rating, ``default_driver`` when absent."""
    team_dim = teams.select(F.col("Team").alias("_rated_team"), F.col("TeamPerformance").cast("bigint").alias("_tp"))
    driver_dim = drivers.select(F.col("Driver").alias("_rated_driver"), F.col("DriverPerformance").alias("_dp"))
    joined = laps.join(team_dim, F.col("Team") == F.col("_rated_team"), "left").join(
        driver_dim, F.col("Driver") == F.col("_rated_driver"), "left"
    )
    return joined.select(
        *laps.columns,
        F.col("_tp").alias("TeamPerformance"),
        F.coalesce(F.col("_dp"), F.lit(float(default_driver))).alias("DriverPerformance"),
    )

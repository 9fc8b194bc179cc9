"""Lap times over many races: mergeable summaries of each race, and pace with all subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.cleaning import race_fill_values
from pitlane.operators.race_values import join_race_values
from pitlane.sources.tables import read_if_there

# Size of a quantile summary: about 0.4 % of rank error, also after merging any number of them.
SUMMARY_SIZE = 800


def add_race_summaries(laps: DataFrame, path: str) -> None:
    """Store one quantile summary of the timed laps of each race that has none yet.

    Pass the laps of new races only, or of all: those of races already stored are not summarised again.
    """
    timed = laps.where(F.col("LapTime").isNotNull())
    stored = read_if_there(laps.sparkSession, path)
    if stored is not None:
        timed = timed.join(stored.select("RaceId"), "RaceId", "left_anti")
    summaries = timed.groupBy("RaceId").agg(
        F.count(F.lit(1)).alias("Laps"), F.kll_sketch_agg_double("LapTime", SUMMARY_SIZE).alias("Summary")
    )
    summaries.write.mode("append").parquet(path)


def circuit_lap_quantiles(summaries: DataFrame, races: DataFrame, probs: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Lap-time quantiles per circuit and season, per circuit, and per season, from the stored summaries alone."""
    placed = summaries.join(races.select("RaceId", "circuit", "season"), "RaceId")
    c, s = F.col("circuit"), F.col("season")
    merged = placed.groupingSets([[c, s], [c], [s]], c, s).agg(
        F.count(F.lit(1)).alias("Races"), F.sum("Laps").alias("Laps"), F.kll_merge_agg_double("Summary").alias("_all")
    )
    found = [F.kll_sketch_get_quantile_double("_all", F.lit(p)).alias(f"Q{round(100 * p):02d}") for p in probs]
    return merged.select("circuit", "season", "Races", "Laps", *found)


def pace_subtotals(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Mean lap time, and mean pace relative to the race's median, for every choice of season, team and compound.

    ``laps`` are the laps that count, with team and compound. ``GroupedBy`` names the columns a row is for;
    the others are NULL. Laps are first added up by race, so only those sums are repeated for the eight
    choices.
    """
    names = ["season", "Team", "Compound"]
    values = race_fill_values(laps, ["LapTime"], ()).join(races.select("RaceId", "season"), "RaceId", "left")
    placed = join_race_values(laps.select("RaceId", "Driver", "LapNumber", "LapTime", "Team", "Compound"), values, ["RaceId"])
    sums = placed.groupBy("RaceId", *names).agg(
        F.count(F.lit(1)).alias("_laps"), F.sum("LapTime").alias("_time"),
        F.sum(F.col("LapTime") / F.col("_median_LapTime")).alias("_relative"),
    )
    grouped = F.concat_ws(",", *(F.when(F.grouping(name) == 0, F.lit(name)) for name in names))
    return sums.cube(*names).agg(
        grouped.alias("GroupedBy"), F.sum("_laps").alias("Laps"), F.count_distinct("RaceId").alias("Races"),
        (F.sum("_time") / F.sum("_laps")).alias("AvgLapTime"), (F.sum("_relative") / F.sum("_laps")).alias("AvgRelativePace"),
    ).where(F.col("Laps") > 0).select("GroupedBy", *names, "Laps", "Races", "AvgLapTime", "AvgRelativePace")

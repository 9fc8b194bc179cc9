"""Recent form: how teams and drivers finished in the races before each race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORM_RACES = 5


def number_races(races: DataFrame) -> DataFrame:
    """(RaceId, RaceNumber): races numbered from 1 by season, round and RaceId.

    Races are numbered within their season; only the seasons' race counts are summed in one task.
    """
    in_season = Window.partitionBy("season").orderBy("round", "RaceId")
    earlier = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    seasons = races.groupBy("season").agg(F.count(F.lit(1)).alias("_races"))
    seasons = seasons.select("season", F.coalesce(F.sum("_races").over(earlier), F.lit(0)).alias("_before"))
    numbered = races.select("season", "RaceId", F.row_number().over(in_season).alias("_in_season"))
    return numbered.join(seasons, "season").select("RaceId", (F.col("_before") + F.col("_in_season")).alias("RaceNumber"))


def team_recent_form(races: DataFrame, results: DataFrame, drivers: DataFrame, last: int = FORM_RACES) -> DataFrame:
    """Per race and team, the team's best positions in its latest ``last`` earlier races, latest first, and their mean.

    A team's form after one of its races holds until its next one, so each result is repeated for the
    races in between.  Teams without an earlier result have no row.
    """
    numbers = number_races(races)
    roster = drivers.where(F.col("Team").isNotNull()).select("Driver", "Team")
    placed = results.where(F.col("position").isNotNull()).join(roster, "Driver").join(numbers, "RaceId")
    best = placed.groupBy("Team", "RaceNumber").agg(F.min("position").cast("int").alias("_position"))
    team = Window.partitionBy("Team").orderBy("RaceNumber")
    recent = F.collect_list("_position").over(team.rowsBetween(1 - last, 0))
    until = F.coalesce(F.lead("RaceNumber").over(team), F.lit(races.count()))
    held = best.select("Team", "RaceNumber", F.reverse(recent).alias("last_5_races"), until.alias("_until"))
    after = F.explode(F.sequence(F.col("RaceNumber") + 1, F.col("_until"))).alias("RaceNumber")
    form = held.where(F.col("_until") > F.col("RaceNumber")).select("Team", "last_5_races", after)
    mean = F.aggregate("last_5_races", F.lit(0.0), lambda total, p: total + p) / F.size("last_5_races")
    return form.join(numbers, "RaceNumber").select("RaceId", "Team", "last_5_races", mean.alias("TeamRecentPerformance"))


def driver_recent_position(placed: DataFrame, last: int = FORM_RACES) -> DataFrame:
    """Adds ``DriverRecentPosition``: the driver's mean position over the latest ``last`` earlier races.

    ``placed`` has one row per driver and race with a position, numbered by ``RaceNumber``.
    """
    earlier = Window.partitionBy("Driver").orderBy("RaceNumber").rowsBetween(-last, -1)
    return placed.withColumn("DriverRecentPosition", F.avg("position").over(earlier))

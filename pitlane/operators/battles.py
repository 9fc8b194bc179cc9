"""On-track battles: pairs of drivers who stay close to each other for several laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def close_pairs(laps: DataFrame, gap: float = 1.0) -> DataFrame:
    """Each two drivers who end the same lap of a race within ``gap`` seconds, rounded to milliseconds.

    ``Lead`` is 1 if DriverA, the smaller code, ends the lap first, -1 if DriverB does, 0 if neither. The
    join looks only at cars in the same or the next stretch of time, not at all pairs of a race.
    """
    timed = laps.where(F.col("TimeSeconds").isNotNull()).select("RaceId", "LapNumber", "Driver", "TimeSeconds")
    stretch = F.floor(F.col("TimeSeconds") / (gap + 1)).cast("long")
    first = timed.withColumn("_stretch", F.explode(F.array(stretch, stretch + 1))).alias("a")
    second = timed.withColumn("_stretch", stretch).alias("b")
    apart = F.round(F.col("b.TimeSeconds") - F.col("a.TimeSeconds"), 3)
    in_order = F.struct("a.TimeSeconds", "a.Driver") < F.struct("b.TimeSeconds", "b.Driver")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("RaceId", "LapNumber", "_stretch")]
    a_leads = F.col("a.Driver") < F.col("b.Driver")
    return first.join(second, [*same, in_order, apart <= gap]).select(
        "a.RaceId", "a.LapNumber", F.least("a.Driver", "b.Driver").alias("DriverA"), F.greatest("a.Driver", "b.Driver").alias("DriverB"),
        apart.alias("Gap"),
        F.when(F.col("a.TimeSeconds") == F.col("b.TimeSeconds"), 0).when(a_leads, 1).otherwise(-1).alias("Lead"),
    )


def track_battles(laps: DataFrame, gap: float = 1.0, min_laps: int = 3) -> DataFrame:
    """Longest runs of at least ``min_laps`` consecutive laps on which the same two drivers are close.

    ``laps`` has one row per race, driver and lap number with ``TimeSeconds``, the session time at the lap's
    end. ``Swaps`` counts the laps on which the two changed places.
    """
    pair = Window.partitionBy("RaceId", "DriverA", "DriverB").orderBy("LapNumber")
    follows = F.coalesce(F.col("LapNumber") - F.lag("LapNumber").over(pair) == 1, F.lit(False))
    rows = close_pairs(laps, gap).withColumns({"_new": (~follows).cast("int"), "_before": F.lag("Lead").over(pair)})
    runs = rows.withColumn("_run", F.sum("_new").over(pair))
    battles = runs.groupBy("RaceId", "DriverA", "DriverB", "_run").agg(
        F.min("LapNumber").alias("FirstLap"), F.max("LapNumber").alias("LastLap"), F.count(F.lit(1)).alias("Laps"),
        F.min("Gap").alias("MinGap"), F.count_if((F.col("_new") == 0) & (F.col("Lead") * F.col("_before") == -1)).alias("Swaps"),
    )
    return battles.where(F.col("Laps") >= min_laps).drop("_run")

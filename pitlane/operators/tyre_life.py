"""How long tyres last, when many stints end with the race and not with the tyre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.pit_plan import RACE_COMPOUNDS
from pitlane.schema import STINT_KEY


def stint_lives(laps: DataFrame) -> DataFrame:
    """Each stint's compound, the tyre ages it was driven at, and whether a tyre change ended it.

    A stint is its laps with a known tyre age and compound; its compound is the most frequent one. Any
    later stint of the driver in the race, whatever is known of it, shows that the tyres were changed.
    """
    known = laps.where(F.col("Stint").isNotNull() & F.col("TyreLife").isNotNull() & F.col("Compound").isin(RACE_COMPOUNDS))
    stints = known.groupBy(*STINT_KEY).agg(
        F.mode("Compound", True).alias("Compound"), F.min("TyreLife").alias("First"), F.max("TyreLife").alias("Last")
    )
    last = laps.groupBy("RaceId", "Driver").agg(F.max("Stint").alias("_last"))
    return stints.join(last, ["RaceId", "Driver"]).withColumn("Changed", F.col("_last") > F.col("Stint")).drop("_last")


def tyre_life_curve(stints: DataFrame) -> DataFrame:
    """The share of tyres that last beyond each age at which some were changed (product-limit estimate).

    Stints whose tyres outlived the race count as at risk up to their end, and not as changed. They are
    added up by compound and age first; only those few sums are put in order.
    """
    starts = stints.groupBy("Compound", F.col("First").alias("TyreLife")).agg(F.count(F.lit(1)).alias("_in"))
    ends = stints.groupBy("Compound", F.col("Last").alias("TyreLife")).agg(
        F.count(F.lit(1)).alias("_out"), F.count_if("Changed").alias("Changed")
    )
    ages = starts.join(ends, ["Compound", "TyreLife"], "full").fillna(0)
    age = Window.partitionBy("Compound").orderBy("TyreLife")
    gone = F.coalesce(F.sum("_out").over(age.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    at_risk = ages.withColumn("AtRisk", F.sum("_in").over(age) - gone).where(F.col("Changed") > 0)
    survival = F.product(1 - F.col("Changed") / F.col("AtRisk")).over(age)
    return at_risk.select("Compound", "TyreLife", "AtRisk", "Changed", survival.alias("Survival"))

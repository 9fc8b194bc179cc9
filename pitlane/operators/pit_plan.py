"""The fastest pit-stop plan of each race, from fitted tyre wear and the usual cost of a stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.operators.race import DEFAULT_LAPS

RACE_COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET"]
PLAN = "struct<PredictedTime:double,Compounds:array<string>,StintLaps:array<int>>"


def compound_pace(laps: DataFrame, min_laps: int = 5) -> DataFrame:
    """Per race and compound, lap time as a line over tyre age, and the greatest age driven.

    A compound with a single tyre age has slope 0 and its mean lap time.
    """
    rows = laps.where(F.col("TyreLife").isNotNull() & F.col("Compound").isin(RACE_COMPOUNDS))
    fits = rows.groupBy("RaceId", "Compound").agg(
        F.count(F.lit(1)).alias("_laps"), F.max("TyreLife").alias("MaxLife"), F.min("TyreLife").alias("_min_life"),
        F.regr_slope("LapTime", "TyreLife").alias("_slope"), F.regr_intercept("LapTime", "TyreLife").alias("_start"),
        F.avg("LapTime").alias("_mean"),
    )
    constant = F.col("MaxLife") == F.col("_min_life")
    return fits.where(F.col("_laps") >= min_laps).select(
        "RaceId", "Compound", "MaxLife",
        F.when(constant, F.col("_mean")).otherwise(F.col("_start")).alias("Start"),
        F.when(constant, F.lit(0.0)).otherwise(F.col("_slope")).alias("Slope"),
    )


def _plan(time: Column, compounds: Column, laps: Column) -> Column:
    return F.struct(time, compounds, laps).cast(PLAN)


def _join_plans(a: Column, b: Column) -> Column:
    """Plan ``a`` followed by plan ``b``; NULL if either is."""
    both = _plan(
        a["PredictedTime"] + b["PredictedTime"], F.concat(a["Compounds"], b["Compounds"]), F.concat(a["StintLaps"], b["StintLaps"])
    )
    return F.when(a.isNotNull() & b.isNotNull(), both)


def _fastest_split(first: str, second: str, total: Column) -> Column:
    """Fastest plan over ``total`` laps made of one from each table; tables hold the plan for n laps at n - 1."""
    return F.array_min(F.transform(F.col(first), lambda plan, i: _join_plans(plan, F.get(F.col(second), total - i - 2))))


def best_pit_plan(laps: DataFrame, stops: DataFrame, races: DataFrame, default_laps: int = DEFAULT_LAPS) -> DataFrame:
    """Per race and number of stops (0 to 3), the fastest plan: its time, compounds and stint lengths.

    ``laps`` are clean racing laps, ``stops`` paired pit stops.  Stints may be as long as a compound was
    driven in that race.  Each race is one row holding the fastest single stint of every length; two-stint
    plans of every length follow from it, and longer plans from both.  The work per race grows with the
    square of its laps, not with the laps stored.  Races without a known stop only have plans without one.
    """
    lines = compound_pace(laps).groupBy("RaceId").agg(F.collect_list(F.struct("Compound", "MaxLife", "Start", "Slope")).alias("_lines"))
    cost = stops.groupBy("RaceId").agg(F.median("PitStopDuration").alias("_stop"))
    length = races.select("RaceId", F.col("total_laps").alias("_total"))
    per_race = lines.join(cost, "RaceId", "left").join(length, "RaceId", "left")
    per_race = per_race.withColumn("_total", F.coalesce("_total", F.lit(default_laps)).cast("int")).where("_total >= 1")

    def stint(n: Column) -> Column:
        def on(line: Column) -> Column:
            time = n * line["Start"] + line["Slope"] * n * (n + 1) / 2
            return F.when(n <= line["MaxLife"], _plan(time, F.array(line["Compound"]), F.array(n)))

        return F.array_min(F.transform("_lines", on))

    total = F.col("_total")
    one = per_race.withColumn("_one", F.transform(F.sequence(F.lit(1), total), stint))
    two = one.withColumn("_two", F.transform(F.sequence(F.lit(1), total), lambda n: _fastest_split("_one", "_one", n)))
    plans = [
        F.get("_one", total - 1), F.get("_two", total - 1),
        _fastest_split("_two", "_one", total), _fastest_split("_two", "_two", total),
    ]
    timed = []
    for stops_made, plan in enumerate(plans):
        time = plan["PredictedTime"]
        known = plan.isNotNull()
        if stops_made:
            time = time + F.col("_stop") * stops_made
            known = known & F.col("_stop").isNotNull()
        timed.append(F.when(known, F.struct(
            time.alias("PredictedTime"), F.lit(stops_made).alias("Stops"),
            plan["Compounds"].alias("Compounds"), plan["StintLaps"].alias("StintLaps"),
        )))
    found = two.select("RaceId", F.array(*timed).alias("_plans"))
    # The outer form: for a plain explode Spark adds a filter that repeats the whole search for every stint.
    each = found.select("RaceId", F.array_min("_plans")["Stops"].alias("_best"), F.explode_outer("_plans").alias("_p"))
    return each.where(F.col("_p").isNotNull()).select(
        "RaceId", "_p.Stops", "_p.PredictedTime", "_p.Compounds", "_p.StintLaps", (F.col("_p.Stops") == F.col("_best")).alias("IsBest")
    )

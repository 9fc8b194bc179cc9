"""Strengths of drivers and teams from who finished ahead of whom."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.session import materialize


def finishing_places(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """``RaceId``, ``Kind``, ``Name`` and ``position`` of every classified driver, and of every team by its best driver."""
    placed = results.where(F.col("position").isNotNull()).groupBy("RaceId", "Driver").agg(F.min("position").alias("position"))
    teams = placed.join(drivers.where(F.col("Team").isNotNull()).select("Driver", "Team"), "Driver")
    best = teams.groupBy("RaceId", F.lit("team").alias("Kind"), F.col("Team").alias("Name")).agg(F.min("position").alias("position"))
    return placed.select("RaceId", F.lit("driver").alias("Kind"), F.col("Driver").alias("Name"), "position").unionByName(best)


def count_wins(places: DataFrame) -> DataFrame:
    """How often each name finished ahead of each other one: ``Kind``, ``Winner``, ``Loser``, ``Times``.

    Pairs are formed within a race's few places and added up at once, so the result only grows with the
    number of names that ever met.
    """
    a, b = places.alias("a"), places.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("RaceId", "Kind")]
    met = a.join(b, [*same, F.col("a.position") < F.col("b.position")])
    return met.groupBy("a.Kind", F.col("a.Name").alias("Winner"), F.col("b.Name").alias("Loser")).agg(F.count(F.lit(1)).alias("Times"))


def fit_strengths(names: DataFrame, wins: DataFrame) -> DataFrame:
    """``names`` (``Kind``, ``Name``) with ``Strength``: i beats j with probability si / (si + sj).

    The strengths make the counted wins most likely, together with one win and one loss of everybody
    against an opponent of strength 1, which keeps them finite. That is a logistic regression on the
    difference of two names without an intercept, fitted over the pairs wherever they lie. Strengths are
    divided by their geometric mean within the kind.
    """
    count = names.count()
    if count == 0:
        return names.withColumn("Strength", F.lit(None).cast("double"))
    starts = Window.orderBy("Kind").rowsBetween(Window.unboundedPreceding, -1)
    kinds = names.groupBy("Kind").count().select("Kind", F.coalesce(F.sum("count").over(starts), F.lit(0)).alias("_start"))
    nth = F.row_number().over(Window.partitionBy("Kind").orderBy("Name")) - 1
    numbered = materialize(names.withColumn("_nth", nth).join(kinds, "Kind").select("Kind", "Name", (F.col("_nth") + F.col("_start")).cast("int").alias("_i")), "rated_names")

    number = [numbered.select("Kind", F.col("Name").alias(side), F.col("_i").alias(f"_{side}")) for side in ("Winner", "Loser")]
    met = wins.join(number[0], ["Kind", "Winner"]).join(number[1], ["Kind", "Loser"])
    extra = numbered.select(F.col("_i").alias("_Winner"), F.lit(-1).alias("_Loser"), F.lit(1).alias("Times"), F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("label"))
    rows = met.select("_Winner", "_Loser", "Times", F.lit(1.0).alias("label")).unionByName(extra)

    @F.udf(VectorUDT())
    def difference(winner, loser):
        return SparseVector(count, {winner: 1.0} if loser < 0 else {winner: 1.0, loser: -1.0})

    rows = materialize(rows.select(difference("_Winner", "_Loser").alias("features"), "label", F.col("Times").cast("double").alias("weight")), "compared_names")
    fit = LogisticRegression(fitIntercept=False, standardization=False, regParam=0.0, maxIter=1000, tol=1e-13, weightCol="weight")
    weights = fit.fit(rows).coefficients.toArray().tolist()

    found = names.sparkSession.createDataFrame(list(enumerate(weights)), "_i int, _log double")
    mean = F.avg("_log").over(Window.partitionBy("Kind"))
    return numbered.join(found, "_i").select("Kind", "Name", F.exp(F.col("_log") - mean).alias("Strength"))


def result_ratings(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every driver and team with a place: ``Wins`` and ``Losses`` against others, ``Strength``, and ``Rating`` from 1, the best.

    Equal places don't count, and drivers off the roster count for no team.
    """
    places = materialize(finishing_places(results, drivers), "finishing_places")
    wins = materialize(count_wins(places), "counted_wins")
    won = wins.groupBy("Kind", F.col("Winner").alias("Name")).agg(F.sum("Times").alias("Wins"))
    lost = wins.groupBy("Kind", F.col("Loser").alias("Name")).agg(F.sum("Times").alias("Losses"))
    rated = fit_strengths(places.select("Kind", "Name").distinct(), wins)
    rated = rated.join(won, ["Kind", "Name"], "left").join(lost, ["Kind", "Name"], "left").fillna(0, ["Wins", "Losses"])
    best_first = Window.partitionBy("Kind").orderBy(F.desc("Strength"), "Name")
    return rated.select("Kind", "Name", "Wins", "Losses", "Strength", F.row_number().over(best_first).cast("bigint").alias("Rating"))

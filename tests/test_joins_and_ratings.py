"""As-of and interval joins, spread joins and strengths, against plain versions on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.models.strength import count_wins, fit_strengths, finishing_places
from pitlane.operators.asof import as_of_join
from pitlane.operators.battles import track_battles
from pitlane.operators.cleaning import stint_features
from tests.conftest import tables_dir


def test_as_of_join_takes_the_latest_event_in_reach(spark):
    rng = random.Random(3)
    pick = lambda *some: rng.choice([None, *some])
    rows = [(i, pick("x", "y"), pick(*range(0, 400, 7))) for i in range(300)]
    events = [(i, rng.choice("xyz"), rng.choice(range(-50, 400, 5))) for i in range(90)] + [(900, None, 7), (901, "x", None)]
    found = as_of_join(
        spark.createDataFrame(rows, "n int, place string, at long"), spark.createDataFrame(events, "id int, place string, at long"),
        ["place"], "at", 25, "id",
    )
    expected = {}
    for n, place, at in rows:
        before = [(t, i) for i, p, t in events if None not in (place, at, p, t) and p == place and at - 25 <= t <= at]
        expected[n] = max(before)[1] if before else None
    assert found.count() == len(rows)
    assert {r.n: r.event and r.event.id for r in found.collect()} == expected
    assert len(set(expected.values())) > 20


def test_battles_end_with_a_missing_lap_and_count_changes_of_place(spark):
    times = {
        "AAA": [100.0, 200.0, 300.0, 400.0, None, 600.0, 700.0, 800.0],
        "BBB": [101.0, 199.5, 300.0, 401.0004, 500.0, 600.9, 700.1, 799.0],
        "CCC": [102.1, 200.6, 305.0, 406.0, 507.0, 608.0, 709.0, 800.0],
    }
    rows = [(1, d, float(i + 1), t) for d, all_laps in times.items() for i, t in enumerate(all_laps)]
    laps = spark.createDataFrame(rows, "RaceId long, Driver string, LapNumber double, TimeSeconds double")
    found = [tuple(r) for r in track_battles(laps).orderBy("FirstLap").collect()]
    assert found == [(1, "AAA", "BBB", 1.0, 4.0, 4, 0.0, 1), (1, "AAA", "BBB", 6.0, 8.0, 3, 0.1, 1)]


def test_copies_of_one_stint_are_spread_over_tasks(spark):
    copies = spark.range(4000).select(
        F.col("id").cast("string").alias("doc_id"), F.lit(1).alias("RaceId"), F.lit("AAA").alias("Driver"),
        F.lit(1.0).alias("Stint"), F.lit(90.0).alias("LapTime"),
    )
    for name, value in (("spark.sql.adaptive.enabled", "false"), ("spark.sql.autoBroadcastJoinThreshold", "-1")):
        spark.conf.set(name, value)
    try:
        tasks = stint_features(copies).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(tasks) >= 4 and max(r["count"] for r in tasks) < 2500


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_strengths_make_the_observed_wins_most_likely(spark, name):
    """At the most likely strengths, everybody's expected wins equal the observed ones."""
    results, drivers = (spark.read.parquet(f"{tables_dir(name)}/{t}.parquet") for t in ("race_results", "drivers"))
    places = finishing_places(results, drivers)
    wins = count_wins(places)
    strengths = {(r.Kind, r.Name): r.Strength for r in fit_strengths(places.select("Kind", "Name").distinct(), wins).collect()}
    for kind in ("driver", "team"):
        names = sorted(n for k, n in strengths if k == kind)
        times = np.zeros((len(names), len(names)))
        for r in wins.where(F.col("Kind") == kind).collect():
            times[names.index(r.Winner), names.index(r.Loser)] = r.Times
        s = np.array([strengths[kind, n] for n in names])
        assert abs(np.log(s).sum()) < 1e-6
        # The opponent of strength 1 was divided by the same mean, which its own balance gives back.
        low, high = 1e-6, 1e6
        for _ in range(200):
            extra = (low * high) ** 0.5
            low, high = (extra, high) if (2 * s / (s + extra)).sum() > len(s) else (low, extra)
        expected = ((times + times.T) * s[:, None] / (s[:, None] + s)).sum(axis=1) + 2 * s / (s + extra)
        assert np.allclose(expected, times.sum(axis=1) + 1, rtol=1e-4)


def test_results_without_places_have_no_strengths(spark):
    results = spark.createDataFrame([(1, "AAA", None)], "RaceId long, Driver string, position int")
    places = finishing_places(results, spark.createDataFrame([("AAA", "T")], "Driver string, Team string"))
    assert fit_strengths(places.select("Kind", "Name").distinct(), count_wins(places)).count() == 0

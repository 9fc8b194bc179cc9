"""Jobs over many races: stored summaries within their error, race phases against all possible cuts."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.operators.phases import best_cuts, field_times, race_phases
from pitlane.operators.seasons import add_race_summaries, circuit_lap_quantiles
from pitlane.operators.tyre_life import tyre_life_curve
from pitlane.plans import inputs, seasons
from pitlane.sources.tables import read_races
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def folder():
    return tables_dir("odd")


def _within_error(found, laps):
    assert len(found) > 10
    for r in found:
        own = np.sort([x for c, s, x in laps if r.circuit in (None, c) and r.season in (None, s)])
        assert r.Laps == len(own)
        quantiles = [r.Q05, r.Q25, r.Q50, r.Q75, r.Q95]
        assert quantiles == sorted(quantiles)
        for p, q in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            low, high = np.searchsorted(own, q, "left") + 1, np.searchsorted(own, q, "right")
            assert low <= high
            assert low - (0.02 * len(own) + 1) <= np.ceil(p * len(own)) <= high + 0.02 * len(own) + 1


def test_summaries_of_races_merge_within_their_error(spark, folder, tmp_path):
    laps = inputs.shared_laps(spark, folder, "LapTime")
    races = read_races(spark, folder)
    timed = [tuple(r) for r in laps.join(races, "RaceId").where("LapTime is not null").select("circuit", "season", "LapTime").collect()]
    _within_error(seasons.circuit_lap_quantiles(spark, folder).collect(), timed)
    # Race by race, and with races that are already stored.
    path = str(tmp_path / "summaries")
    ids = sorted(r.RaceId for r in laps.select("RaceId").distinct().collect())
    for some in (ids[:1], ids[:3], ids):
        add_race_summaries(laps.where(F.col("RaceId").isin(some)), path)
    stored = spark.read.parquet(path)
    assert stored.count() == len(ids)
    _within_error(circuit_lap_quantiles(stored, races).collect(), timed)


def test_phases_have_the_least_cost_of_all_cuts():
    rng = np.random.default_rng(1)

    def cost(values, begins):
        return sum(((x - x.mean()) ** 2).sum() + 100 for x in np.split(values, begins[1:]))

    for n in (1, 2, 5, 9):
        for _ in range(8):
            values = 90 + rng.choice([0, 6, 15, 40], n) + rng.random(n)
            cuts = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
            assert cost(values, best_cuts(values, 100)) == pytest.approx(min(cost(values, c) for c in cuts))


def test_field_slows_down_and_speeds_up(spark):
    """Two cars and five laps made up for the test."""
    rows = [(7, d, float(i + 1), t + e) for d, e in (("AAA", -1.0), ("BBB", 1.0)) for i, t in enumerate([90.0, 90.0, 126.0, 126.0, 90.0])]
    laps = spark.createDataFrame([*rows, (7, "CCC", 1.0, None)], "RaceId long, Driver string, LapNumber double, LapTime double")
    found = [tuple(r) for r in race_phases(field_times(laps)).orderBy("Phase").collect()]
    assert found == [(7, 1, 1.0, 2.0, 90.0, 1.0), (7, 2, 3.0, 4.0, 126.0, 1.4), (7, 3, 5.0, 5.0, 90.0, 1.0)]


def test_phases_cover_every_race(spark, folder):
    times = field_times(inputs.laps(spark, folder, "LapTime")).groupBy("RaceId").agg(F.min("LapNumber").alias("a"), F.max("LapNumber").alias("b"))
    found = seasons.race_phases(spark, folder).groupBy("RaceId").agg(F.min("FirstLap").alias("a"), F.max("LastLap").alias("b"))
    assert found.exceptAll(times).count() == times.exceptAll(found).count() == 0


def test_tyres_that_outlast_the_race_are_no_failures(spark):
    """Three new sets made up for the test."""
    stints = spark.createDataFrame([("SOFT", 1.0, 10.0, True), ("SOFT", 1.0, 12.0, False), ("SOFT", 1.0, 15.0, True)], "Compound string, First double, Last double, Changed boolean")
    found = [(r.TyreLife, r.AtRisk, r.Changed, round(r.Survival, 9)) for r in tyre_life_curve(stints).orderBy("TyreLife").collect()]
    assert found == [(10.0, 3, 1, round(2 / 3, 9)), (15.0, 1, 1, 0.0)]

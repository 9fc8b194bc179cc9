"""Finishing chances against every possible outcome of small races, and their laws on whole tables."""

import itertools
import math
from collections import defaultdict

from pyspark.sql import functions as F

from pitlane.operators.finish_odds import finish_probabilities
from pitlane.plans import race
from tests.conftest import tables_dir

# Kept laps and the sum of the fixed terms per driver, made up for the test; None: a term is missing.
RACES = {
    1: {"AAA": ([90.0, 91.0], 1.0), "BBB": ([90.0, 91.0], 1.0), "CCC": ([89.5, 92.5, 90.1], 0.0), "DDD": ([95.0], None), "EEE": ([80.0], None)},
    2: {"AAA": ([80.0, 80.5], None), "BBB": ([85.0], 0.0)},
    3: {"AAA": ([80.0], None)},
    4: {c * 3: ([70.0 + i / 4, 71.0, 71.5 - i / 8], i / 2) for i, c in enumerate("ABCD")},
}
LAPS = {1: 3, 2: 2, 3: 5}


def _exact(drivers, n):
    timed = sorted(d for d, (_, fixed) in drivers.items() if fixed is not None)
    rest = sorted(d for d in drivers if d not in timed)
    sums = []
    for d in timed:
        laps, fixed = drivers[d]
        chance = defaultdict(float)
        for drawn in itertools.product(laps, repeat=n):
            chance[round(sum(drawn) + fixed, 6)] += len(laps) ** -n
        sums.append([(t, d, p) for t, p in chance.items()])
    out = {d: [0.0, 0.0, 0.0] for d in drivers}
    for outcome in itertools.product(*sums):
        p = math.prod(x[2] for x in outcome)
        for place, d in enumerate([x[1] for x in sorted(outcome)] + rest, start=1):
            out[d][0] += p * (place == 1)
            out[d][1] += p * (place <= 3)
            out[d][2] += p * place
    return out


def test_chances_equal_those_of_all_outcomes(spark):
    kept = [(r, d, t) for r, drivers in RACES.items() for d, (laps, _) in drivers.items() for t in laps]
    terms = [(r, d, 0.0, None if fixed is None else 0, fixed, 0.0) for r, drivers in RACES.items() for d, (_, fixed) in drivers.items()]
    kept = spark.createDataFrame(kept, "RaceId long, Driver string, LapTime double")
    terms = spark.createDataFrame(terms, "RaceId long, Driver string, DegradationImpact double, TeamImpact long, DriverImpact double, WeatherImpact double")
    races = spark.createDataFrame([*LAPS.items(), (4, None)], "RaceId long, total_laps int")
    found = finish_probabilities(kept, terms, races, default_laps=4).collect()
    assert len(found) == sum(map(len, RACES.values()))
    for r in found:
        win, podium, position = _exact(RACES[r.RaceId], LAPS.get(r.RaceId, 4))[r.Driver]
        assert abs(r.WinProbability - win) < 0.02 and abs(r.PodiumProbability - podium) < 0.02
        assert abs(r.ExpectedPosition - position) < 0.1
    again = finish_probabilities(kept.orderBy(F.desc("LapTime")).repartition(5), terms.repartition(3), races, default_laps=4)
    assert sorted(again.collect()) == sorted(found)


def test_chances_of_a_race_add_up(spark):
    odds = race.finish_probabilities(spark, tables_dir("sf0.001")).persist()
    sums = odds.groupBy("RaceId").agg(F.count("*").alias("n"), F.sum("WinProbability").alias("w"), F.sum("PodiumProbability").alias("p"), F.sum("ExpectedPosition").alias("e"))
    for r in sums.collect():
        assert math.isclose(r.w, 1) and math.isclose(r.p, min(3, r.n)) and math.isclose(r.e, r.n * (r.n + 1) / 2)
    projected = race.race_table(spark, tables_dir("sf0.001")).select("RaceId", "Driver")
    assert projected.exceptAll(odds.select("RaceId", "Driver")).isEmpty() and projected.count() == odds.count()

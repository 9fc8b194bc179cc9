"""Pit-stop plans, forecasts before the race, and laps lost between topic and store."""

import itertools
import math

from pyspark.sql import functions as F

from pitlane.operators.audit import audit_lap_ingest, lost_messages, match_laps
from pitlane.operators.pit_plan import best_pit_plan

# Lap time on a new set, wear per lap and the oldest set driven, made up for the test.
TYRES = {"SOFT": (80.0, 1.5, 5), "HARD": (83.0, 0.4, 9), "WET": (90.0, 0.0, 3)}


def _every_plan(total, stop, most_stops):
    stints = [(n * a + b * n * (n + 1) / 2, n) for a, b, longest in TYRES.values() for n in range(1, longest + 1)]
    for stops in range(most_stops + 1):
        times = [sum(t for t, _ in p) + stops * (stop or 0) for p in itertools.product(stints, repeat=stops + 1)
                 if sum(n for _, n in p) == total]
        if times:
            yield stops, min(times)


def test_pit_plans_equal_a_search_through_all_plans(spark):
    laps = [(race, c, float(age), a + b * age) for race in (1, 2, 3) for c, (a, b, longest) in TYRES.items()
            for age in range(1, longest + 1) for _ in range(2)]
    laps += [(1, "SOFT", None, 1.0), (1, None, 2.0, 1.0), (1, "UNKNOWN", 2.0, 1.0)] + [(1, "MEDIUM", 1.0, 1.0)] * 4
    laps = spark.createDataFrame(laps, "RaceId long, Compound string, TyreLife double, LapTime double")
    stops = spark.createDataFrame([(1, 20.0), (1, 4.0), (1, 6.0), (2, 1.0)], "RaceId long, PitStopDuration double")
    races = spark.createDataFrame([(1, 14), (2, 9), (3, 8)], "RaceId long, total_laps int")
    found = best_pit_plan(laps, stops, races).collect()
    for race, total, stop in ((1, 14, 6.0), (2, 9, 1.0), (3, 8, None)):
        rows = {r.Stops: r for r in found if r.RaceId == race}
        expected = dict(_every_plan(total, stop, 3 if stop else 0))
        assert set(rows) == set(expected)
        for stops_made, time in expected.items():
            r = rows[stops_made]
            assert math.isclose(r.PredictedTime, time) and sum(r.StintLaps) == total and len(r.Compounds) == stops_made + 1
            again = sum(n * TYRES[c][0] + TYRES[c][1] * n * (n + 1) / 2 for c, n in zip(r.Compounds, r.StintLaps))
            assert math.isclose(again + stops_made * (stop or 0), time)
        assert [s for s, r in rows.items() if r.IsBest] == [min(expected, key=expected.get)]


def test_lost_laps_are_found_with_their_first_message(spark):
    sent = [(0, 5, 1, "AAA", 1.0, 90.0), (0, 3, 1, "AAA", 1.0, 91.0), (0, 6, 1, "AAA", 2.0, None), (1, 6, 1, None, 3.0, 90.0)]
    sent = spark.createDataFrame(sent, "partition int, offset long, RaceId long, Driver string, LapNumber double, LapTime double")
    stored = [("b", 1, "AAA", 2.0, 90.0), ("a", 1, "AAA", 2.0, None), ("c", 2, "AAA", 1.0, 90.0)]
    stored = spark.createDataFrame(stored, "doc_id string, RaceId long, Driver string, LapNumber double, LapTime double")
    matched = match_laps(sent, stored)
    assert {tuple(r) for r in audit_lap_ingest(matched).collect()} == {(1, 3, 2, 2, 1, 1, 0, 0), (2, 0, 1, 0, 1, 0, 1, 0)}
    messages = sent.select("partition", "offset", F.lit("lap").alias("value"))
    again = lost_messages(matched, messages.unionByName(messages)).collect()
    assert [(r.partition, r.offset, r.value) for r in again] == [(0, 3, "lap")]

"""Merging the batches of a streamed table while it grows, and pit stops from reordered batches."""

import os
import tempfile

import pytest

from pitlane.sources.tables import read_lap_messages
from pitlane.streaming import  pit_stream


@pytest.fixture
def log(spark, tmp_path):
    path = str(tmp_path / "log")

    def add(batch):
        spark.range(batch * 10, batch * 10 + 10).repartition(3).write.parquet(f"{path}/batch={batch}")

    add(0)
    return path, add


def _files(folder):
    return [f for _, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]


def test_laps_sent_over_an_hour_apart_are_no_stop(spark):
    """Laps made up for the test, sent at minutes of one day."""
    minute = 60_000_000
    rows = [("AAA", 5.0, 10.0, None, 50), ("AAA", 6.0, None, 30.0, 110), ("BBB", 5.0, 10.0, None, 50), ("BBB", 6.0, None, 30.0, 111), ("CCC", 6.0, None, 30.0, 5), ("CCC", 5.0, 10.0, None, 64)]
    laps = spark.createDataFrame([(1, *r[:4], r[4] // 60, r[4] * minute, r[4] * minute) for r in rows], "RaceId long, Driver string, LapNumber double, PitInTime double, PitOutTime double, hour long, first long, last long")
    assert {r.Driver for r in pit_stream.pair_stops(laps).collect()} == {"AAA", "CCC"}

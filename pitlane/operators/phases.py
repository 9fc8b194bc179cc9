"""Phases of a race: where the whole field slowed down and sped up again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def field_times(laps: DataFrame) -> DataFrame:
    """The field's median lap time on each lap number of each race."""
    return laps.where(F.col("LapTime").isNotNull()).groupBy("RaceId", "LapNumber").agg(F.median("LapTime").alias("FieldTime"))


def best_cuts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of ``values`` begin that have the least squared error plus ``penalty`` for each segment.

    Dynamic programming over the end of the last segment finds the best of all possible cuts.
    """
    n = len(values)
    apart = values - values.mean() if n else values
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (apart, apart * apart))
    cost, begin = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        total = sums[end] - sums[:end]
        error = squares[end] - squares[:end] - total * total / np.arange(end, 0, -1)
        whole = cost[:end] + np.maximum(error, 0) + penalty
        begin[end] = np.argmin(whole)
        cost[end] = whole[begin[end]]
    cuts = []
    while n:
        n = int(begin[n])
        cuts.append(n)
    return cuts[::-1]


def race_phases(times: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Each race's phases of steady pace in lap order, with their mean field time and pace relative to the race's median.

    ``times`` comes from ``field_times``: a race is as many rows as it has laps.
    """
    def split(race: pa.Table) -> pa.Table:
        race = race.sort_by("LapNumber")
        lap, time = race["LapNumber"].to_numpy(), race["FieldTime"].to_numpy()
        first = np.array(best_cuts(time, penalty))
        sizes = np.diff(first, append=len(time))
        mean = np.add.reduceat(time, first) / sizes
        columns = [np.full(len(first), race["RaceId"][0].as_py()), np.arange(1, len(first) + 1, dtype=np.int32), lap[first], lap[first + sizes - 1], mean, mean / np.median(time)]
        return pa.table([pa.array(c) for c in columns], names=["RaceId", "Phase", "FirstLap", "LastLap", "AvgFieldTime", "RelativePace"])

    schema = "RaceId long, Phase int, FirstLap double, LastLap double, AvgFieldTime double, RelativePace double"
    return times.select(F.col("RaceId").cast("long"), "LapNumber", "FieldTime").groupBy("RaceId").applyInArrow(split, schema)

"""Chances of each finishing position, from the spread of a driver's laps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.race import DEFAULT_LAPS

# Race times drawn per driver.
SAMPLES = 5_000
FIXED_TERMS = ("DegradationImpact", "TeamImpact", "DriverImpact", "WeatherImpact")
ODDS_SCHEMA = "RaceId long, Driver string, WinProbability double, PodiumProbability double, ExpectedPosition double"


def _race_times(laps: np.ndarray, n: int, samples: int, rng: np.random.Generator) -> np.ndarray:
    """Sorted sums of ``n`` laps drawn with replacement.

    In every draw each lap comes up equally often over the samples, in random order. This keeps the mean of
    the sums at its true value, so far fewer samples are needed than with free draws.
    """
    total = np.zeros(samples, np.int64)
    for _ in range(n):
        total += laps[((rng.permutation(samples) + rng.random()) * len(laps) / samples).astype(np.int64)]
    return np.sort(total)


def _finishing_chances(times: list[np.ndarray]) -> list[tuple[float, float, float]]:
    """Win, podium and mean position of drivers in tie-breaking order, over every combination of their sampled times."""
    out = []
    for i, own in enumerate(times):
        # Chance that none, one or two others are ahead, at each of the driver's own times.
        ahead = [np.ones(len(own)), np.zeros(len(own)), np.zeros(len(own))]
        position = np.ones(len(own))
        for j, other in enumerate(times):
            if j != i:
                p = np.searchsorted(other, own, "right" if j < i else "left") / len(other)
                ahead = [ahead[0] * (1 - p), ahead[1] * (1 - p) + ahead[0] * p, ahead[2] * (1 - p) + ahead[1] * p]
                position += p
        out.append((float(ahead[0].mean()), float(sum(ahead).mean()), float(position.mean())))
    return out


def finish_probabilities(
    kept: DataFrame, components: DataFrame, races: DataFrame, default_laps: int = DEFAULT_LAPS,
    samples: int = SAMPLES, seed: int = 42,
) -> DataFrame:
    """Each driver's chances of a win and a podium, and the expected position.

    A race time is the sum of as many laps as the race has, drawn from the driver's ``kept`` laps, plus the
    fixed terms of ``components``. Drivers without all of these terms finish behind the others; ties go by
    name. One task handles a race at a time: its distinct laps, a few thousand at most.
    """
    laps = kept.groupBy("RaceId", "Driver").agg(F.sort_array(F.collect_list(F.round(F.col("LapTime") * 1e6).cast("long"))).alias("laps"))
    fixed = F.round(sum((F.col(c) for c in FIXED_TERMS), F.lit(0.0)) * 1e6).cast("long")
    scheduled = races.select("RaceId", F.col("total_laps").alias("_laps"))
    rows = components.select("RaceId", "Driver", fixed.alias("fixed")).join(laps, ["RaceId", "Driver"]).join(scheduled, "RaceId", "left")
    rows = rows.select("RaceId", "Driver", F.col("fixed").isNotNull().alias("timed"), F.coalesce("fixed", F.lit(0)).alias("fixed"),
                       "laps", F.coalesce("_laps", F.lit(default_laps)).alias("n"))

    def odds(race: pd.DataFrame) -> pd.DataFrame:
        race = race.sort_values(["timed", "Driver"], ascending=[False, True], ignore_index=True)
        rng = np.random.default_rng([seed, int(race["RaceId"][0]) % (1 << 64)])
        timed = race[race["timed"]]
        chances = _finishing_chances([_race_times(r.laps, r.n, samples, rng) + r.fixed for r in timed.itertuples()])
        last = range(len(timed) + 1, len(race) + 1)
        chances += [(float(place == 1), float(place <= 3), float(place)) for place in last]
        values = pd.DataFrame(chances, columns=["WinProbability", "PodiumProbability", "ExpectedPosition"])
        return pd.concat([race[["RaceId", "Driver"]], values], axis=1)

    # The rows are small but take long: a set number of partitions keeps adaptive execution from merging them.
    parts = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "RaceId").groupBy("RaceId").applyInPandas(odds, ODDS_SCHEMA)

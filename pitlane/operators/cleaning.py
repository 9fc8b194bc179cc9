"""Cleaning and per-lap enrichment: imputation, sector shares and stint statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import null_if_nan, parse_session_clock, sample_std_of
from pitlane.operators.dedupe import dedupe_laps
from pitlane.operators.race_values import join_race_values, join_stint_values
from pitlane.schema import LAP_KEY, MEDIAN_FIELDS, MODE_FIELDS, STINT_KEY
from pitlane.sources.lap_store import type_laps

RACE = ("RaceId",)


def distinct_laps(
    docs: DataFrame, columns: Sequence[str] | None = None, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The analysis base: one typed row per (RaceId, Driver, LapNumber), earliest stored copy.

    ``columns`` limits the lap fields carried: the store scan then reads only
    those columns (plus the key and ``order``), which the whole-row copy
    selection would otherwise prevent.  ``order`` says which copy came first:
    ``("offset", "partition")`` for laps from the topic, ingested or decoded.
    """
    if columns is not None:
        wanted = [*order, *LAP_KEY, *[c for c in columns if c not in LAP_KEY]]
        return type_laps(dedupe_laps(docs.select(*wanted), order=order), complete=False)
    return type_laps(dedupe_laps(docs, order=order))


def race_fill_values(
    laps: DataFrame,
    median_cols: Sequence[str],
    mode_cols: Sequence[str],
    keys: Sequence[str] = RACE,
) -> DataFrame:
    """Per race: the exact median of each numeric column and the most frequent value of each text column.

    One aggregate computes every statistic, combined map-side; the result has
    one row per race.
    """
    aggs = [F.median(c).alias(f"_median_{c}") for c in median_cols]
    aggs += [F.mode(c, True).alias(f"_mode_{c}") for c in mode_cols]
    return laps.groupBy(*keys).agg(*aggs)


def impute_race_medians(
    laps: DataFrame,
    median_cols: Sequence[str] = MEDIAN_FIELDS,
    mode_cols: Sequence[str] = MODE_FIELDS,
    keys: Sequence[str] = RACE,
    default: str = "Unknown",
) -> DataFrame:
    """Fill NULLs per race: numbers with the race median, text with the race's most frequent value.

    Ties between modes go to the smallest value by code point; a numeric column
    with no value in the race stays NULL, a text column gets ``default``.
    Non-null values never change.  Pit times are left alone by default.
    """
    median_cols = [c for c in median_cols if c in laps.columns]
    mode_cols = [c for c in mode_cols if c in laps.columns]
    fills = race_fill_values(laps, median_cols, mode_cols, keys)
    joined = join_race_values(laps, fills, keys)
    out = []
    for c in laps.columns:
        if c in median_cols:
            out.append(F.coalesce(F.col(c), F.col(f"_median_{c}")).alias(c))
        elif c in mode_cols:
            out.append(F.coalesce(F.col(c), F.col(f"_mode_{c}"), F.lit(default)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def sector_features(laps: DataFrame) -> DataFrame:
    """Each sector's share of the lap time and the sample spread of the three sector times."""
    ratios = {
        f"Sector{i}Ratio": F.try_divide(F.col(f"Sector{i}Time"), F.col("LapTime")) for i in (1, 2, 3)
    }
    ratios["SectorConsistency"] = sample_std_of(*[F.col(f"Sector{i}Time") for i in (1, 2, 3)])
    return laps.withColumns(ratios)


def stint_features(laps: DataFrame, keys: Sequence[str] = STINT_KEY) -> DataFrame:
    """Attach stint statistics to every lap: laps in the stint, mean, sample spread and best lap time.

    An aggregate per stint (combined map-side) joined back, not a window: a
    window would put every row of a stint in one task, which is unbounded
    when stored copies are kept and one session was stored many times.  Laps
    with no stint get NULLs.
    """
    keys = list(keys)
    stats = laps.where(F.col("Stint").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("StintLaps"),
        F.avg("LapTime").alias("StintAvgLapTime"),
        F.stddev_samp("LapTime").alias("StintLapTimeStd"),
        F.min("LapTime").alias("StintBestLap"),
    )
    joined = join_stint_values(laps, stats, keys)
    return joined.select(*laps.columns, "StintLaps", "StintAvgLapTime", "StintLapTimeStd", "StintBestLap")


def attach_distance(laps: DataFrame, distances: DataFrame) -> DataFrame:
    """Laps with the measured ``Distance``; laps never measured have NULL.  Rows sent twice count once."""
    measured = distances.groupBy(*LAP_KEY).agg(F.max(null_if_nan(F.col("Distance"))).alias("Distance"))
    return laps.join(measured, LAP_KEY, "left")


def avg_speed(laps: DataFrame) -> DataFrame:
    """Average speed in metres a second from an optional ``Distance`` column; laps without one are returned unchanged."""
    if "Distance" not in laps.columns:
        return laps
    return laps.withColumn("AvgSpeed", F.try_divide(F.col("Distance"), F.col("LapTime")))


def select_available(df: DataFrame, wanted: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Keep the wanted columns that exist; fail when a required one is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*[c for c in wanted if c in df.columns])


def drop_null_target(df: DataFrame, target: str) -> DataFrame:
    return df.where(F.col(target).isNotNull())


def normalize_session_times(laps: DataFrame) -> DataFrame:
    """Session clock text to seconds, the start date to a timestamp, and the lap's end in seconds."""
    return laps.select(
        "RaceId", "Driver", "LapNumber",
        parse_session_clock(F.col("Time")).alias("TimeSeconds"),
        F.col("LapStartDate").alias("LapStartTs"),
        (F.col("LapStartTime") + F.col("LapTime")).alias("LapEndSeconds"),
    )

"""Whole-analysis compositions over DataFrames: cleaning and race projection in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitlane.operators.cleaning import avg_speed, distinct_laps, impute_race_medians, sector_features, stint_features
from pitlane.operators.filters import trim_slow_laps
from pitlane.operators.race import anchor_results, project_race, race_prediction_v1
from pitlane.operators.ratings import assign_team, attach_ratings
from pitlane.operators.stints import lap_degradation_rate
from pitlane.schema import MEDIAN_FIELDS, PIT_FIELDS
from pitlane.sources.lap_store import type_laps


def clean_laps(
    docs: DataFrame, drivers: DataFrame, teams: DataFrame, version: int = 2, compat: bool = False,
    order: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Clean stored lap documents into the analysis table.

    Version 1: typing, race median and mode fill, sector shares and stint lap
    counts.  Version 2 adds the roster team, sector spread, full stint
    statistics, the tyre degradation rate and both ratings.  ``compat`` keeps
    stored copies, fills pit times with race medians too and starts every
    degradation rate at 0 (the legacy definitions); by default copies are
    removed first and pit times keep their NULLs.  ``order`` says which copy
    came first; laps from the topic have ``("offset", "partition")``.
    """
    if compat:
        # Copies keep their document's id until the end: it spreads those of a replayed race over tasks.
        laps = type_laps(docs, keep=tuple(c for c in ("doc_id",) if c in docs.columns))
    else:
        laps = distinct_laps(docs, order=order)
    median_cols = [*MEDIAN_FIELDS, *PIT_FIELDS] if compat else MEDIAN_FIELDS
    imputed = impute_race_medians(laps, median_cols=median_cols)
    if version == 1:
        out = sector_features(imputed).drop("SectorConsistency")
        return stint_features(out).drop("StintAvgLapTime", "StintLapTimeStd", "StintBestLap", "doc_id")
    rated = lap_degradation_rate(imputed, initial=0.0 if compat else None)
    enriched = attach_ratings(assign_team(rated, drivers), drivers, teams)
    return stint_features(sector_features(avg_speed(enriched))).drop("doc_id")


def predict_race(
    cleaned: DataFrame,
    races: DataFrame,
    impact: DataFrame,
    version: int = 2,
    results: DataFrame | None = None,
) -> DataFrame:
    """Project every race's finishing order from cleaned laps.

    Version 1 ranks untrimmed mean lap time times the race's longest lap
    count.  Version 2 trims slow laps and sums pace, degradation,
    consistency, team, driver and weather terms (``impact``: seconds per lap
    per race).  Passing ``results`` anchors known gaps on the winner's base
    time (legacy definitions; not a measure of accuracy).
    """
    if version == 1:
        return race_prediction_v1(cleaned)
    table = project_race(trim_slow_laps(cleaned), races, impact)
    if results is not None:
        return anchor_results(table.drop("PredictedPosition", "GapToLeader"), results)
    return table

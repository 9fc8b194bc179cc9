"""End-to-end jobs that write tables and reports: cleaning, exploration, pit strategy, full analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import cleaning, explore, filters, pits, race, ratings, stints, weather
from pitlane.operators.race_values import STINT_PART, number_stint_parts
from pitlane.plans import inputs, models
from pitlane.plans import race as race_plans
from pitlane.schema import DOUBLE_FIELDS, MEDIAN_FIELDS, PIT_FIELDS
from pitlane.session import materialize, output_path, together
from pitlane.sources import tables
from pitlane.sources.lap_store import type_laps
from pitlane.sources.reports import write_report


def _write(df: DataFrame, name: str) -> DataFrame:
    path = output_path(df.sparkSession, name, unique=True)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_laps(spark: SparkSession, root: str, laps: DataFrame | None = None) -> DataFrame:
    """Default cleaning: de-duplicate, impute (pit times kept), add sector shares, stint statistics,
    degradation rate, roster team and ratings; writes the cleaned lap table.

    ``laps`` are distinct laps from another source than the folder's lap store."""
    imputed = inputs.imputed_laps(spark, root, laps=laps)
    # The degradation rate is joined by stint too: right behind the statistics, it needs no other shuffle of the laps.
    timed = cleaning.stint_features(imputed)
    cleaned = inputs.enrich(timed, tables.read_drivers(spark, root), tables.read_teams(spark, root))
    out = cleaning.sector_features(cleaning.avg_speed(cleaned))
    statistics = [c for c in timed.columns if c not in imputed.columns]
    return _write(out.select(*[c for c in out.columns if c not in statistics], *statistics), "tables/clean_laps")


def clean_laps_v1(spark: SparkSession, root: str) -> DataFrame:
    """First-version cleaning: coercion, median and mode fill, sector ratios and stint lap counts only."""
    imputed = inputs.imputed_laps(spark, root)
    out = cleaning.sector_features(imputed).drop("SectorConsistency")
    out = cleaning.stint_features(out).drop("StintAvgLapTime", "StintLapTimeStd", "StintBestLap")
    return _write(out, "tables/clean_laps_v1")


def _compat_laps(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning under the legacy definitions: stored copies kept, pit times median-filled too, and
    degradation rates starting at 0 (which leaves every rate at 0, as it reported)."""
    # Copies keep their document's id until the end: it spreads those of a replayed race over tasks.
    rows = type_laps(inputs.store(spark, root), keep=("doc_id",))
    imputed = materialize(
        cleaning.impute_race_medians(rows, median_cols=[*MEDIAN_FIELDS, *PIT_FIELDS]), "compat_imputed"
    )
    drivers = tables.read_drivers(spark, root)
    teams = tables.read_teams(spark, root)
    rated = stints.lap_degradation_rate(number_stint_parts(imputed), initial=0.0)
    enriched = ratings.attach_ratings(ratings.assign_team(rated, drivers), drivers, teams)
    return cleaning.stint_features(cleaning.sector_features(enriched)).drop("doc_id", STINT_PART)


def clean_laps_compat(spark: SparkSession, root: str) -> DataFrame:
    return _write(_compat_laps(spark, root), "tables/clean_laps_compat")


def race_prediction_compat(spark: SparkSession, root: str) -> DataFrame:
    """The projection under the legacy definitions: copies kept, pit times imputed, forced race-day weather, and
    known results anchored on the winner.  Kept for comparison only: scoring it against the same
    results is circular."""
    kept = filters.trim_slow_laps(materialize(_compat_laps(spark, root), "compat_cleaned"))
    w = weather.override_weather(race_plans.race_weather(spark, root))
    impact = weather.weather_impact(w, tables.read_circuits(spark, root))
    comps = race.race_time_components(
        race.theoretical_best_lap(race.race_pace(kept)), tables.read_races(spark, root), impact
    )
    anchored = race.anchor_results(comps, tables.read_race_results(spark, root))
    return anchored.select(
        "RaceId", "Driver", "LapTime_mean", "LapTime_std", "LapTime_count", "TheoreticalBestLap", "TeamName",
        "BaseTime", "WeatherImpact", "DegradationImpact", "ConsistencyImpact", "TeamImpact", "DriverImpact",
        "TheoreticalRaceTime", "AnchoredTime", "Anchored", "PredictedPosition", "GapToLeader",
    )


def pit_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Pit and stint report: the pit summary and the stint table (for every race), both as CSV."""
    laps = inputs.shared_laps(spark, root, "Stint", "Compound", "LapTime", *PIT_FIELDS)
    return _pit_reports(spark, laps, cleaning.impute_race_medians(laps))


def _pit_reports(spark: SparkSession, laps: DataFrame, imputed: DataFrame) -> DataFrame:
    summary = _write(pits.pit_stop_summary(pits.paired_pit_stops(laps)), "tables/pit_summary")
    write_report(stints.stint_summary(imputed), output_path(spark, "reports/stint_analysis"))
    write_report(summary, output_path(spark, "reports/pit_summary"))
    return summary


def explore_laps(spark: SparkSession, root: str) -> DataFrame:
    """Exploration run: writes the profile, driver table, histogram, density and three box summaries;
    returns an index of the written tables with their row counts."""
    return _explore(inputs.shared_laps(spark, root, *DOUBLE_FIELDS, "Compound"))


def _explore(laps: DataFrame) -> DataFrame:
    per_stint = stints.stint_endpoint_degradation(laps)
    outputs = {
        "lap_profile": explore.lap_profile(laps),
        "driver_performance": explore.driver_performance(laps),
        "lap_time_histogram": explore.lap_time_histogram(laps),
        "lap_time_density": explore.lap_time_density(laps),
        "lap_time_box_by_driver": explore.box_summary(laps, ["RaceId", "Driver"], "LapTime"),
        "degradation_box_by_compound": explore.box_summary(per_stint, ["RaceId", "Compound"], "DegradationPerLap"),
        "stint_length_box_by_compound": explore.box_summary(
            stints.stint_summary(laps), ["RaceId", "Compound"], "StintLength"
        ),
    }
    index = None
    for name, df in outputs.items():
        written = _write(df, f"explore/{name}")
        part = written.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("Table"), "Rows")
        index = part if index is None else index.unionByName(part)
    return index


def analyse(spark: SparkSession, root: str, laps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole analysis of distinct ``laps``: clean them once, then explore, train the lap-time and tyre
    models, report stints and pits, project every race and score the projection.

    Every branch reads the same written tables, so the laps are imputed once; only the dimensions come
    from the folder. Returns the race table and the accuracy of its order for each race.
    """
    imputed = materialize(cleaning.impute_race_medians(laps), "imputed_laps")
    drivers = tables.read_drivers(spark, root)
    teams = tables.read_teams(spark, root)
    cleaned = materialize(inputs.enrich(imputed, drivers, teams), "cleaned_laps")
    _write(cleaning.stint_features(cleaning.sector_features(cleaned)), "tables/clean_laps")
    _explore(laps)
    together(
        spark,
        lambda: _write(models.ensemble_metrics(spark, imputed), "tables/lap_time_model_metrics"),
        lambda: _write(models.tyre_degradation_model(spark, root, cleaned), "tables/tyre_model_metrics"),
    )
    _pit_reports(spark, laps, imputed)
    table = _write(race_plans.race_table(spark, root, cleaned), "race_table")
    write_report(table, output_path(spark, "reports/race_predictions"))
    compared = race.compare_positions(table, tables.read_race_results(spark, root))
    return table, _write(race.position_accuracy(compared), "tables/position_accuracy")


def full_race_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The whole analysis of the laps in the store; returns per-race accuracy of the projected order."""
    return analyse(spark, root, inputs.shared_laps(spark, root))[1]


def race_overview(spark: SparkSession, root: str, laps: DataFrame) -> DataFrame:
    """Runs the whole analysis of distinct ``laps`` and returns a row for each race: its laps, drivers, stints
    and pit stops, the projected winner, and how many finishers the projection placed exactly."""
    table, accuracy = analyse(spark, root, laps)
    parts = [
        laps.groupBy("RaceId").agg(F.count(F.lit(1)).alias("Laps"), F.count_distinct("Driver").alias("Drivers")),
        stints.stint_summary(laps).groupBy("RaceId").agg(F.count(F.lit(1)).alias("Stints")),
        pits.paired_pit_stops(laps).groupBy("RaceId").agg(F.count(F.lit(1)).alias("PitStops")),
        table.where("PredictedPosition = 1").select("RaceId", F.col("Driver").alias("PredictedWinner")),
        accuracy,
    ]
    joined = reduce(lambda a, b: a.join(b, "RaceId", "left"), parts)
    return joined.fillna(0, ["Stints", "PitStops", "Compared", "Matches"])


def topic_race_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The whole analysis straight from the laps on the telemetry topic, without a lap store."""
    return race_overview(spark, root, materialize(inputs.topic_laps(spark, root), "distinct_laps"))

"""End-to-end jobs: their written reports and tables, on the smallest tables."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from pitlane.plans import inputs, jobs, laps, race
from pitlane.session import materialize, shared_dir
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


def _csv_header(spark, name):
    files = glob.glob(os.path.join(shared_dir(spark), "reports", name, "part-*.csv"))
    assert files, f"no CSV report {name}"
    with open(files[0]) as fh:
        return fh.readline().strip().split(",")


def test_flagship_writes_its_race_table_as_csv(spark, folder):
    table = race.race_outcome_prediction(spark, folder)
    assert table.count() > 0
    assert _csv_header(spark, "race_predictions") == table.columns
    per_race = table.groupBy("RaceId").agg(
        F.count(F.lit(1)).alias("n"), F.max("PredictedPosition").alias("mx"),
        F.countDistinct("PredictedPosition").alias("d"), F.min("GapToLeader").alias("g"),
    )
    assert per_race.where("n != mx OR n != d OR g != 0").count() == 0


def test_pit_strategy_writes_both_reports(spark, folder):
    summary = jobs.pit_strategy(spark, folder)
    assert summary.columns == ["RaceId", "Driver", "AvgPitStopTime", "BestPitStopTime", "PitStopCount"]
    assert "StintLength" in _csv_header(spark, "stint_analysis")
    assert _csv_header(spark, "pit_summary") == summary.columns


def test_dedupe_job_writes_one_row_per_lap(spark, folder):
    out = laps.dedupe_laps(spark, folder)
    assert out.count() == out.select("RaceId", "Driver", "LapNumber").distinct().count()
    again = laps.dedupe_laps(spark, folder)
    assert out.count() == again.count()


def test_cleaning_variants(spark, folder):
    clean = jobs.clean_laps(spark, folder)
    for c in ["TireDegradationRate", "TeamPerformance", "DriverPerformance", "SectorConsistency", "StintLapTimeStd"]:
        assert c in clean.columns
    assert clean.where(F.col("TireDegradationRate").isNull()).count() == 0
    legacy = jobs.clean_laps_compat(spark, folder)
    assert legacy.count() == laps.load_lap_store(spark, folder).count()
    # Median-filled pit times leave no clean stint to fit, so rates stay 0 wherever the race
    # has any pit-entry time at all.
    with_pits = legacy.groupBy("RaceId").agg(F.count("PitInTime").alias("n")).where("n > 0")
    assert legacy.join(with_pits, "RaceId").where(F.col("TireDegradationRate") != 0).count() == 0
    v1 = jobs.clean_laps_v1(spark, folder)
    assert "StintLaps" in v1.columns and "TeamPerformance" not in v1.columns


def test_exploration_job_indexes_its_tables(spark, folder):
    index = {r.Table: r.Rows for r in jobs.explore_laps(spark, folder).collect()}
    assert set(index) == {
        "lap_profile", "driver_performance", "lap_time_histogram", "lap_time_density",
        "lap_time_box_by_driver", "degradation_box_by_compound", "stint_length_box_by_compound",
    }
    assert all(v > 0 for v in index.values())


def test_legacy_projection_is_anchored(spark, folder):
    out = jobs.race_prediction_compat(spark, folder)
    assert out.where("Anchored").count() > 0
    assert out.where("WeatherImpact IS NULL").count() == 0


def test_full_analysis_scores_the_default_projection(spark, folder):
    from pitlane.plans import race_sql
    from tests.compare import assert_same_rows
    from tests.conftest import duck_for

    out = jobs.full_race_analysis(spark, folder)
    assert_same_rows(out, duck_for(folder).execute(race_sql.POSITION_ACCURACY_SQL).df(), rel=1e-9)
    assert os.path.isdir(os.path.join(shared_dir(spark), "reports", "race_predictions"))


def test_whole_analysis_runs_on_topic_laps(spark, folder):
    from pitlane.plans import jobs_sql
    from tests.compare import assert_same_rows
    from tests.conftest import duck_for

    found = jobs.topic_race_analysis(spark, folder)
    assert_same_rows(found, duck_for(folder).execute(jobs_sql.TOPIC_RACE_ANALYSIS_SQL).df())


def _written_between(monkeypatch, job, *arguments):
    """Names of the intermediate tables that a job writes."""
    names = []

    def record(df, name):
        names.append(name)
        return materialize(df, name)

    monkeypatch.setattr(jobs, "materialize", record)
    monkeypatch.setattr(inputs, "materialize", record)
    job(*arguments)
    return names


def test_legacy_cleaning_writes_its_result_once(spark, monkeypatch):
    assert _written_between(monkeypatch, jobs.clean_laps_compat, spark, tables_dir("sf0.001")) == ["compat_imputed"]


def test_cleaning_writes_no_table_between_laps_and_result(spark, monkeypatch):
    assert _written_between(monkeypatch, jobs.clean_laps, spark, tables_dir("sf0.001")) == ["distinct_laps"]

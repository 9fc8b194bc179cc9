"""The one-call compositions agree with the jobs built from the same operators."""

from pitlane.operators import analysis
from pitlane.plans import jobs
from pitlane.plans import race as race_plans
from pitlane.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import tables_dir


def test_versions_and_legacy_mode(spark):
    folder = tables_dir("sf0.001")
    docs = tables.read_lap_documents(spark, folder)
    drivers, teams = tables.read_drivers(spark, folder), tables.read_teams(spark, folder)
    v1 = analysis.clean_laps(docs, drivers, teams, version=1)
    assert_same_rows(v1, jobs.clean_laps_v1(spark, folder).toPandas(), key=["RaceId", "Driver", "LapNumber"])
    legacy = analysis.clean_laps(docs, drivers, teams, compat=True)
    assert legacy.count() == docs.count()
    table = analysis.predict_race(v1, tables.read_races(spark, folder), race_plans.weather_impact(spark, folder), version=1)
    assert "LapsCompleted" in table.columns

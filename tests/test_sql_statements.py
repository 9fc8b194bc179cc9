"""Every job whose result is stated in SQL matches that statement on real tables, including the odd copy
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from pitlane.plans import (
    explore,
    explore_sql,
    jobs,
    jobs_sql,
    laps,
    laps_sql,
    race,
    race_sql,
    seasons,
    seasons_sql,
    streams,
    topic,
    topic_sql,
)
from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir

CASES = [
    (laps, laps_sql, n)
    for n in [
        "load_lap_store", "dedupe_laps", "normalize_session_times", "impute_race_medians", "lap_sector_features",
        "stint_features", "assign_team", "lap_ratings", "trim_slow_laps", "degradation_laps", "lap_degradation_rate",
        "stint_summary", "stint_endpoint_degradation", "stint_degradation_slope", "compound_degradation",
        "paired_pit_stops", "pit_stop_summary", "pit_stop_summary_compat", "lap_speeds",
        "lap_weather", "track_battles",
    ]
] + [
    (explore, explore_sql, n)
    for n in [
        "lap_profile", "driver_performance", "lap_time_histogram", "lap_time_density", "lap_time_box_by_driver",
        "degradation_box_by_compound", "stint_length_box_by_compound", "top_drivers_by_pace", "top_pit_times",
    ]
] + [
    (race, race_sql, n)
    for n in [
        "race_circuit_locations", "race_weather", "override_weather", "weather_impact", "race_start_epoch",
        "race_pace", "theoretical_best_lap", "race_time_components", "race_outcome_prediction",
        "race_prediction_v1", "anchored_race_times", "race_leaderboard", "position_comparison", "position_accuracy",
        "team_recent_form",
    ]
]

CASES += [(topic, topic_sql, n) for n in ["decode_lap_messages", "read_topic_batch", "reject_malformed_messages", "audit_lap_ingest"]]
CASES += [(jobs, jobs_sql, n) for n in ["clean_laps", "clean_laps_v1", "clean_laps_compat", "race_prediction_compat"]]
CASES += [(jobs, explore_sql, "explore_laps")]
CASES += [(seasons, seasons_sql, n) for n in ["pace_subtotals", "tyre_life_curve"]]
CASES += [
    (streams, topic_sql, n) for n in ["ingest_lap_stream", "stream_lap_dedupe", "stream_driver_pace", "live_pace_by_minute", "live_pit_stops"]
]

FOLDERS = [f for f in ["sf0.001", "odd"] if os.path.isdir(tables_dir(f))]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_matches_sql_statement(spark, folder, duck, module, sql_module, name):
    got = getattr(module, name)(spark, folder)
    ref = duck.execute(getattr(sql_module, name.upper() + "_SQL")).df()
    assert_same_rows(got, ref, rel=1e-7, abs_tol=1e-7)

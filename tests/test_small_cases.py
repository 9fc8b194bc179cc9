"""Exact small cases for boundaries, NULLs, ties and the legacy definitions.

All rows here are built by the test; driver codes and teams are made up.
"""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pitlane.functions.columns import parse_lap_timestamp, parse_session_clock, sample_std_of, text_to_double
from pitlane.operators import cleaning, dedupe, filters, stints, weather
from pitlane.schema import TYPED_LAP_SCHEMA
from tests.conftest import tables_dir as tables_root


def lap(**kw):
    base = {f.name: None for f in TYPED_LAP_SCHEMA.fields}
    base.update({"RaceId": 1, "Driver": "AAA"})
    base.update(kw)
    return base


def laps_df(spark, rows):
    return spark.createDataFrame([Row(**r) for r in rows], TYPED_LAP_SCHEMA)


def test_text_numbers_parse_and_junk_is_null(spark):
    df = spark.createDataFrame([("1.5",), ("",), ("x",), ("NaN",), ("n/a",), (None,)], "s string")
    got = [r[0] for r in df.select(text_to_double(F.col("s"))).collect()]
    assert got == [1.5, None, None, None, None, None]


def test_timestamps_and_session_clock(spark):
    df = spark.createDataFrame(
        [("2023-04-16 15:40:52.231000", "0 days 01:23:45.678000"), ("2023-02-30 10:00:00", "bad"),
         ("2023-04-16 15:40:52", "1 days 00:00:01")],
        "d string, t string",
    )
    rows = df.select(parse_lap_timestamp(F.col("d")).alias("d"), parse_session_clock(F.col("t")).alias("t")).collect()
    assert str(rows[0].d) == "2023-04-16 15:40:52.231000"
    assert math.isclose(rows[0].t, 5025.678)
    assert rows[1].d is None and rows[1].t is None
    assert rows[2].t == 86401.0


def test_sector_spread_is_sample_std_and_needs_two(spark):
    df = spark.createDataFrame([(30.0, 40.0, 50.0), (None, 40.0, 50.0), (None, None, 5.0)], "a double, b double, c double")
    got = [r[0] for r in df.select(sample_std_of(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got[0] == 10.0 and math.isclose(got[1], math.sqrt(50.0)) and got[2] is None


def test_median_and_mode_fill_per_race(spark):
    rows = [lap(LapNumber=float(i), LapTime=t, Compound=c) for i, (t, c) in
            enumerate([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], start=1)]
    rows.append(lap(RaceId=2, LapNumber=1.0, LapTime=None, Compound=None))
    out = cleaning.impute_race_medians(laps_df(spark, rows)).orderBy("RaceId", "LapNumber").collect()
    assert out[4].LapTime == 2.5 and out[4].Compound == "a"
    assert out[5].LapTime is None and out[5].Compound == "Unknown" and out[5].Team == "Unknown"
    assert out[0].PitInTime is None


def test_trim_threshold_interpolates_and_equal_times_keep_nothing(spark):
    rows = [lap(LapNumber=float(i), LapTime=t) for i, t in enumerate([1.0, 2.0, 3.0, 10.0], start=1)]
    rows += [lap(RaceId=2, LapNumber=float(i), LapTime=5.0) for i in range(1, 5)]
    rows.append(lap(RaceId=1, LapNumber=9.0, LapTime=None))
    kept = filters.trim_slow_laps(laps_df(spark, rows))
    assert sorted(r.LapTime for r in kept.collect()) == [1.0, 2.0, 3.0]
    thr = filters.race_quantile(laps_df(spark, rows)).where("RaceId = 1").first()[1]
    assert math.isclose(thr, 8.95)


def test_plausible_degradation_is_open_interval(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (0.5,)], "TireDegradationRate double")
    assert [r[0] for r in filters.plausible_degradation(df).collect()] == [0.0]


def test_stint_tables_on_three_laps(spark):
    rows = [lap(LapNumber=float(i), LapTime=t, Stint=1.0, Compound="SOFT") for i, t in [(1, 100.0), (2, 104.0), (3, 101.0)]]
    df = laps_df(spark, rows)
    s = stints.stint_summary(df).first()
    assert s.StintLength == 3.0 and s.LapTimeDegradation == 4.0 and s.LapNumber_count == 3
    e = stints.stint_endpoint_degradation(df).first()
    assert math.isclose(e.DegradationPerLap, 1.0 / 3.0)


def test_slope_needs_five_laps_and_constant_age_gives_zero(spark):
    five = [lap(Driver="AAA", LapNumber=float(i), Stint=1.0, TyreLife=float(i), LapTime=90.0 + 0.1 * i) for i in range(1, 6)]
    four = [lap(Driver="BBB", LapNumber=float(i), Stint=1.0, TyreLife=float(i), LapTime=90.0 + 0.1 * i) for i in range(1, 5)]
    flat = [lap(Driver="CCC", LapNumber=float(i), Stint=1.0, TyreLife=3.0, LapTime=90.0 + 0.01 * i) for i in range(1, 6)]
    slow = [lap(Driver="DDD", LapNumber=1.0, Stint=1.0, TyreLife=1.0, LapTime=500.0)]
    out = {r.Driver: r.TireDegradationRate for r in stints.stint_degradation_slope(laps_df(spark, five + four + flat + slow)).collect()}
    assert set(out) == {"AAA", "CCC"}
    assert math.isclose(out["AAA"], 0.1) and out["CCC"] == 0.0


def test_rate_falls_back_to_compound_mean_then_default(spark):
    fitted = [lap(Driver="AAA", LapNumber=float(i), Stint=1.0, TyreLife=float(i), Compound="SOFT", LapTime=90.0 + 0.2 * i)
              for i in range(1, 7)]
    same_compound = [lap(Driver="BBB", LapNumber=1.0, Stint=1.0, TyreLife=1.0, Compound="SOFT", LapTime=91.0)]
    no_compound = [lap(Driver="CCC", LapNumber=1.0, Stint=1.0, TyreLife=1.0, Compound="HARD", LapTime=91.0)]
    slowest = [lap(Driver="EEE", LapNumber=1.0, Stint=1.0, TyreLife=1.0, Compound="WET", LapTime=900.0)]
    out = stints.lap_degradation_rate(laps_df(spark, fitted + same_compound + no_compound + slowest))
    rates = {(r.Driver, r.LapNumber): r.TireDegradationRate for r in out.collect()}
    assert math.isclose(rates[("AAA", 6.0)], 0.2)
    assert math.isclose(rates[("BBB", 1.0)], 0.2)
    assert rates[("CCC", 1.0)] == 0.05


def test_one_lap_stint_has_null_spread(spark):
    out = cleaning.stint_features(laps_df(spark, [lap(LapNumber=1.0, Stint=1.0, LapTime=90.0), lap(LapNumber=2.0)])).collect()
    by_lap = {r.LapNumber: r for r in out}
    assert by_lap[1.0].StintLaps == 1 and by_lap[1.0].StintLapTimeStd is None
    assert by_lap[2.0].StintLaps is None


def test_first_copy_wins_even_for_a_hot_key(spark):
    rows = [(f"{i:024x}", 1, "AAA", 1.0, float(i)) for i in range(500, 0, -1)] + [("f" * 24, 2, "BBB", 1.0, 7.0)]
    df = spark.createDataFrame(rows, "doc_id string, RaceId bigint, Driver string, LapNumber double, LapTime double")
    out = {r.RaceId: r for r in dedupe.dedupe_laps(df.repartition(7)).collect()}
    assert out[1].doc_id == f"{1:024x}" and out[1].LapTime == 1.0 and out[2].LapTime == 7.0


@pytest.mark.parametrize(
    "circuit,t,h,w,p,expected",
    [
        ("Melbourne", 25.5, 45.0, 8.5, 0.0, 0.255), ("Melbourne", 20.0, 60.0, 10.0, 0.0, 0.3),
        ("Melbourne", 5.0, 60.0, 0.0, 0.0, 0.1), ("Melbourne", 30.0, 80.0, 0.0, 0.0, 0.0),
        ("Singapore", 35.0, 90.0, 0.0, 0.0, 0.245), ("Spa", 20.0, 60.0, 10.0, 0.4, 6.45),
        ("Monaco", 20.0, 60.0, 0.0, 2.0, 30.0),
    ],
)
def test_weather_impact_examples(spark, circuit, t, h, w, p, expected):
    # Sensitivities made up for the test: Monaco 2.0, Spa 1.5, Singapore 1.4.
    circuits = spark.createDataFrame(
        [("Melbourne", None), ("Monaco", 2.0), ("Spa", 1.5), ("Singapore", 1.4)], "circuit string, weather_sensitivity double"
    )
    wx = spark.createDataFrame([(1, circuit, t, h, w, p)], "RaceId bigint, circuit string, temperature double, humidity double, wind_speed double, precipitation double")
    got = weather.weather_impact(wx, circuits).first().Impact
    assert math.isclose(got, expected, abs_tol=1e-9)


def test_failed_or_incomplete_reply_gives_default_record(spark):
    races = spark.createDataFrame([(1, "Here"), (2, "Here"), (3, "Nowhere"), (4, "Here")], "RaceId bigint, circuit string")
    circuits = spark.createDataFrame([("Here", None)], "circuit string, weather_sensitivity double")
    good = '{"main": {"temp": 12.0, "humidity": 40, "pressure": 1000}, "wind": {"speed": 3.0}, "weather": [{"main": "Rain"}], "clouds": {"all": 5}, "rain": {"1h": 0.5}}'
    no_wind = '{"main": {"temp": 12.0, "humidity": 40, "pressure": 1000}, "weather": [{"main": "Rain"}], "clouds": {"all": 5}}'
    replies = spark.createDataFrame(
        [(1, 1, 200, good, "2020-01-01 10:00:00"), (2, 2, 200, no_wind, "2020-01-01 10:00:00"),
         (3, 3, 200, good, "2020-01-01 10:00:00"), (4, 4, 200, good, "2020-01-01 09:00:00"),
         (5, 4, 401, '{"cod": 401}', "2020-01-01 11:00:00")],
        "response_id bigint, RaceId bigint, status int, body string, requested_at string",
    ).withColumn("requested_at", F.to_timestamp("requested_at"))
    out = {r.RaceId: r for r in weather.race_weather(races, replies, circuits).collect()}
    assert out[1].temperature == 12.0 and out[1].precipitation == 0.5 and out[1].weather_condition == "Rain" and not out[1].is_default
    assert out[2].wind_speed == 10.0 and out[2].weather_condition == "Clear" and out[2].pressure == 1013.0 and out[2].is_default
    assert out[3].temperature == 20.0 and out[3].weather_condition is None and out[3].is_default
    assert out[4].is_default and out[4].temperature == 20.0


def test_start_epoch_parses_two_forms_and_falls_back(spark):
    races = spark.createDataFrame([(1, "2023-04-16"), (2, "2023-04-16 12:00:00"), (3, "TBC"), (4, None)], "RaceId bigint, race_date string")
    out = {r.RaceId: r for r in weather.race_start_epoch(races, fallback=7).collect()}
    assert out[1].StartEpoch == 1681603200 and out[2].StartEpoch == 1681603200 + 43200
    assert out[3].StartEpoch == 7 and not out[3].Parsed and out[4].StartEpoch == 7


def test_durations_become_seconds_and_timestamps_text(spark):
    from pitlane.sources.lap_store import normalize_times

    df = spark.sql(
        "SELECT INTERVAL '0 00:01:38.123' DAY TO SECOND AS LapTime, CAST(NULL AS INTERVAL DAY TO SECOND) AS PitInTime, "
        "TIMESTAMP_NTZ'2023-04-16 15:40:52.231' AS LapStartDate, '0 days 01:02:03' AS Time"
    )
    row = normalize_times(df).first()
    assert math.isclose(row.LapTime, 98.123) and row.PitInTime is None
    assert row.LapStartDate == "2023-04-16 15:40:52.231000" and row.Time == "0 days 01:02:03"


def test_store_is_insert_only(spark, scratch_dir):
    from pitlane.sources.lap_store import write_documents

    path = scratch_dir + "/store"
    df = spark.createDataFrame([("a", 1)], "doc_id string, RaceId bigint")
    write_documents(df, path)
    write_documents(df, path)
    assert spark.read.parquet(path).count() == 2


def test_roster_fills_unknown_team_when_laps_have_none(spark):
    from pitlane.operators.ratings import assign_team

    laps = spark.createDataFrame([(1, "AAA"), (1, "BBB")], "RaceId bigint, Driver string")
    roster = spark.createDataFrame([("AAA", "T1")], "Driver string, Team string")
    got = {r.Driver: r.Team for r in assign_team(laps, roster).collect()}
    assert got == {"AAA": "T1", "BBB": "Unknown"}


def test_store_reads_other_file_formats(spark, scratch_dir):
    from pitlane.sources import tables

    src = tables.read_lap_documents(spark, tables_root("sf0.001"))
    src.limit(50).write.mode("overwrite").json(scratch_dir + "/json/lap_documents")
    back = tables.read_lap_documents(spark, scratch_dir + "/json", fmt="json")
    assert back.count() == 50 and back.columns == src.columns

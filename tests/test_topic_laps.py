"""Laps from the topic in the analysis, and what counts as a message or a number."""

import os

from pyspark.sql import functions as F

from pitlane.functions.columns import text_to_double
from pitlane.operators.analysis import clean_laps
from pitlane.operators.cleaning import distinct_laps
from pitlane.operators.weather import parse_weather
from pitlane.plans import race
from pitlane.sources.tables import read_lap_documents
from tests.compare import assert_same_rows
from tests.conftest import tables_dir


def _messages(spark, texts):
    """Messages made up for the test, with their place in ``texts`` as offset."""
    rows = [(bytearray(t.encode()), 0, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint")


def test_weather_bodies_must_be_whole_objects(spark):
    """Replies made up for the test."""
    good = '{"main": {"temp": 21.5, "humidity": 50, "pressure": 1000}, "wind": {"speed": 3}, "weather": [{"main": "Rain"}], "clouds": {"all": 9}'
    bodies = [good + "}", good + ',"rain": {"1h": 0.5}}', good + "},0] x", good, good.replace('"speed"', '"gust"') + "}", "[]", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    found = {r.id: r.weather and tuple(r.weather) for r in parse_weather(rows, F.col("body")).collect()}
    assert found[0] == (21.5, 50.0, 3.0, 0.0, "Rain", 9.0, 1000.0) and found[1][3] == 0.5
    assert [found[i] for i in range(2, 7)] == [None] * 5


def test_only_decimal_numbers_are_numbers(spark):
    texts = {"12": 12.0, "-1.5": -1.5, " 3e2 ": 300.0, ".5": 0.5, "12d": None, "inf": None, "NaN": None, "n/a": None, "": None, "1e400": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", text_to_double(F.col("t")).alias("x"))
    assert {r.t: r.x for r in rows.collect()} == texts


def test_laps_from_a_json_store_give_the_same_projection(spark, tmp_path):
    source = tables_dir("sf0.001")
    spark.read.parquet(f"{source}/lap_documents.parquet").write.json(f"{tmp_path}/lap_documents")
    laps = distinct_laps(read_lap_documents(spark, str(tmp_path), "json", {"allowNonNumericNumbers": "true"}))
    assert_same_rows(race.race_outcome_prediction(spark, source, laps), race.race_outcome_prediction(spark, source).toPandas())


def test_a_measured_distance_gives_an_average_speed(spark):
    """One lap, made up for the test."""
    lap = spark.createDataFrame([("a", 1, "AAA", 1.0, 90.0, 4500.0)], "doc_id string, RaceId long, Driver string, LapNumber double, LapTime double, Distance double")
    dims = [spark.read.parquet(f"{tables_dir('sf0.001')}/{n}.parquet") for n in ("drivers", "teams")]
    assert clean_laps(lap, *dims).first().AvgSpeed == 50.0
    assert "AvgSpeed" not in clean_laps(lap.drop("Distance"), *dims).columns

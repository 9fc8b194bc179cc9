"""Race weather: circuit lookup, stored weather replies, and the per-lap time penalty."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import null_if_nan, parse_json_object, utc_micros
from pitlane.operators.asof import as_of_join
from pitlane.operators.race_values import join_race_values

# Record used when a reply failed or lacks a field: 20 °C, 60 %, 10 m/s, dry, clear, no cloud, 1013 hPa.
DEFAULT_WEATHER = {
    "temperature": 20.0,
    "humidity": 60.0,
    "wind_speed": 10.0,
    "precipitation": 0.0,
    "weather_condition": "Clear",
    "clouds": 0.0,
    "pressure": 1013.0,
}
# Fixed race-day values the legacy definitions always forced over fetched weather.
FORCED_WEATHER = {
    "temperature": 25.5,
    "humidity": 45.0,
    "wind_speed": 8.5,
    "precipitation": 0.0,
    "weather_condition": "Clear",
}
WEATHER_COLUMNS = [
    "RaceId", "circuit", "temperature", "humidity", "wind_speed", "precipitation",
    "weather_condition", "clouds", "pressure", "is_default",
]


def race_circuit_locations(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each race's circuit coordinates; NULL and ``Known`` false when the circuit is not listed."""
    dim = circuits.select(
        F.col("circuit").alias("_c"), "lat", "lon", F.lit(True).alias("_known")
    )
    joined = races.join(dim, races["circuit"] == F.col("_c"), "left")
    return joined.select(
        "RaceId", "circuit", "lat", "lon", F.coalesce("_known", F.lit(False)).alias("Known")
    )


def latest_reply(responses: DataFrame) -> DataFrame:
    """Per race, the reply with the greatest requested_at, then greatest response_id (combined map-side)."""
    return responses.groupBy("RaceId").agg(
        F.max(F.struct("requested_at", "response_id", "status", "body")).alias("_reply")
    )


# The fields of a reply body that are read; each may hold any JSON value.
_BODY = (
    "main: struct<temp: variant, humidity: variant, pressure: variant>, wind: struct<speed: variant>, "
    "rain: struct<`1h`: variant>, weather: array<struct<main: variant>>, clouds: struct<`all`: variant>"
)


def parse_weather(replies: DataFrame, body: Column) -> DataFrame:
    """Replies with a struct ``weather`` of the seven weather fields of their body.

    No rain is 0. The struct is NULL when the body is not one JSON object or lacks any other field.
    """
    parsed = parse_json_object(replies, body, _BODY, "_body")

    def number(path: str) -> Column:
        return null_if_nan(F.try_variant_get(F.col(f"_body.{path}"), "$", "double"))

    values = {
        "temperature": number("main.temp"),
        "humidity": number("main.humidity"),
        "wind_speed": number("wind.speed"),
        "precipitation": F.coalesce(number("rain.1h"), F.lit(0.0)),
        "weather_condition": F.try_variant_get(F.get(F.col("_body.weather"), F.lit(0))["main"], "$", "string"),
        "clouds": number("clouds.all"),
        "pressure": number("main.pressure"),
    }
    fields = F.struct(*(value.alias(name) for name, value in values.items()))
    whole = [F.col(f"weather.{name}").isNotNull() for name in values]
    found = parsed.withColumn("weather", fields).drop("_body")
    return found.withColumn("weather", F.when(reduce(and_, whole), F.col("weather")))


def race_weather(races: DataFrame, responses: DataFrame, circuits: DataFrame) -> DataFrame:
    """One weather record per race from its latest stored reply.

    A failed reply (status other than 200, a body that is not JSON, or any
    field but rain missing) becomes the whole default record; an unlisted
    circuit gets default temperature, humidity, wind and rain only.
    """
    known = circuits.select(F.col("circuit").alias("_kc"), F.lit(True).alias("_known"))
    base = races.select("RaceId", "circuit").join(latest_reply(responses), "RaceId", "left")
    base = base.join(known, F.col("circuit") == F.col("_kc"), "left")
    base = parse_weather(base, F.when(F.col("_reply.status") == 200, F.col("_reply.body")))
    is_known, ok = F.col("_known").isNotNull(), F.col("weather").isNotNull()
    out = [F.col("RaceId"), F.col("circuit")]
    for k, default in DEFAULT_WEATHER.items():
        if k in ("temperature", "humidity", "wind_speed", "precipitation"):
            unknown_value = F.lit(default)
        else:
            unknown_value = F.lit(None).cast("string" if k == "weather_condition" else "double")
        out.append(F.when(~is_known, unknown_value).when(ok, F.col(f"weather.{k}")).otherwise(F.lit(default)).alias(k))
    out.append((~is_known | ~ok).alias("is_default"))
    return base.select(*out)


def lap_weather(laps: DataFrame, races: DataFrame, responses: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Each lap with the weather last reported from its circuit before it started.

    ``laps`` has ``LapStartTs``, read as UTC. Only complete replies count, whichever race they were
    requested for, and none older than ``max_age_hours``. Laps without such a reply, a start or a known
    race get the default record and no ``response_id``.
    """
    places = races.select("RaceId", "circuit")
    replies = parse_weather(responses.where(F.col("status") == 200), F.col("body")).where(F.col("weather").isNotNull())
    replies = replies.select("RaceId", F.unix_micros("requested_at").alias("_at"), "response_id", "weather").join(places, "RaceId").drop("RaceId")
    started = join_race_values(laps, places, ["RaceId"]).withColumn("_at", utc_micros(F.col("LapStartTs")))
    found = as_of_join(started, replies, ["circuit"], "_at", max_age_hours * 3_600_000_000, "response_id", "_reply")
    record = [F.coalesce(F.col(f"_reply.weather.{k}"), F.lit(v)).alias(k) for k, v in DEFAULT_WEATHER.items()]
    return found.select("RaceId", "Driver", "LapNumber", "_reply.response_id", *record)


def override_weather(weather: DataFrame, forced: dict | None = None) -> DataFrame:
    """Force fixed race-day values over each race's record (the legacy definition)."""
    forced = FORCED_WEATHER if forced is None else forced
    cols = {k: F.lit(v) for k, v in forced.items()}
    cols["is_default"] = F.lit(False)
    return weather.withColumns(cols).select(*WEATHER_COLUMNS)


def weather_impact(weather: DataFrame, circuits: DataFrame) -> DataFrame:
    """Seconds lost per lap to the weather, scaled by the circuit's sensitivity (1.0 when unset).

    Cold below 10 °C and heat above 30 °C, rain (capped at 15 s), wind and
    humidity above 80 % each add time; NULL fields count as 20 °C, dry, 60 %
    and calm.
    """
    sens = circuits.select(F.col("circuit").alias("_sc"), F.col("weather_sensitivity").alias("_sens"))
    joined = weather.join(sens, F.col("circuit") == F.col("_sc"), "left")
    t = F.coalesce(F.col("temperature"), F.lit(20.0))
    p = F.coalesce(F.col("precipitation"), F.lit(0.0))
    h = F.coalesce(F.col("humidity"), F.lit(60.0))
    w = F.coalesce(F.col("wind_speed"), F.lit(0.0))
    mult = F.coalesce(F.col("_sens"), F.lit(1.0))
    impact = (
        F.lit(0.02) * F.greatest(F.lit(10.0) - t, F.lit(0.0))
        + F.lit(0.015) * F.greatest(t - F.lit(30.0), F.lit(0.0))
        + F.when(p > 0, F.least(F.lit(10.0) * p, F.lit(15.0))).otherwise(F.lit(0.0))
        + F.lit(0.03) * w
        + F.lit(0.01) * F.greatest(h - F.lit(80.0), F.lit(0.0))
    ) * mult
    return joined.select("RaceId", mult.alias("Multiplier"), impact.alias("Impact"))


def race_start_epoch(races: DataFrame, fallback: int | None = None) -> DataFrame:
    """Race date (`YYYY-MM-DD` or `YYYY-MM-DD HH:MM:SS`, UTC) as Unix seconds; ``fallback`` otherwise."""
    d = F.col("race_date")
    day = F.try_to_date(F.substring(d, 1, 10), "yyyy-MM-dd")
    date_only = d.rlike(r"^\d{4}-\d{2}-\d{2}$")
    with_time = d.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    hh = F.substring(d, 12, 2).cast("int")
    mm = F.substring(d, 15, 2).cast("int")
    ss = F.substring(d, 18, 2).cast("int")
    clock_ok = (hh < 24) & (mm < 60) & (ss < 60)
    seconds = F.when(date_only, F.lit(0)).when(with_time & clock_ok, hh * 3600 + mm * 60 + ss)
    epoch = (F.unix_date(day).cast("bigint") * F.lit(86400) + seconds).cast("bigint")
    return races.select(
        "RaceId", "race_date",
        F.coalesce(epoch, F.lit(fallback).cast("bigint")).alias("StartEpoch"),
        epoch.isNotNull().alias("Parsed"),
    )

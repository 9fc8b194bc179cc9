"""Streaming jobs run to completion over the topic as it is now (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.session import output_path
from pitlane.streaming import lap_stream, pit_stream


def _source(spark: SparkSession, root: str) -> DataFrame:
    # The topic is one file among the tables; a file stream source watches a
    # folder or a glob, so name the file through a glob that matches only it.
    return lap_stream.lap_message_stream(spark, f"{root.rstrip('/')}/lap_messages[.]parquet")


def ingest_lap_stream(spark: SparkSession, root: str) -> DataFrame:
    """Drains the topic into the lap store (and the reject table) and returns the stored rows."""
    base = output_path(spark, "streams/ingest", unique=True)
    q = lap_stream.ingest_lap_stream(
        _source(spark, root), f"{base}/store", f"{base}/rejects", f"{base}/_checkpoint", available_now=True
    )
    q.awaitTermination()
    return lap_stream.read_batches(spark, f"{base}/store")


def stream_lap_dedupe(spark: SparkSession, root: str) -> DataFrame:
    base = output_path(spark, "streams/dedupe", unique=True)
    q = lap_stream.stream_lap_dedupe(_source(spark, root), f"{base}/laps", f"{base}/_checkpoint", available_now=True)
    q.awaitTermination()
    return lap_stream.read_deduped_laps(spark, f"{base}/laps")


def stream_driver_pace(spark: SparkSession, root: str) -> DataFrame:
    base = output_path(spark, "streams/pace", unique=True)
    q = lap_stream.stream_driver_pace(_source(spark, root), f"{base}/pace", f"{base}/_checkpoint", available_now=True)
    q.awaitTermination()
    return lap_stream.latest_pace(spark, f"{base}/pace")


def live_pace_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Drains the topic into the pace of each minute of every race, and its late messages into another table."""
    base = output_path(spark, "streams/minutes", unique=True)
    for q in lap_stream.live_pace_by_minute(_source(spark, root), f"{base}/pace", f"{base}/late", f"{base}/_checkpoint", available_now=True):
        q.awaitTermination()
    return lap_stream.latest_pace(spark, f"{base}/pace")


def live_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Drains the topic into the table of pit stops."""
    base = output_path(spark, "streams/pit_stops", unique=True)
    pit_stream.live_pit_stops(_source(spark, root), base, f"{base}/_checkpoint", available_now=True).awaitTermination()
    return pit_stream.read_stops(spark, base)

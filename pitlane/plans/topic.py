"""Topic jobs: publishing stored laps and decoding, quarantining and reading topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import audit
from pitlane.plans import inputs
from pitlane.schema import LAP_KEY
from pitlane.session import materialize, output_path
from pitlane.sources import tables
from pitlane.sources import topic as codec
from pitlane.sources.lap_store import type_laps


def publish_laps(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every stored lap (copies included) and writes the messages as files with broker columns."""
    path = output_path(spark, "topic/lap-telemetry", unique=True)
    codec.publish_laps(inputs.store(spark, root), path)
    return spark.read.parquet(path)


def decode_lap_messages(spark: SparkSession, root: str) -> DataFrame:
    return codec.decode_lap_messages(tables.read_lap_messages(spark, root))


def reject_malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Writes undecodable messages to the reject table and returns them."""
    path = output_path(spark, "rejected_messages", unique=True)
    codec.reject_malformed_messages(tables.read_lap_messages(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_topic_batch(spark: SparkSession, root: str) -> DataFrame:
    return codec.read_topic_batch(tables.read_lap_messages(spark, root), 1000)


def audit_lap_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Compares topic and store lap by lap, and writes the messages of lost laps to a table for sending again."""
    messages = tables.read_lap_messages(spark, root)
    documents = inputs.store(spark, root).select("doc_id", *LAP_KEY, "LapTime")
    stored = type_laps(documents, keep=("doc_id",), complete=False)
    matched = materialize(audit.match_laps(codec.decode_lap_messages(messages), stored), "matched_laps")
    lost = audit.lost_messages(matched, messages)
    lost.write.mode("overwrite").parquet(output_path(spark, "lost_lap_messages", unique=True))
    return audit.audit_lap_ingest(matched)

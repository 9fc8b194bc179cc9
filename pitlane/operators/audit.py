"""Checking that the laps sent on the topic reached the lap store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.schema import LAP_KEY


def match_laps(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per lap found on the topic or in the store: copies on each side and the first copy of each.

    ``sent`` are decoded messages, ``stored`` typed laps with their ``doc_id``.  Both sides go through one
    aggregate, so a replayed race shrinks to its laps before the only shuffle.
    """
    place = F.struct("offset", "partition", "LapTime")
    document = F.struct("doc_id", "LapTime")
    topic = sent.select(*LAP_KEY, place.alias("_sent"))
    store = stored.select(*LAP_KEY, document.alias("_stored"))
    rows = topic.unionByName(store, allowMissingColumns=True).dropna(subset=LAP_KEY)
    return rows.groupBy(*LAP_KEY).agg(
        F.count("_sent").alias("Messages"), F.count("_stored").alias("Documents"),
        F.min("_sent").alias("Sent"), F.min("_stored").alias("Stored"),
    )


def audit_lap_ingest(matched: DataFrame) -> DataFrame:
    """Per race: rows and laps on each side, laps lost, laps only in the store and laps whose time changed."""
    sent = F.col("Messages") > 0
    stored = F.col("Documents") > 0
    changed = sent & stored & ~F.col("Sent.LapTime").eqNullSafe(F.col("Stored.LapTime"))
    return matched.groupBy("RaceId").agg(
        F.sum("Messages").alias("TopicMessages"), F.sum("Documents").alias("StoredDocuments"),
        F.count_if(sent).alias("TopicLaps"), F.count_if(stored).alias("StoredLaps"),
        F.count_if(sent & ~stored).alias("LostLaps"), F.count_if(stored & ~sent).alias("StoreOnlyLaps"),
        F.count_if(changed).alias("ChangedLaps"),
    )


def lost_messages(matched: DataFrame, messages: DataFrame) -> DataFrame:
    """The first message of every lap that isn't in the store, as it was sent, ready to be sent again."""
    lost = matched.where((F.col("Messages") > 0) & (F.col("Documents") == 0)).select("Sent.partition", "Sent.offset")
    return messages.join(lost, ["partition", "offset"], "left_semi").dropDuplicates(["partition", "offset"])

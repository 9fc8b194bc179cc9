"""Pit stops from the live topic: a stop is reported with whichever of its two laps arrives last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitlane.sources.tables import read_if_there
from pitlane.sources.topic import decode_lap_messages
from pitlane.streaming.lap_log import BATCH_COLUMN
from pitlane.streaming.lap_stream import start_query

_HOUR = 3_600_000_000
# Pit laps are stored in a folder for this many hours, a week: one for each hour would make a backlog of years very slow.
_FOLDER_HOURS = 168
STOP = ["RaceId", "Driver", "InLap", "PitInTime", "PitOutTime"]


def pit_laps(messages: DataFrame) -> DataFrame:
    """In-laps and out-laps with the hour in which they were sent, and their ``first`` and ``last`` time in it."""
    laps = decode_lap_messages(messages, keep=("timestamp",)).dropna(subset=["RaceId", "Driver", "LapNumber", "timestamp"])
    laps = laps.where(F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull())
    sent = F.unix_micros("timestamp")
    return laps.select(
        "RaceId", "Driver", "LapNumber", "PitInTime", "PitOutTime", F.floor(sent / _HOUR).cast("long").alias("hour"),
        sent.alias("first"), sent.alias("last"),
    )


def _week() -> Column:
    return F.floor(F.col("hour") / _FOLDER_HOURS).cast("long").alias("week")


def _condense(laps: DataFrame) -> DataFrame:
    """Copies of a lap sent in the same hour as one row: only the ends of their times can matter."""
    keys = ["RaceId", "Driver", "LapNumber", "PitInTime", "PitOutTime", "hour"]
    return laps.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def pair_stops(laps: DataFrame) -> DataFrame:
    """Distinct stops: an in-lap and the driver's next lap with an exit, sent at most an hour apart."""
    laps = _condense(laps)
    ins = laps.where(F.col("PitInTime").isNotNull()).withColumn("_near", F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1))).alias("i")
    outs = laps.where(F.col("PitOutTime").isNotNull()).alias("o")
    same = [F.col("i.RaceId") == F.col("o.RaceId"), F.col("i.Driver") == F.col("o.Driver"), F.col("i.LapNumber") + 1 == F.col("o.LapNumber")]
    # Within one hour any two are close enough.
    apart = F.greatest(F.col("o.first") - F.col("i.last"), F.col("i.first") - F.col("o.last"))
    near = [F.col("i._near") == F.col("o.hour"), (F.col("i.hour") == F.col("o.hour")) | (apart <= _HOUR)]
    stops = ins.join(outs, [*same, *near]).select("i.RaceId", "i.Driver", F.col("i.LapNumber").alias("InLap"), "i.PitInTime", "o.PitOutTime")
    return stops.distinct()


def live_pit_stops(messages: DataFrame, sink_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write every pit stop as soon as both of its laps have arrived, in either order.

    In-laps and out-laps, a few per cent of all, are kept by the week in which they were sent. A micro-batch
    reads only its own weeks, and pairs only laps from the hours next to its own. So its work doesn't grow with the
    length of the stream; and since nothing expires by what else has arrived, late or reordered batches give the
    same stops.
    """
    laps_path = f"{sink_path}/pit_laps"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _condense(pit_laps(batch)).persist()
        near = new.select(F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1)).alias("hour")).distinct()
        weeks = sorted(r[0] for r in near.select(_week()).distinct().collect())
        if weeks:
            stored = read_if_there(spark, f"{laps_path}/week={{{','.join(map(str, weeks))}}}", basePath=laps_path)
            laps = new
            if stored is not None:
                before = stored.where(F.col(BATCH_COLUMN) < batch_id).drop("week", BATCH_COLUMN)
                laps = new.unionByName(before.join(near, "hour", "left_semi"))
            pair_stops(laps).write.mode("overwrite").parquet(f"{sink_path}/stops/{BATCH_COLUMN}={batch_id}")
            placed = new.select("*", _week(), F.lit(batch_id).cast("long").alias(BATCH_COLUMN)).repartition("week")
            placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week", BATCH_COLUMN).parquet(laps_path)
        new.unpersist()

    return start_query(messages, messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)


def read_stops(spark: SparkSession, path: str) -> DataFrame:
    """The stops found so far, each once."""
    stops = spark.read.parquet(f"{path}/stops").select(*STOP).distinct()
    return stops.withColumn("PitStopDuration", F.col("PitOutTime") - F.col("PitInTime"))

"""Tables that streams keep up to date race by race.

Races are stored in groups with neighbouring ids. A micro-batch writes a new version of the groups that it
changes, in folders of its own, and reads only the last version of those. So its work depends on the
races it touches, not on how many there are or how long the stream has run, and a retried batch replaces
what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.sources.tables import read_if_there
from pitlane.streaming.lap_log import BATCH_COLUMN

GROUP, VERSION = "race_group", BATCH_COLUMN
#: Neighbouring race ids in a group.
GROUP_SIZE = 16


def write_version(rows: DataFrame, path: str, version: int) -> None:
    """Store ``rows``, which hold whole groups of races, as those groups' new version."""
    group = F.floor(F.col("RaceId") / GROUP_SIZE).cast("long")
    placed = rows.withColumns({GROUP: group, VERSION: F.lit(version).cast("long")}).repartition(GROUP)
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(GROUP, VERSION).parquet(path)


def read_groups(spark: SparkSession, path: str, groups: list[int], before: int) -> DataFrame | None:
    """The last version before ``before`` of some groups; None if they have none."""
    stored = read_if_there(spark, f"{path}/{GROUP}={{{','.join(map(str, groups))}}}", basePath=path)
    return None if stored is None else _latest(stored.where(F.col(VERSION) < before))


def read_races(spark: SparkSession, path: str) -> DataFrame:
    """The last version of every group."""
    return _latest(spark.read.parquet(path))


def _latest(stored: DataFrame) -> DataFrame:
    newest = stored.groupBy(F.col(GROUP).alias("_group")).agg(F.max(VERSION).alias("_newest"))
    same = (F.col(GROUP) == F.col("_group")) & (F.col(VERSION) == F.col("_newest"))
    return stored.join(newest, same, "left_semi").drop(GROUP, VERSION)


def touched_groups(rows: DataFrame) -> list[int]:
    """The groups of the races in a micro-batch."""
    return [r[0] for r in rows.select(F.floor(F.col("RaceId") / GROUP_SIZE).cast("long")).distinct().collect()]

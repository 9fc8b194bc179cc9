"""As-of join: to each row, the latest event that came before it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that can have no event are spread over this many groups.
_SPREAD = 1024


def as_of_join(
    rows: DataFrame, events: DataFrame, by: Sequence[str], at: str, max_age: int, tie: str, name: str = "event"
) -> DataFrame:
    """``rows`` with a struct ``name``: the latest of the ``events`` with equal ``by`` that isn't later than the row.

    Both sides carry ``at``, a time in whole microseconds, and events older than ``max_age`` microseconds
    don't count. Of events at the same time, the one with the greatest ``tie`` is taken; without any, the
    struct is NULL. No row is lost or doubled.

    Time is cut into slices of ``max_age``, and each event is also carried into the next one. So a row finds
    its event within its own slice, and no task holds more than one key's rows of one slice.
    """
    missing = reduce(or_, (F.col(c).isNull() for c in (*by, at)))
    own = F.floor(F.col(at) / max_age).cast("long")
    apart = -F.pmod(F.xxhash64(*rows.columns), F.lit(_SPREAD)) - (1 << 40)
    # A place in the order of time: events come before rows of the same moment.
    left = rows.select(
        F.struct("*").alias("_row"), *by, F.when(missing, apart).otherwise(own).alias("_slice"),
        F.struct(F.col(at).alias("at"), F.lit(1).alias("kind"), F.lit(None).cast(events.schema[tie].dataType).alias("tie")).alias("_place"),
    )
    right = events.where(~missing).select(
        F.struct("*").alias("_event"), *by, F.explode(F.array(own, own + 1)).alias("_slice"),
        F.struct(F.col(at).alias("at"), F.lit(0).alias("kind"), F.col(tie).alias("tie")).alias("_place"),
    )
    time = Window.partitionBy(*by, "_slice").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last("_event", ignorenulls=True).over(time)
    found = left.unionByName(right, allowMissingColumns=True).withColumn("_latest", latest).where(F.col("_row").isNotNull())
    fresh = F.col(f"_row.{at}") - F.col(f"_latest.{at}") <= max_age
    return found.select("_row.*", F.when(fresh, F.col("_latest")).alias(name))

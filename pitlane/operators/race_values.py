"""Joining the values of races and stints back to laps without gathering all of their laps in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A race's laps are spread over this many tasks; its values are repeated as often.
SPREAD = 32
# The same for a stint with all its stored copies.
STINT_SPREAD = 8
STINT_PART = "_stint_part"


def join_race_values(laps: DataFrame, values: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Laps with the columns of ``values``, which has one row per race.

    A race stored over and over can hold a large share of all rows.  Joined by race alone they would meet in
    one task, and stay there for the aggregates that follow; so their documents spread them, or driver and lap
    number once each lap is there only once.
    """
    lap = ["doc_id"] if "doc_id" in laps.columns else [c for c in ("Driver", "LapNumber") if c in laps.columns and c not in keys]
    return _join_in_parts(laps, values, keys, lap, SPREAD, how)


def number_stint_parts(laps: DataFrame) -> DataFrame:
    """Laps with the part of their stint that their document belongs to."""
    return laps.withColumn(STINT_PART, F.pmod(F.hash("doc_id"), F.lit(STINT_SPREAD)))


def join_stint_values(laps: DataFrame, values: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Laps with the columns of ``values``, which has one row per stint.

    A stint is small unless stored copies are kept, which is when laps still have their ``doc_id``.  Laps from
    ``number_stint_parts`` are shuffled once for several such joins in a row.
    """
    if STINT_PART in laps.columns:
        parts = F.explode(F.sequence(F.lit(0), F.lit(STINT_SPREAD - 1)))
        return laps.join(values.withColumn(STINT_PART, parts), [*keys, STINT_PART], how)
    return _join_in_parts(laps, values, keys, [c for c in ("doc_id",) if c in laps.columns], STINT_SPREAD, how)


def _join_in_parts(laps: DataFrame, values: DataFrame, keys: Sequence[str], by: list[str], parts: int, how: str) -> DataFrame:
    if not by:
        return laps.join(values, [*keys], how)
    spread = laps.withColumn("_part", F.pmod(F.hash(*by), F.lit(parts)))
    return spread.join(values.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), [*keys, "_part"], how).drop("_part")

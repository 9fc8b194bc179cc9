"""Removing stored copies of the same lap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.schema import LAP_KEY


def keep_first_copy(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the copy with the smallest ``order`` tuple, every column unchanged.

    Written as ``min(struct(order..., rest...))`` per key rather than a
    ``row_number`` window: the aggregate is combined map-side, so a session
    that was stored a thousand times shrinks to one row per lap inside each
    task before anything is shuffled, and a hot key never lands whole in one
    task.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    kept = F.min(F.struct(*order, *rest)).alias("_kept")
    out = df.groupBy(*keys).agg(kept)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_kept.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def dedupe_laps(docs: DataFrame, keys: Sequence[str] = LAP_KEY, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One stored document per (RaceId, Driver, LapNumber): the earliest stored (smallest doc_id)."""
    return keep_first_copy(docs, keys, order)

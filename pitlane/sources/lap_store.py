"""The insert-only lap store: typing its documents and appending to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import (
    blank_to_null,
    interval_to_seconds,
    null_if_nan,
    parse_lap_timestamp,
    text_to_double,
)
from pitlane.schema import (
    BOOLEAN_FIELDS,
    DOUBLE_FIELDS,
    LAP_FIELDS,
    STRING_FIELDS,
    TIMESTAMP_FIELDS,
    typed_field_type,
)


def typed_lap_column(df: DataFrame, name: str):
    """One stored lap field in its analysis type."""
    dtype = dict(df.dtypes).get(name)
    c = F.col(name)
    if name in TIMESTAMP_FIELDS:
        if dtype == "string":
            return parse_lap_timestamp(c).alias(name)
        return c.cast("timestamp_ntz").alias(name)
    if name in DOUBLE_FIELDS:
        if dtype == "string":
            return text_to_double(c).alias(name)
        return null_if_nan(c.cast("double")).alias(name)
    if name in STRING_FIELDS:
        return blank_to_null(c).alias(name)
    if name in BOOLEAN_FIELDS:
        return c.cast("boolean").alias(name)
    return c.alias(name)


def type_laps(docs: DataFrame, keep: tuple[str, ...] = (), complete: bool = True) -> DataFrame:
    """Type every lap field: NaN and "" become NULL, text numbers and dates are parsed.

    With ``complete``, fields absent from the input are added as NULL so that
    later steps can rely on the full lap layout; otherwise only the present
    fields are kept.  ``keep`` names extra columns carried in front.  Some sources
    add a ``Distance`` to the lap layout; it is kept.
    """
    present = set(docs.columns)
    cols = [F.col(k) for k in keep]
    cols.append(F.col("RaceId").cast("bigint").alias("RaceId"))
    for name in LAP_FIELDS:
        if name in present:
            cols.append(typed_lap_column(docs, name))
        elif complete:
            cols.append(F.lit(None).cast(typed_field_type(name)).alias(name))
    if "Distance" in present:
        cols.append(null_if_nan(F.col("Distance").cast("double")).alias("Distance"))
    return docs.select(*cols)


def load_lap_store(docs: DataFrame) -> DataFrame:
    """Every stored document (copies included) as a typed lap row without the store id."""
    return type_laps(docs)


def write_documents(laps: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Insert-only append to the store; nothing is updated or merged."""
    laps.write.mode("append").format(fmt).save(path)


# Lap fields that timing sources deliver as durations (day-time intervals).
DURATION_FIELDS = [
    "LapTime", "PitOutTime", "PitInTime", "Sector1Time", "Sector2Time", "Sector3Time",
    "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime", "LapStartTime",
]


def normalize_times(
    df: DataFrame, duration_cols: list[str] | None = None, timestamp_cols: list[str] | None = None
) -> DataFrame:
    """Prepare laps for the topic: durations to float seconds, timestamps to text; absent columns skipped.

    The session clock ``Time`` is sent as its text form and is not converted.
    """
    durations = [c for c in (DURATION_FIELDS if duration_cols is None else duration_cols) if c in df.columns]
    stamps = [c for c in (TIMESTAMP_FIELDS if timestamp_cols is None else timestamp_cols) if c in df.columns]
    dtypes = dict(df.dtypes)
    changes = {}
    for c in durations:
        if dtypes[c].startswith("interval"):
            changes[c] = interval_to_seconds(F.col(c))
    for c in stamps:
        if dtypes[c].startswith("timestamp"):
            changes[c] = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return df.withColumns(changes) if changes else df

"""Lap record layout shared by the store, the topic and every operator."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 31 lap fields in the order the timing feed sends them.
LAP_FIELDS = [
    "Time", "Driver", "DriverNumber", "LapTime", "LapNumber", "Stint",
    "PitOutTime", "PitInTime", "Sector1Time", "Sector2Time", "Sector3Time",
    "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime",
    "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST", "IsPersonalBest", "Compound",
    "TyreLife", "FreshTyre", "Team", "LapStartTime", "LapStartDate",
    "TrackStatus", "Position", "Deleted", "DeletedReason", "Generated",
    "IsAccurate",
]

STRING_FIELDS = ["Time", "Driver", "DriverNumber", "Compound", "Team", "TrackStatus", "DeletedReason"]
BOOLEAN_FIELDS = ["IsPersonalBest", "FreshTyre", "Deleted", "Generated", "IsAccurate"]
# Numeric lap fields; in the store three of them arrive as text.
DOUBLE_FIELDS = [
    "LapTime", "LapNumber", "Stint", "PitOutTime", "PitInTime",
    "Sector1Time", "Sector2Time", "Sector3Time",
    "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime",
    "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST", "TyreLife", "LapStartTime", "Position",
]
TEXT_NUMBER_FIELDS = ["Sector1SessionTime", "SpeedI1", "SpeedFL"]
TIMESTAMP_FIELDS = ["LapStartDate"]

PIT_FIELDS = ["PitOutTime", "PitInTime"]
# Columns filled with the race median / most frequent value by the imputation step.
MEDIAN_FIELDS = [c for c in DOUBLE_FIELDS if c not in PIT_FIELDS]
MODE_FIELDS = ["Compound", "TrackStatus", "Team"]

LAP_KEY = ["RaceId", "Driver", "LapNumber"]
STINT_KEY = ["RaceId", "Driver", "Stint"]


def typed_field_type(name: str):
    if name in STRING_FIELDS:
        return StringType()
    if name in BOOLEAN_FIELDS:
        return BooleanType()
    if name in TIMESTAMP_FIELDS:
        return TimestampNTZType()
    return DoubleType()


def raw_field_type(name: str):
    if name in TEXT_NUMBER_FIELDS or name in TIMESTAMP_FIELDS:
        return StringType()
    return typed_field_type(name)


# The insert-only lap store: one document per stored lap.
LAP_DOCUMENT_SCHEMA = StructType(
    [StructField("doc_id", StringType()), StructField("RaceId", LongType())]
    + [StructField(f, raw_field_type(f)) for f in LAP_FIELDS]
)

# A typed lap row, as every analysis operator sees it.
TYPED_LAP_SCHEMA = StructType(
    [StructField("RaceId", LongType())] + [StructField(f, typed_field_type(f)) for f in LAP_FIELDS]
)

# Broker columns of the telemetry topic.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

TYPED_LAP_COLUMNS = [f.name for f in TYPED_LAP_SCHEMA.fields]

"""Column expressions shared by the operators (all JVM-side built-ins)."""

from pitlane.functions.columns import (
    blank_to_null,
    interval_to_seconds,
    null_if_nan,
    parse_lap_timestamp,
    parse_session_clock,
    sample_std_of,
    text_to_double,
)

__all__ = [
    "blank_to_null",
    "interval_to_seconds",
    "null_if_nan",
    "parse_lap_timestamp",
    "parse_session_clock",
    "sample_std_of",
    "text_to_double",
]

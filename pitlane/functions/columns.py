"""Scalar column expressions: typing, parsing and row-wise statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lap timestamps: `YYYY-MM-DD HH:MM:SS` with an optional fraction of up to six digits.
_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"
# Decimal numbers, with an exponent or without.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Session clock text such as `0 days 01:23:45.678000`.
_CLOCK_PATTERN = r"^(\d+) days (\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$"


def null_if_nan(c: Column) -> Column:
    """NaN becomes SQL NULL; other values pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def text_to_double(c: Column) -> Column:
    """Text that is a decimal number to DOUBLE; "", "n/a", NaN, "inf", "12d" and other text give NULL.

    So do numbers too large for a DOUBLE.
    """
    number = F.when(c.rlike(_NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_json_object(df: DataFrame, text: Column, fields: str, name: str) -> DataFrame:
    """``df`` with a struct ``name`` of the ``fields`` of the JSON object in ``text``; NULL if it isn't one whole object.

    Of a repeated field name the last value counts, and a bare NaN is a number. The JSON parser ignores what
    follows the first value. So the text is parsed as the first of two array elements: the second holds the
    text's own hash, which no text can bring along. A generator binds the result, so that each text is
    parsed once however many fields are read.
    """
    end = F.xxhash64(text)
    pair = F.concat(F.lit("["), text, F.lit(',{"_end":'), end.cast("string"), F.lit("}]"))
    parsed = F.from_json(pair, f"array<struct<{fields}, _end: bigint>>", {"allowSingleQuotes": "false"})
    whole = (F.size(name) == 2) & (F.get(name, F.lit(1))["_end"] == end)
    return df.select("*", F.explode(F.array(parsed)).alias(name)).withColumn(name, F.when(whole, F.get(name, F.lit(0))))


def blank_to_null(c: Column) -> Column:
    """Empty text becomes NULL; any other text is kept exactly."""
    return F.when(c != F.lit(""), c)


def parse_lap_timestamp(c: Column) -> Column:
    """`YYYY-MM-DD HH:MM:SS[.ffffff]` to TIMESTAMP_NTZ; anything else, or an invalid date, is NULL.

    Built from the parts so that the session time zone never shifts the value.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(c, _TS_PATTERN, i)

    return F.when(
        c.rlike(_TS_PATTERN),
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
            part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(16,6)"),
        ),
    )


def parse_session_clock(c: Column) -> Column:
    """`D days HH:MM:SS[.ffffff]` to seconds; NULL when empty or in another form."""
    def part(i: int) -> Column:
        return F.regexp_extract(c, _CLOCK_PATTERN, i)

    seconds = (
        part(1).cast("double") * 86400.0
        + part(2).cast("double") * 3600.0
        + part(3).cast("double") * 60.0
        + part(4).cast("double")
    )
    return F.when(c.rlike(_CLOCK_PATTERN), seconds)


def sample_std_of(*cols: Column) -> Column:
    """Row-wise sample standard deviation of the non-null values; NULL below two values."""
    present = [F.when(c.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)) for c in cols]
    n = present[0]
    for p in present[1:]:
        n = n + p
    total = F.coalesce(cols[0], F.lit(0.0))
    for c in cols[1:]:
        total = total + F.coalesce(c, F.lit(0.0))
    mean = total / n
    sq = F.coalesce((cols[0] - mean) * (cols[0] - mean), F.lit(0.0))
    for c in cols[1:]:
        sq = sq + F.coalesce((c - mean) * (c - mean), F.lit(0.0))
    return F.when(n >= 2, F.sqrt(sq / (n - 1)))


def interval_to_seconds(c: Column) -> Column:
    """A day-time interval as float seconds (fraction kept); NULL stays NULL."""
    return c.cast("decimal(18,6)").cast("double")


def utc_micros(c: Column) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ read as UTC, whatever the session's time zone."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return ((c - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")

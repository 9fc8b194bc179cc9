"""Reading the project's tables from a folder of Parquet files (or any format)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.columns import null_if_nan
from pitlane.schema import LAP_DOCUMENT_SCHEMA, MESSAGE_SCHEMA

# Largest dimension we agree to broadcast; the fixed dimensions hold a few dozen rows.
DIMENSION_ROW_LIMIT = 100_000


FILE_FORMATS = ("parquet", "json", "orc", "csv", "avro")


def read_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema=None, options: dict | None = None
) -> DataFrame:
    """One table: ``{root}/{name}.parquet`` (or ``{root}/{name}`` for other file formats).

    Other formats (a document-store or broker connector) are read from their
    ``options`` alone, e.g. connection, database and collection.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    if fmt not in FILE_FORMATS:
        return reader.load()
    suffix = f".{fmt}" if fmt == "parquet" else ""
    return reader.load(f"{root.rstrip('/')}/{name}{suffix}")


def read_if_there(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """A stored table; None if nothing was written yet."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_lap_documents(
    spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The lap store with its declared schema (no inference on the large table)."""
    return read_table(spark, root, "lap_documents", fmt, LAP_DOCUMENT_SCHEMA, options)


def read_lap_messages(
    spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The telemetry topic with the broker's columns; for ``fmt="kafka"`` pass the broker options
    (``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets``...)."""
    if fmt == "kafka":
        return spark.read.format("kafka").options(**(options or {})).load()
    return read_table(spark, root, "lap_messages", fmt, MESSAGE_SCHEMA, options)


def read_races(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "races")


def read_lap_distances(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lap_distances")


def read_race_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "race_results")


def read_weather_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_responses")


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension only after checking its size; larger ones stay shuffle-joined."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def read_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Circuit dimension; NaN ratings and coordinates are read as NULL."""
    df = read_table(spark, root, "circuits")
    return bounded_broadcast(df).select(
        "circuit",
        null_if_nan(F.col("lat")).alias("lat"),
        null_if_nan(F.col("lon")).alias("lon"),
        null_if_nan(F.col("weather_sensitivity")).alias("weather_sensitivity"),
    )


def read_teams(spark: SparkSession, root: str) -> DataFrame:
    return bounded_broadcast(read_table(spark, root, "teams")).select("Team", "TeamPerformance", "colour")


def read_drivers(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "drivers")
    return bounded_broadcast(df).select(
        "Driver", "DriverNumber", "Team",
        null_if_nan(F.col("DriverPerformance").cast("double")).alias("DriverPerformance"),
    )

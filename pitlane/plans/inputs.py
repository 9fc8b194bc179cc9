"""Loading the inputs a job needs from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators.cleaning import distinct_laps, impute_race_medians
from pitlane.operators.ratings import assign_team, attach_ratings
from pitlane.operators.stints import lap_degradation_rate
from pitlane.schema import LAP_KEY
from pitlane.session import materialize
from pitlane.sources import tables
from pitlane.sources.topic import decode_lap_messages


def store(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_lap_documents(spark, root)


def laps(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct typed laps, built lazily, for jobs that read them once.

    Naming the lap fields a job uses keeps the store scan to those columns.
    """
    return distinct_laps(store(spark, root), list(columns) if columns else None)


# Lap fields the race projection and the tyre models read.
RACE_FIELDS = (
    "LapTime", "Stint", "PitInTime", "TyreLife", "Compound", "Team", "Sector1Time", "Sector2Time", "Sector3Time",
)


def topic_laps(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct typed laps from all messages on the topic: of redelivered copies, the first one sent."""
    decoded = decode_lap_messages(tables.read_lap_messages(spark, root)).dropna(subset=LAP_KEY)
    return distinct_laps(decoded, columns or None, order=("offset", "partition"))


def shared_laps(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct typed laps written once, for jobs that read them in several branches."""
    return materialize(laps(spark, root, *columns), "distinct_laps")


def imputed_laps(spark: SparkSession, root: str, *columns: str, laps: DataFrame | None = None) -> DataFrame:
    """Distinct laps with race medians and modes filled in (pit times left as they are).

    With ``columns``, only those fields are carried and filled. ``laps`` are distinct laps from another
    source than the folder's lap store.
    """
    if laps is None:
        return impute_race_medians(shared_laps(spark, root, *columns))
    return impute_race_medians(materialize(laps.select(*dict.fromkeys([*LAP_KEY, *columns])) if columns else laps, "distinct_laps"))


def enrich(imputed: DataFrame, drivers: DataFrame, teams: DataFrame, initial: float | None = None) -> DataFrame:
    """Imputed laps with degradation rate, roster team and ratings: the cleaned lap table."""
    rated = lap_degradation_rate(imputed, initial=initial)
    return attach_ratings(assign_team(rated, drivers), drivers, teams)


def cleaned_laps(
    spark: SparkSession, root: str, initial: float | None = None, columns=RACE_FIELDS, laps: DataFrame | None = None
) -> DataFrame:
    """The cleaned lap table, written once per job, from the lap store or from the distinct ``laps`` given.

    Only the distinct laps and the result are written: the per-race fills,
    per-stint slopes and per-compound rates in between are small aggregates,
    cheaper to recompute inside the plan than to write a full lap table.
    """
    imputed = imputed_laps(spark, root, *(columns or () if laps is None else ()), laps=laps)
    drivers = tables.read_drivers(spark, root)
    teams = tables.read_teams(spark, root)
    return materialize(enrich(imputed, drivers, teams, initial), "cleaned_laps")

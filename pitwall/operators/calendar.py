"""Which calendar events are races to ingest, and which are left out."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import race_key

# The only weekend format whose main race is ingested; compared exactly, so
# other case or a trailing space does not match.
INGESTED_FORMAT = "conventional"
RACE_SESSION = "R"


def is_ingested_event() -> F.Column:
    return (F.col("event_format") == F.lit(INGESTED_FORMAT)) & F.col("round").isNotNull()


def race_calendar(calendar: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Conventional events with a round, in the chosen seasons, with their storage key.

    Coming events are included; ``seasons=None`` keeps every year.
    """
    kept = calendar.where(is_ingested_event())
    if seasons is not None:
        kept = kept.where(F.col("year").isin([int(y) for y in seasons]))
    return kept.select(
        "event_id", "series", "year", "round", "event_name",
        race_key(F.col("year"), F.col("round"), F.col("event_name")).alias("race_key"),
    )


def calendar_exclusions(calendar: DataFrame) -> DataFrame:
    """Calendar events that are not ingested, with the reason: no round, or another format."""
    return calendar.where(~is_ingested_event()).select(
        "event_id",
        "event_format",
        F.when(F.col("round").isNull(), F.lit("no_round")).otherwise(F.lit("format")).alias("reason"),
    )


def stored_ids_frame(spark: SparkSession, stored: Iterable[int] | DataFrame) -> DataFrame:
    """A one-column frame of stored event ids from a frame or a collection of ids."""
    if isinstance(stored, DataFrame):
        return stored.select(F.col("event_id").cast("bigint").alias("event_id"))
    schema = T.StructType([T.StructField("event_id", T.LongType())])
    return spark.createDataFrame([(int(e),) for e in stored], schema)


def pending_races(calendar: DataFrame, stored: DataFrame) -> DataFrame:
    """Races of the calendar whose event id is not among the stored ones.

    Matching is by event id only, so a race stored under an older name is not
    pending again.
    """
    return (race_calendar(calendar)
            .join(stored.select("event_id").distinct(), "event_id", "left_anti")
            .select("event_id", "race_key"))

"""Clean race laps and validation reports over the raw lap feed.

The raw feed repeats rows, re-sends corrected laps days later, mixes NaN and
null, and holds laps of drivers missing from the entry list. ``race_laps`` is
the single place where that is resolved; every lap-based report starts there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null
from pitwall.operators.calendar import RACE_SESSION, race_calendar

RACE_LAP_COLUMNS = ["event_id", "driver_id", "lap_number", "compound", "lap_time_ms",
                    "position", "pit_in", "recorded_at"]

# Order that picks one version of a lap: the latest arrival wins; versions
# still tied take the greatest lap time, then position, then the greatest
# values of the remaining columns in table order (nulls lowest).
_VERSION_TIE_BREAK = ["session", "car_number", "driver_code", "stint", "compound", "tyre_life",
                      "pit_in", "pit_out", "track_status", "deleted"]


def race_session_laps(laps: DataFrame, calendar: DataFrame, session: str = RACE_SESSION) -> DataFrame:
    """Raw laps of one session of ingested events, repeats and versions included."""
    races = race_calendar(calendar).select("event_id")
    return laps.where(F.col("session") == session).join(races, "event_id", "left_semi")


def entered_race_drivers(entrants: DataFrame, session: str = RACE_SESSION) -> DataFrame:
    """Distinct (event_id, driver_id) entered in a session of that name."""
    return (entrants.where(F.col("session") == session)
            .select("event_id", "driver_id").distinct())


def race_laps(laps: DataFrame, calendar: DataFrame, entrants: DataFrame) -> DataFrame:
    """One clean row per (event_id, driver_id, lap_number) of entered drivers in ingested races."""
    return session_laps(laps, calendar, entrants).select(*RACE_LAP_COLUMNS)


def session_laps(laps: DataFrame, calendar: DataFrame, entrants: DataFrame, session: str = RACE_SESSION) -> DataFrame:
    """One row with all columns per (event_id, driver_id, lap_number) of entered drivers in one session."""
    candidates = (race_session_laps(laps, calendar, session)
                  .join(entered_race_drivers(entrants, session), ["event_id", "driver_id"], "left_semi"))
    return latest_versions(candidates).withColumn("lap_number", F.col("lap_number").cast("int"))


def version_order() -> list[Column]:
    """The valid one of several versions of a lap comes first."""
    return [F.col("recorded_at").desc(), F.col("lap_time_ms").desc_nulls_last(), F.col("position").desc_nulls_last(),
            *[F.col(c).desc_nulls_last() for c in _VERSION_TIE_BREAK]]


def latest_versions(laps: DataFrame) -> DataFrame:
    """The valid version of every lap of one session per event; laps without a number are left out.

    Laps are shuffled once, by race and driver. The choice of a lap's version
    and all that follows per driver and race (stints, compound runs, pit stops)
    then finds its rows together. Such a group is one driver's laps of one race
    with their copies, so it stays small however busy the driver is. Choosing
    again among chosen and further versions gives the same as choosing among all.
    """
    candidates = (laps.withColumn("lap_number", nan_to_null(F.col("lap_number")))
                  .withColumn("position", nan_to_null(F.col("position")))
                  .where(F.col("lap_number").isNotNull())
                  .repartition("event_id", "driver_id"))
    version = Window.partitionBy("event_id", "driver_id", "lap_number").orderBy(*version_order())
    return candidates.withColumn("_version", F.row_number().over(version)).where(F.col("_version") == 1).drop("_version")


def lap_history(laps: DataFrame) -> DataFrame:
    """Every version of every lap of all sessions, with the time span in which it was the current one.

    ``valid_to`` is null for the latest version. Of rows that arrived at the
    same moment, the valid one counts. NaN becomes null.
    """
    lap = ["event_id", "session", "driver_id", "lap_number"]
    candidates = (laps.withColumns({name: nan_to_null(F.col(name)) for name in ("lap_number", "position")})
                  .where(F.col("lap_number").isNotNull()).repartition("event_id", "driver_id"))
    first = F.row_number().over(Window.partitionBy(*lap, "recorded_at").orderBy(*version_order()))
    in_time = Window.partitionBy(*lap).orderBy("recorded_at")
    versions = (candidates.withColumn("_choice", first).where("_choice = 1")
                .withColumns({"version": F.row_number().over(in_time), "valid_to": F.lead("recorded_at").over(in_time)}))
    return versions.select(
        "event_id", "session", "driver_id", F.col("lap_number").cast("int").alias("lap_number"), "version", "car_number",
        "driver_code", nan_to_null(F.col("stint")).alias("stint"), "compound", nan_to_null(F.col("tyre_life")).alias("tyre_life"),
        "lap_time_ms", "position", "pit_in", "pit_out", "track_status", "deleted", F.col("recorded_at").alias("valid_from"), "valid_to")


def laps_known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The lap table as it was known at ``moment``: the version of each lap that was current then."""
    return history.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))


def non_entrant_laps(laps: DataFrame, calendar: DataFrame, entrants: DataFrame) -> DataFrame:
    """Race laps of drivers absent from the race's entrant list, counted as stored."""
    return (race_session_laps(laps, calendar)
            .join(entered_race_drivers(entrants), ["event_id", "driver_id"], "left_anti")
            .groupBy("event_id", "driver_id").agg(F.count(F.lit(1)).alias("rows")))


def non_starters(entrants: DataFrame, calendar: DataFrame, clean_laps: DataFrame) -> DataFrame:
    """Drivers entered in a race that has laps, who set no race lap themselves.

    Races with laps are derived from the drivers with laps, so the clean laps
    are computed once.
    """
    drivers_with_laps = clean_laps.select("event_id", "driver_id").distinct()
    races_with_laps = drivers_with_laps.select("event_id").distinct()
    entered = (entrants.where(F.col("session") == RACE_SESSION)
               .join(race_calendar(calendar).select("event_id"), "event_id", "left_semi")
               .join(races_with_laps, "event_id", "left_semi")
               .groupBy("event_id", "driver_id")
               .agg(F.max("car_number").alias("car_number"), F.max("team").alias("team")))
    return entered.join(drivers_with_laps, ["event_id", "driver_id"], "left_anti")


def late_lap_corrections(laps: DataFrame, calendar: DataFrame, lag: str = "1 day") -> DataFrame:
    """Races that received lap rows more than ``lag`` after the race start.

    Such rows make stints stored at race time stale.
    """
    dates = race_calendar(calendar).select("event_id").join(
        calendar.select("event_id", "event_date"), "event_id")
    rows = race_session_laps(laps, calendar).join(dates, "event_id")
    late = F.col("recorded_at") > F.col("event_date") + F.expr(f"INTERVAL {lag}")
    lap_key = F.when(late & F.col("lap_number").isNotNull() & ~F.isnan("lap_number"),
                     F.struct("driver_id", "lap_number"))
    return (rows.groupBy("event_id")
            .agg(F.count(F.when(late, F.lit(1))).alias("late_rows"),
                 F.count_distinct(lap_key).alias("late_laps"),
                 F.max("recorded_at").alias("last_recorded_at"))
            .where(F.col("late_rows") > 0))


def lap_quality_report(laps: DataFrame) -> DataFrame:
    """Per event and session: raw, distinct, corrected and incomplete lap rows.

    NaN counts as null everywhere, so rows that differ only in that are the
    same. One shuffle by session and driver serves both the distinct rows with
    their multiplicity and the lap keys; sessions are summed up last.
    """
    same = [nan_to_null(F.col(name)).alias(name) if kind == "double" else F.col(name) for name, kind in laps.dtypes]
    distinct_rows = (laps.select(*same).repartition("event_id", "session", "driver_id")
                     .groupBy(*laps.columns).agg(F.count(F.lit(1)).alias("_copies")))
    per_key = (distinct_rows
               .withColumn("_lap", F.col("lap_number"))
               .groupBy("event_id", "session", "driver_id", "_lap")
               .agg(F.sum("_copies").alias("raw_rows"),
                    F.count(F.lit(1)).alias("distinct_rows"),
                    F.sum(F.when(F.col("compound").isNull(), F.col("_copies")).otherwise(0)).alias("null_compound"),
                    F.sum(F.when(F.col("lap_time_ms").isNull(), F.col("_copies")).otherwise(0)).alias("null_lap_time"),
                    F.sum(F.when(F.col("position").isNull(), F.col("_copies")).otherwise(0))
                    .alias("missing_position")))
    has_lap = F.col("_lap").isNotNull()
    return (per_key.groupBy("event_id", "session")
            .agg(F.sum("raw_rows").alias("raw_rows"),
                 F.sum("distinct_rows").alias("distinct_rows"),
                 F.count(F.when(has_lap, F.lit(1))).alias("lap_keys"),
                 F.count(F.when(has_lap & (F.col("distinct_rows") > 1), F.lit(1))).alias("corrected_keys"),
                 F.sum(F.when(~has_lap, F.col("raw_rows")).otherwise(0)).alias("null_lap_number"),
                 F.sum("null_compound").alias("null_compound"),
                 F.sum("null_lap_time").alias("null_lap_time"),
                 F.sum("missing_position").alias("missing_position")))

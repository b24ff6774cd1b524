"""Incremental ingest of stints into the stint store, refresh after late corrections,
hand-keyed sheet ingest, and reading the store back with a file report.

Every job is safe to rerun: a race is written whole and then committed, so a
stopped run leaves nothing visible and the next run redoes exactly the races
that are not committed.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import calendar as cal
from pitwall.operators import laps as lap_ops
from pitwall.operators import manual
from pitwall.operators import reports as rep
from pitwall.operators import stints as st
from pitwall.schemas import STINT_COLUMNS
from pitwall.session import new_work_dir, shared_root
from pitwall.sources import versions
from pitwall.sources.stint_store import StintStore
from pitwall.sources.tables import RaceTables

log = logging.getLogger(__name__)

WRITTEN = "_written"


@dataclass
class IngestReport:
    """What one ingest run did: the races it committed, with their row counts."""

    store: StintStore
    written: DataFrame


def ingest(spark: SparkSession, root: str, store_path: str,
           seasons: Iterable[int] | None = None) -> IngestReport:
    """Store the stints of every race of the calendar that the store has not committed.

    The laps are reduced to the pending races before any shuffle. A race
    without stints writes nothing and is not committed, so it is looked at
    again on the next run.
    """
    t = RaceTables(spark, root)
    store = StintStore(spark, store_path)
    calendar = t.calendar
    committed = store.committed_races()
    pending = cal.race_calendar(calendar, seasons).select("event_id").join(committed, "event_id", "left_anti")
    laps = t.laps.join(pending, "event_id", "left_semi")
    stints = st.stint_summary(lap_ops.race_laps(laps, calendar, t.entrants), calendar)
    written = store.write_races(stints)
    if not written.isEmpty():
        write_audit(store, calendar)
    return IngestReport(store, written)


def write_audit(store: StintStore, calendar: DataFrame) -> None:
    """Record stored rows per race, season and in total, from the commit log: one row per
    race is read, not the stored stints."""
    per_race = (store.current_versions().where(F.col("rows") > 0)
                .join(calendar.select("event_id", "year"), "event_id")
                .select("year", "event_id", F.col("rows").alias("stints")))
    store.write_audit(rep.roll_up_counts(per_race))


def ingest_stints(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Whole ingest job into a store (a fresh one when not given); returns the stored stints."""
    report = ingest(spark, root, store_path or new_work_dir(spark, "stint-store"))
    return report.store.read()


def resume_ingest(spark: SparkSession, root: str, store_path: str) -> DataFrame:
    """Restart an ingest that stopped part way: uncommitted races are written whole;
    committed races are left as they are. ``races_written`` lists what was redone;
    when nothing was, no file is written. Returns the store read back."""
    report = ingest(spark, root, store_path)
    if not report.written.isEmpty():
        versions.write_version(report.written, os.path.join(store_path, WRITTEN))
    log.info("races written: %d, stints: %d", *report.written.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first())
    return report.store.read()


def races_written(spark: SparkSession, store_path: str) -> DataFrame:
    """``event_id, rows`` of the races written by the latest resumed ingest that had any to write."""
    return versions.read_current(spark, os.path.join(store_path, WRITTEN))


def touched_races(laps: DataFrame, calendar: DataFrame, since) -> DataFrame:
    """Races with any race-session lap row recorded after ``since``."""
    return (laps.where((F.col("session") == cal.RACE_SESSION) & (F.col("recorded_at") > F.lit(since)))
            .select("event_id").distinct()
            .join(cal.race_calendar(calendar).select("event_id"), "event_id", "left_semi"))


def refresh_corrected_races(spark: SparkSession, root: str, store_path: str, since) -> DataFrame:
    """Replace the stored stints of races that received lap rows after ``since``.

    Touched races are recomputed from all their laps and committed as a new
    version, whole; a touched race that now has no stints is removed; races
    that were absent are inserted; other races stay as they are. Returns the
    stored stints with ``refreshed`` marking rows of touched races.
    """
    shared_root(spark)
    t = RaceTables(spark, root)
    store = StintStore(spark, store_path)
    touched = touched_races(t.laps, t.calendar, since).checkpoint(eager=True)
    laps = t.laps.join(touched, "event_id", "left_semi")
    stints = st.stint_summary(lap_ops.race_laps(laps, t.calendar, t.entrants), t.calendar)
    store.write_races(stints, replace=touched)
    write_audit(store, t.calendar)
    marked = touched.withColumn("refreshed", F.lit(True))
    return (store.read().join(marked, "event_id", "left")
            .select(*[c for c in STINT_COLUMNS if c not in ("year", "round", "event_name")],
                    F.coalesce("refreshed", F.lit(False)).alias("refreshed")))


def ingest_manual_sheets(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Parse hand-keyed sheets into stints of accepted races and store them like feed stints.

    Rejected races and their reasons are written beside the store in
    ``_quarantine``. Returns the stored manual stints.
    """
    t = RaceTables(spark, root)
    path = store_path or new_work_dir(spark, "manual-store")
    store = StintStore(spark, path)
    versions.write_version(manual.quarantine_races(t.timing_sheets, t.calendar), os.path.join(path, "_quarantine"))
    names = cal.race_calendar(t.calendar).select("event_id", "year", "round", "event_name")
    pending = names.select("event_id").join(store.committed_races(), "event_id", "left_anti")
    stints = (manual.manual_stints(t.timing_sheets, t.calendar).join(pending, "event_id", "left_semi")
              .join(names, "event_id"))
    store.write_races(stints)
    return store.read().select("event_id", "driver_id", "compound", "stint_start_lap", "stint_end_lap",
                               "stint_length", "avg_lap_time", "start_position", "end_position")


def load_stored_stints(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Read every file of a stint store, skipping unreadable ones, and report each file.

    Without ``store_path`` the tables are ingested into a fresh store first.
    """
    path = store_path or new_work_dir(spark, "stint-store")
    if store_path is None:
        ingest(spark, root, path)
    return StintStore(spark, path).file_report()

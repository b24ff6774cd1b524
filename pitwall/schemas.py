"""Declared schemas of the landed timing tables and of the stored stint table.

Reading with a declared schema avoids schema inference over many files and
makes type drift in one file an error instead of a silent widening.
"""

from __future__ import annotations

from pyspark.sql import types as T

DRIVERS = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("driver_code", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
])

CALENDAR = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("series", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_format", T.StringType()),
    T.StructField("circuit", T.StringType()),
    T.StructField("event_date", T.TimestampType()),
    T.StructField("timing_source", T.StringType()),
])

ENTRANTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("session", T.StringType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("car_number", T.StringType()),
    T.StructField("driver_code", T.StringType()),
    T.StructField("team", T.StringType()),
])

LAPS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("session", T.StringType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("car_number", T.StringType()),
    T.StructField("driver_code", T.StringType()),
    T.StructField("lap_number", T.DoubleType()),
    T.StructField("stint", T.DoubleType()),
    T.StructField("compound", T.StringType()),
    T.StructField("tyre_life", T.DoubleType()),
    T.StructField("lap_time_ms", T.LongType()),
    T.StructField("position", T.DoubleType()),
    T.StructField("pit_in", T.BooleanType()),
    T.StructField("pit_out", T.BooleanType()),
    T.StructField("track_status", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("recorded_at", T.TimestampType()),
])

TIMING_SHEETS = T.StructType([
    T.StructField("sheet_row_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("session", T.StringType()),
    T.StructField("car_number", T.StringType()),
    T.StructField("driver_ref", T.StringType()),
    T.StructField("lap", T.StringType()),
    T.StructField("lap_time", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("compound", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("scanned_at", T.TimestampType()),
])

ENTRY_LISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("race_name", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("driver_ids", T.ArrayType(T.LongType())),
])

TABLES = {
    "drivers": DRIVERS,
    "calendar": CALENDAR,
    "entrants": ENTRANTS,
    "laps": LAPS,
    "timing_sheets": TIMING_SHEETS,
    "entry_lists": ENTRY_LISTS,
}

# One row per race, driver and tyre compound, as produced by stint_summary and
# kept in the stint store.
STINTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("compound", T.StringType()),
    T.StructField("stint_start_lap", T.IntegerType()),
    T.StructField("stint_end_lap", T.IntegerType()),
    T.StructField("stint_length", T.LongType()),
    T.StructField("avg_lap_time", T.DoubleType()),
    T.StructField("start_position", T.DoubleType()),
    T.StructField("end_position", T.DoubleType()),
])

STINT_COLUMNS = [f.name for f in STINTS.fields]

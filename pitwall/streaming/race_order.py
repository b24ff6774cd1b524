"""The order of every race while its laps arrive.

Each driver of a race has a state of their own: the valid version of every lap
received so far. A batch only wakes the drivers it brings laps of, and their
last lap and race time are merged into the order of their race. Late rows and
corrections change the state like any others, repeated rows change nothing. A
timer can close the state of drivers without news, so that it does not grow
with every race ever run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.functions.columns import nan_to_null
from pitwall.operators.laps import entered_race_drivers, race_session_laps
from pitwall.operators.race_clock import race_order
from pitwall.session import new_work_dir, shared_root
from pitwall.sources.stint_store import GroupedStore
from pitwall.sources.tables import RaceTables, stream_table

STATE = "laps array<int>, recorded array<long>, times array<long>, closed boolean"
CROSSING = "event_id long, driver_id long, last_lap int, elapsed_ms long"
RACE_ORDER = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("driver_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("last_lap", T.IntegerType()), T.StructField("elapsed_ms", T.LongType()),
    T.StructField("laps_down", T.IntegerType()), T.StructField("gap_ms", T.LongType())])
NO_TIME = -(1 << 63)  # lower than any lap time, as a version without one gives way


def race_time(times: list[int], last_lap: int) -> int | None:
    """The sum of a driver's lap times up to ``last_lap``, with the lower median in place of lost ones."""
    known = sorted(t for t in times if t != NO_TIME)
    return sum(known) + (last_lap - len(known)) * known[(len(known) - 1) // 2] if known else None


def current_crossings(laps: DataFrame, close_after_days: int | None = None) -> DataFrame:
    """Each driver's last lap and race time, again whenever a stream of ``laps`` brings rows of theirs.

    With ``close_after_days``, a driver is closed once the feed has moved on by
    that long since their latest row: their laps are forgotten, the last result
    stands and later rows are ignored. Time is that of the feed, not of the clock.
    """
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.update(([], [], [], True))
            return
        numbers, recorded, times, closed = state.get if state.exists else ([], [], [], False)
        if closed:
            return
        best = dict(zip(numbers, zip(recorded, times)))
        for frame in frames:
            for lap, *version in np.stack(frame["version"]).tolist():
                best[lap] = max(best.get(lap, (NO_TIME, NO_TIME)), tuple(version))
        recorded, times = map(list, zip(*best.values()))
        state.update((list(best), recorded, times, False))
        if close_after_days:
            state.setTimeoutTimestamp(max(max(recorded) // 1000, state.getCurrentWatermarkMs()) + 1)
        elapsed = race_time(times, max(best))
        yield pd.DataFrame({"event_id": [key[0]], "driver_id": [key[1]], "last_lap": [max(best)],
                            "elapsed_ms": pd.array([elapsed], "Int64")})

    # Every column is converted anew for each driver, which costs more than their few rows, so a lap is one value.
    # A lap that arrived at an unknown time counts, but its time does not.
    arrived = F.unix_micros("recorded_at")
    times = [F.coalesce(c, F.lit(NO_TIME)) for c in (arrived, F.when(arrived.isNotNull(), F.col("lap_time_ms")))]
    version = F.array(F.col("lap_number").cast("int").cast("long"), *times)
    columns = ["event_id", "driver_id", version.alias("version")]
    if close_after_days:
        laps = laps.withWatermark("recorded_at", f"{close_after_days} days")
        columns.append("recorded_at")
    rows = laps.select(*columns)
    timer = GroupStateTimeout.EventTimeTimeout if close_after_days else GroupStateTimeout.NoTimeout
    return rows.groupBy("event_id", "driver_id").applyInPandasWithState(update, CROSSING, STATE, "update", timer)


def live_race_order(spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None,
                    source_root: str | None = None, close_after_days: int | None = None) -> DataFrame:
    """Place, laps and gap of every driver in all races, after all laps that have arrived so far.

    Run it again with the same ``work_dir`` to take up new laps where it
    stopped. ``source_root`` is where the streamed laps land (the table folder
    when not given); calendar and entrants are read from ``root``.
    """
    shared_root(spark)
    work = work_dir or new_work_dir(spark, "live-race-order")
    tables, store = RaceTables(spark, root), GroupedStore(spark, os.path.join(work, "order"), RACE_ORDER)

    def merge(batch: DataFrame, batch_id: int) -> None:
        moved = batch.checkpoint()
        races = moved.select("event_id").distinct()
        others = store.read_events(races).select(*moved.columns).join(moved, ["event_id", "driver_id"], "left_anti")
        store.write_races(race_order(others.unionByName(moved)), replace=races)

    laps = stream_table(spark, source_root or root, "laps", max_files_per_trigger)
    racing = (race_session_laps(laps, tables.calendar).join(entered_race_drivers(tables.entrants), ["event_id", "driver_id"], "left_semi")
              .where(nan_to_null(F.col("lap_number")) >= 1))
    query = (current_crossings(racing, close_after_days).writeStream.foreachBatch(merge).outputMode("update")
             .option("checkpointLocation", os.path.join(work, "_checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read()

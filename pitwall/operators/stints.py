"""Tyre stints: per race, driver and compound, and true runs split at each change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import duration_seconds
from pitwall.operators.calendar import race_calendar
from pitwall.schemas import STINT_COLUMNS


def first_known(value: str, order: str) -> F.Column:
    """Value at the smallest ``order`` among rows where the value is known.

    Nulling the ordering key of unknown values makes ``min_by`` skip them, so
    the result does not depend on row order.
    """
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def last_known(value: str, order: str) -> F.Column:
    """Value at the largest ``order`` among rows where the value is known."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def _lap_aggregates(start: str, end: str, count: str, avg: str, first: str, last: str) -> list[F.Column]:
    return [
        F.min("lap_number").alias(start),
        F.max("lap_number").alias(end),
        F.count(F.lit(1)).alias(count),
        duration_seconds(F.avg("lap_time_ms")).alias(avg),
        first_known("position", "lap_number").alias(first),
        last_known("position", "lap_number").alias(last),
    ]


def stint_rows(clean_laps: DataFrame) -> DataFrame:
    """One row per (event_id, driver_id, compound) over clean race laps.

    Every lap on one compound forms one stint, even when the compound was run
    in several separate spells; laps without a compound are left out.
    Compounds compare exactly as stored.
    """
    return (clean_laps.where(F.col("compound").isNotNull())
            .groupBy("event_id", "driver_id", "compound")
            .agg(*_lap_aggregates("stint_start_lap", "stint_end_lap", "stint_length",
                                  "avg_lap_time", "start_position", "end_position")))


def stint_summary(clean_laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stints with the year, round and name of their race, in the stored column order."""
    races = race_calendar(calendar).select("event_id", "year", "round", "event_name")
    return stint_rows(clean_laps).join(races, "event_id").select(*STINT_COLUMNS)


def compound_runs(clean_laps: DataFrame) -> DataFrame:
    """Each unbroken run of laps on one compound per race and driver.

    Runs follow lap order among laps with a compound; a gap in lap numbers
    does not break a run, a change of compound does. SOFT, HARD, SOFT gives
    three runs. Run numbering is a running sum over each (event_id, driver_id)
    in lap order; such a window holds one driver's laps of one race.
    """
    by_lap = Window.partitionBy("event_id", "driver_id").orderBy("lap_number")
    changes = (clean_laps.where(F.col("compound").isNotNull())
               .withColumn("_change", F.when(
                   F.lag("compound").over(by_lap).eqNullSafe(F.col("compound")), 0).otherwise(1))
               .withColumn("run", F.sum("_change").over(by_lap).cast("int")))
    return (changes.groupBy("event_id", "driver_id", "run", "compound")
            .agg(*_lap_aggregates("start_lap", "end_lap", "laps", "avg_lap_time",
                                  "start_position", "end_position"))
            .select("event_id", "driver_id", "run", "compound", "start_lap", "end_lap", "laps",
                    "avg_lap_time", "start_position", "end_position"))


def strategy_mix(runs: DataFrame) -> DataFrame:
    """How many drivers of each race ran each sequence of compounds, e.g. SOFT-HARD-SOFT."""
    per_driver = (runs.groupBy("event_id", "driver_id")
                  .agg(F.array_sort(F.collect_list(F.struct("run", "compound"))).alias("_runs"))
                  .select("event_id",
                          F.array_join(F.transform("_runs", lambda r: r["compound"]), "-").alias("strategy"),
                          (F.size("_runs") - 1).alias("stops")))
    return (per_driver.groupBy("event_id", "strategy")
            .agg(F.first("stops").alias("stops"), F.count(F.lit(1)).alias("drivers"))
            .select("event_id", "strategy", F.col("stops").cast("int").alias("stops"), "drivers"))


def pit_stop_summary(clean_laps: DataFrame) -> DataFrame:
    """Per race and driver: laps, pit entries and compound changes.

    A compound run starts at each lap whose compound differs from the last
    known compound before it; laps without a compound neither start nor
    break a run. Counting run starts in the same window pass as the lap counts
    avoids a join back to the runs.
    """
    earlier = (Window.partitionBy("event_id", "driver_id").orderBy("lap_number")
               .rowsBetween(Window.unboundedPreceding, -1))
    previous = F.last("compound", ignorenulls=True).over(earlier)
    run_start = F.col("compound").isNotNull() & ~previous.eqNullSafe(F.col("compound"))
    flagged = clean_laps.withColumn("_run_start", F.when(run_start, 1).otherwise(0))
    return (flagged.groupBy("event_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps"),
                 F.count(F.when(F.col("pit_in"), F.lit(1))).alias("pit_entries"),
                 F.greatest(F.sum("_run_start") - 1, F.lit(0)).cast("bigint").alias("compound_changes")))


def race_results_lap_order(stints: DataFrame) -> DataFrame:
    """Race start and finish position per driver in lap order.

    The start is taken from the earliest-starting stint with a known start,
    the finish from the latest-ending stint with a known end; a compound
    reused later in the race can supply both.
    """
    return (stints.groupBy("event_id", "driver_id")
            .agg(first_known("start_position", "stint_start_lap").alias("start_position"),
                 last_known("end_position", "stint_end_lap").alias("end_position"),
                 F.sum("stint_length").alias("total_laps")))

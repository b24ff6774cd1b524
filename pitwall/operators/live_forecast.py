"""Forecast of the finishing order while a race is run.

After each lap, a driver is described by what has happened up to that lap and
by what was known before the race. Nothing later is used, not even through
totals: a lost lap time counts as the driver's mean lap so far. The model
learns how many places each driver still gains or loses from where they run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.features import LABEL
from pitwall.operators.model import ForestSettings, predict_seasons
from pitwall.operators.race_clock import latest_crossings, race_clock, race_order

RECENT_LAPS = 5
# Many rows describe one race, so small trees suffice.
SETTINGS = ForestSettings(num_trees=20, max_depth=8, rows_per_partition=100_000)

LAP = ["event_id", "driver_id", "lap_number"]
IN_RACE = ["lap_number", "laps_left", "drivers", "running_place", "place", "first_place", "gap", "recent_gap", "stops"]
BEFORE_RACE = ["qualifying_position", "mean_finish", "recent_finish"]
UNKNOWN = -1.0
SHARES = 4  # errors are reported for each quarter of a race


def described_laps(laps: DataFrame) -> DataFrame:
    """Every lap with its driver's race up to then, compared with all drivers who have ended the same lap.

    ``running_place`` orders them by race time; ``place`` is the one that the timing feed gave last.
    """
    driver = Window.partitionBy("event_id", "driver_id").orderBy("lap_number")
    so_far = driver.rowsBetween(Window.unboundedPreceding, 0)
    time = F.when(F.col("lap_number") >= 1, F.col("lap_time_ms"))
    same_lap = Window.partitionBy("event_id", "lap_number")
    behind = lambda name: F.col(name) - F.min(name).over(same_lap)
    return (laps.select(*LAP, F.last("position", ignorenulls=True).over(so_far).alias("place"),
                        F.first("position", ignorenulls=True).over(so_far).alias("first_place"),
                        F.count_if("pit_in").over(so_far).alias("stops"),
                        (F.avg(time).over(so_far) * F.col("lap_number")).alias("elapsed"),
                        F.avg(time).over(driver.rowsBetween(1 - RECENT_LAPS, 0)).alias("recent"))
            .withColumns({"gap": behind("elapsed"), "recent_gap": behind("recent"), "drivers": F.count("*").over(same_lap),
                          "running_place": F.row_number().over(same_lap.orderBy(F.asc_nulls_last("elapsed"), "driver_id"))})
            .drop("elapsed", "recent"))


def usual_laps(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """``event_id, year, usual_laps``: the mean length of the series' races on earlier dates."""
    earlier = Window.partitionBy("series").orderBy(F.unix_micros("event_date")).rangeBetween(Window.unboundedPreceding, -1)
    return (laps.groupBy("event_id").agg(F.max("lap_number").alias("length"))
            .join(calendar.select("event_id", "series", "year", "event_date"), "event_id")
            .select("event_id", "year", F.avg("length").over(earlier).alias("usual_laps")))


def forecast_rows(laps: DataFrame, calendar: DataFrame, known_before: DataFrame) -> DataFrame:
    """One row per lap with the ``features`` known at its end and the places still lost by the finish as label.

    Drivers without a lap from the first on have no finishing place.
    """
    finish = (race_order(latest_crossings(race_clock(laps)))
              .select("event_id", "driver_id", F.col("position").alias("finish")))
    feature = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(UNKNOWN))
    return (described_laps(laps).join(usual_laps(laps, calendar), "event_id")
            .join(known_before.select("event_id", "driver_id", *BEFORE_RACE), ["event_id", "driver_id"], "left")
            .join(finish, ["event_id", "driver_id"], "left")
            .withColumn("laps_left", F.col("usual_laps") - F.col("lap_number"))
            .select(*LAP, "year", "running_place", "finish", (F.col("finish") - F.col("running_place")).cast("double").alias(LABEL),
                    F.array(*map(feature, IN_RACE + BEFORE_RACE)).alias("features")))


def earlier_finishes(rows: DataFrame) -> DataFrame:
    """``season, best, worst``: the smallest and largest finishing place of all seasons before each one."""
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy("year").agg(F.min("finish").alias("least"), F.max("finish").alias("most"))
            .select(F.col("year").alias("season"), F.min("least").over(earlier).alias("best"), F.max("most").over(earlier).alias("worst")))


def in_race_forecast(rows: DataFrame, settings: ForestSettings | None = None) -> DataFrame:
    """Predicted finishing place and rank of every driver after each lap, from ``forecast_rows``.

    Each season is predicted by a forest fitted on all earlier ones, within the
    places that occurred there; seasons without an earlier finish are left out.
    """
    scored = predict_seasons(rows, settings or SETTINGS, LAP).join(earlier_finishes(rows), F.col("year") == F.col("season"))
    place = F.greatest("best", F.least("worst", F.col("running_place") + F.col("prediction")))
    order = Window.partitionBy("event_id", "lap_number").orderBy("predicted_finish", "driver_id")
    return (scored.withColumn("predicted_finish", place)
            .select(*LAP, "finish", "predicted_finish", F.row_number().over(order).alias("predicted_rank"), "year", "running_place"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean absolute error by season and quarter of the race run, beside that of the running order."""
    error = lambda name: F.avg(F.abs(F.col("finish") - F.col(name)))
    return (forecast.where("finish is not null").withColumn("quarter", quarter())
            .groupBy("year", "quarter").agg(F.count("*").alias("rows"), error("predicted_finish").alias("mae"),
                                            error("running_place").alias("running_order_mae")))


def quarter() -> Column:
    """Which quarter of its race a lap belongs to, from 1."""
    length = F.max("lap_number").over(Window.partitionBy("event_id"))
    return F.greatest(F.ceil(SHARES * F.col("lap_number") / length), F.lit(1)).cast("int")

"""Race, season and driver reports over clean laps, stints and race results."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import duration_seconds, report_line, result_tier


def _series_year(calendar: DataFrame) -> DataFrame:
    return calendar.select("event_id", "series", "year")


def compound_pace(clean_laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Race pace per series, season and compound: laps, drivers and mean lap time."""
    return (clean_laps.where(F.col("compound").isNotNull())
            .join(_series_year(calendar), "event_id")
            .groupBy("series", "year", "compound")
            .agg(F.count(F.lit(1)).alias("laps"),
                 F.count_distinct("driver_id").alias("drivers"),
                 F.count("lap_time_ms").alias("laps_timed"),
                 duration_seconds(F.avg("lap_time_ms")).alias("mean_lap_time")))


def fastest_laps(clean_laps: DataFrame) -> DataFrame:
    """The fastest lap of every race; ties to the smaller lap number, then driver id."""
    best = F.min(F.struct("lap_time_ms", "lap_number", "driver_id", "compound"))
    return (clean_laps.where(F.col("lap_time_ms").isNotNull())
            .groupBy("event_id").agg(best.alias("_best"))
            .select("event_id", "_best.driver_id", "_best.lap_number", "_best.lap_time_ms", "_best.compound"))


def driver_season_summary(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per driver and season: races, laps, wins, podiums, mean last position and places gained."""
    return (results.join(calendar.select("event_id", "year"), "event_id")
            .groupBy("driver_id", "year")
            .agg(F.count(F.lit(1)).alias("races"),
                 F.sum("total_laps").alias("laps"),
                 F.count(F.when(F.col("end_position") == 1, F.lit(1))).alias("wins"),
                 F.count(F.when(F.col("end_position") <= 3, F.lit(1))).alias("podiums"),
                 F.avg("end_position").alias("mean_end_position"),
                 (-F.sum("total_position_change")).alias("places_gained")))


def position_gain_leaders(season_summary: DataFrame, n: int = 10) -> DataFrame:
    """Per season, the n drivers who gained most places, ties by driver id."""
    order = Window.partitionBy("year").orderBy(F.col("places_gained").desc(), F.col("driver_id").asc())
    return (season_summary.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("year", "rank", "driver_id", "places_gained"))


def stint_length_profile(stints: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per series and compound: stint count, mean and longest stint length."""
    return (stints.join(calendar.select("event_id", "series"), "event_id")
            .groupBy("series", "compound")
            .agg(F.count(F.lit(1)).alias("stints"), F.avg("stint_length").alias("mean_length"),
                 F.max("stint_length").alias("max_length")))


def lap_leaders(clean_laps: DataFrame) -> DataFrame:
    """The running leader of each race after each lap, with the laps that leader has led so far.

    The leader is the smallest driver id holding position 1 on that lap;
    ``leaders`` above 1 flags inconsistent timing data.
    """
    per_lap = (clean_laps.where(F.col("position") == 1)
               .groupBy("event_id", "lap_number")
               .agg(F.min("driver_id").alias("leader"), F.count_distinct("driver_id").alias("leaders")))
    so_far = (Window.partitionBy("event_id", "leader").orderBy("lap_number")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_lap.withColumn("laps_led", F.count(F.lit(1)).over(so_far))


def compound_position_change(stints: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean places gained or lost during stints on each compound, per series and season."""
    return (stints.withColumn("position_change", F.col("end_position") - F.col("start_position"))
            .join(calendar.select("event_id", "series"), "event_id")
            .groupBy("series", "year", "compound")
            .agg(F.count(F.lit(1)).alias("stints"), F.count("position_change").alias("known"),
                 F.avg("position_change").alias("mean_change")))


def driver_compound_share(stints: DataFrame) -> DataFrame:
    """Share of each driver's race laps run on each compound, over all races.

    The share window runs over the aggregated (driver, compound) rows, a
    handful per driver, so a driver with many laps does not make it skewed.
    """
    per = stints.groupBy("driver_id", "compound").agg(F.sum("stint_length").alias("laps"))
    total = F.sum("laps").over(Window.partitionBy("driver_id"))
    return per.withColumn("share", F.col("laps") / total)


def race_overview(clean_laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per race: drivers, laps, compounds used, fastest and mean lap time.

    Aggregated per driver first, then per race, and compounds through their
    distinct (race, compound) pairs: every level combines before it shuffles,
    and no level gathers a race's rows into one list.
    """
    per_driver = (clean_laps.groupBy("event_id", "driver_id")
                  .agg(F.count(F.lit(1)).alias("laps"), F.min("lap_time_ms").alias("fastest"),
                       F.sum("lap_time_ms").alias("time_sum"), F.count("lap_time_ms").alias("timed")))
    per_race = (per_driver.groupBy("event_id")
                .agg(F.count(F.lit(1)).alias("drivers"), F.sum("laps").alias("laps"),
                     F.min("fastest").alias("fastest_lap_ms"),
                     duration_seconds(F.try_divide(F.sum("time_sum").cast("double"), F.sum("timed")))
                     .alias("mean_lap_time")))
    compounds = (clean_laps.where(F.col("compound").isNotNull()).select("event_id", "compound").distinct()
                 .groupBy("event_id").agg(F.count(F.lit(1)).alias("compounds")))
    return (per_race.join(compounds, "event_id", "left").join(_series_year(calendar), "event_id")
            .select("event_id", "series", "year", "drivers", "laps",
                    F.coalesce("compounds", F.lit(0)).alias("compounds"), "fastest_lap_ms", "mean_lap_time"))


@F.pandas_udf(T.StringType())
def _display_name(first: pd.Series, last: pd.Series) -> pd.Series:
    """First and last name, trimmed and in Unicode NFC, joined by one space."""
    clean = lambda names: names.str.normalize("NFC").str.strip()
    return clean(first) + " " + clean(last)


def driver_directory(drivers: DataFrame, clean_laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Driver register with display names and race participation across series and seasons.

    Names are normalised in an Arrow-batched UDF over the driver table only;
    Spark has no built-in Unicode normalisation.
    """
    races = (clean_laps.select("driver_id", "event_id").distinct()
             .join(calendar.select("event_id", "series", "year"), "event_id")
             .groupBy("driver_id")
             .agg(F.count(F.lit(1)).alias("races"), F.count_distinct("series").alias("series"),
                  F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    return (drivers.join(races, "driver_id", "left")
            .select("driver_id", "driver_code",
                    _display_name(F.col("first_name"), F.col("last_name")).alias("display_name"),
                    F.coalesce("races", F.lit(0)).alias("races"),
                    F.coalesce("series", F.lit(0)).alias("series"),
                    "first_year", "last_year"))


def record_counts(stints: DataFrame) -> DataFrame:
    """Audit of stint rows per race, per season and in total.

    The total row is always present, with 0 when there are no stints.
    """
    return roll_up_counts(stints.groupBy("year", "event_id").agg(F.count(F.lit(1)).alias("stints")))


def roll_up_counts(per_race: DataFrame) -> DataFrame:
    """Race rows (year, event_id, stints) rolled up to seasons and a total, one level per row."""
    per_season = per_race.groupBy("year").agg(F.sum("stints").alias("stints"))
    total = per_race.agg(F.coalesce(F.sum("stints"), F.lit(0)).cast("bigint").alias("stints"))
    return (per_race.select(F.lit("race").alias("level"), "year", "event_id", "stints")
            .unionByName(per_season.select(F.lit("season").alias("level"), "year",
                                           F.lit(None).cast("bigint").alias("event_id"), "stints"))
            .unionByName(total.select(F.lit("total").alias("level"), F.lit(None).cast("int").alias("year"),
                                      F.lit(None).cast("bigint").alias("event_id"), "stints")))


def classification_report(results: DataFrame, races: DataFrame) -> DataFrame:
    """Printable result lines per race from recorded last positions, with tiers and a title."""
    order = Window.partitionBy("event_id").orderBy(F.col("end_position").asc_nulls_last(),
                                                   F.col("total_laps").desc(), F.col("driver_id").asc())
    ranked = (results.join(races.select("event_id", "event_name"), "event_id")
              .withColumn("position", F.row_number().over(order))
              .withColumn("indicator", result_tier(F.col("position"))))
    return ranked.select("event_id", F.upper("event_name").alias("title"), "position", "driver_id",
                         "indicator", report_line(F.col("position"), F.col("driver_id"), F.col("indicator"))
                         .alias("line"))


def lap_time_quantiles(clean_laps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile race lap time per race, in seconds.

    A mergeable quantile summary per race; the rank error is at most
    ``1/accuracy`` of the race's laps.
    """
    timed = clean_laps.where(F.col("lap_time_ms").isNotNull())
    q = F.percentile_approx(duration_seconds(F.col("lap_time_ms")), [0.5, 0.9], accuracy)
    return (timed.groupBy("event_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select("event_id", "laps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def distinct_drivers_per_season(clean_laps: DataFrame, calendar: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct drivers per series and season, with the exact number of races.

    An HLL sketch per group (2^lg_k registers, about 0.8% error at
    lg_k=14); its exact small-count mode gives exact counts for small groups.
    """
    return (clean_laps.join(calendar.select("event_id", "series", "year"), "event_id")
            .groupBy("series", "year")
            .agg(F.count_distinct("event_id").alias("races"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_k)).alias("drivers")))


def frequent_drivers(clean_laps: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``min_share`` of all race laps, with their lap counts.

    Counted with a map-side combined aggregation, so the one driver holding a
    large part of the laps is reduced before the shuffle; the lap total is the
    sum of the drivers' counts.
    """
    per_driver = clean_laps.groupBy("driver_id").agg(F.count(F.lit(1)).alias("laps"))
    total = per_driver.agg(F.sum("laps").alias("_total"))
    return (per_driver.crossJoin(F.broadcast(total)).where(F.col("laps") >= min_share * F.col("_total"))
            .select("driver_id", "laps", (F.col("laps") / F.col("_total")).alias("share")))


CUBE_COLUMNS = ("series", "year", "circuit", "compound")


def season_cube(laps: DataFrame, calendar: DataFrame, lg_k: int = 14) -> DataFrame:
    """Race laps and distinct drivers for every subset of series, year, circuit and compound.

    Laps are read once, into a count and a sketch of the drivers for each full
    combination. The sixteen totals then merge these few rows instead of
    counting the laps again. Sketches are exact while drivers are few.
    """
    cells = (laps.join(calendar.select("event_id", "series", "year", "circuit"), "event_id").groupBy(*CUBE_COLUMNS)
             .agg(F.count("*").alias("laps"), F.hll_sketch_agg("driver_id", F.lit(lg_k)).alias("sketch")))
    totals = (cells.cube(*CUBE_COLUMNS)
              .agg(F.sum("laps").alias("laps"), F.hll_union_agg("sketch").alias("sketch"), F.grouping_id().alias("left_out")))
    named = F.concat_ws("+", *[F.when(F.getbit("left_out", F.lit(len(CUBE_COLUMNS) - 1 - place)) == 0, F.lit(name))
                               for place, name in enumerate(CUBE_COLUMNS)])
    return (totals.where("laps > 0")
            .select(named.alias("mix"), *CUBE_COLUMNS, "laps", F.hll_sketch_estimate("sketch").alias("drivers")))

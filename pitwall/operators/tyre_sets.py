"""How tyre sets age: the lap at which their pace breaks, and how long they stay on the car."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null
from pitwall.operators.season import under_safety_car

SIDE_LAPS = 3  # clean laps needed on either side of a break
MIN_BREAK_MS = 1.0  # least change of slope, in ms per lap
TYRE_SET = ["event_id", "driver_id", "stint"]


def tyre_set_laps(laps: DataFrame) -> DataFrame:
    """Laps whose tyre set is known, with its number as an integer."""
    return laps.withColumn("stint", nan_to_null(F.col("stint")).cast("int")).where("stint is not null")


def tyre_cliff(laps: DataFrame) -> DataFrame:
    """Per tyre set, the lap after which lap times rise faster than before.

    Two straight lines that meet at a lap are fitted for every lap that can be
    the break. Sums over all laps and over those after the break are all a fit
    needs, so running sums give every fit in one pass over the set. Lap times
    and numbers are counted from the least of the set, which keeps sums exact.
    """
    slowed = F.coalesce("pit_in", F.lit(False)) | F.coalesce("pit_out", F.lit(False)) | under_safety_car()
    whole = Window.partitionBy(*TYRE_SET)
    later = whole.orderBy(F.desc("lap_number")).rowsBetween(Window.unboundedPreceding, -1)
    clean = (tyre_set_laps(laps).where(F.col("lap_time_ms").isNotNull() & ~slowed & (F.col("lap_number") != 1))
             .select(*TYRE_SET, "lap_number", (F.col("lap_number") - F.min("lap_number").over(whole)).cast("double").alias("x"),
                     (F.col("lap_time_ms") - F.min("lap_time_ms").over(whole)).cast("double").alias("y")))
    products = {"n": F.lit(1.0), "x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y"),
                "yy": F.col("y") * F.col("y")}
    sums = clean.select("*", *[F.sum(p).over(whole).alias(f"all_{name}") for name, p in products.items()],
                        *[F.coalesce(F.sum(p).over(later), F.lit(0.0)).alias(f"after_{name}") for name, p in products.items()])
    # z is the distance driven beyond the break. All c_ values are covariances times n squared.
    fits = sums.selectExpr(
        *TYRE_SET, "lap_number", "all_n as n", "after_n", "all_n * all_xx - all_x * all_x as c_xx",
        "all_n * all_xy - all_x * all_y as c_xy", "all_n * all_yy - all_y * all_y as c_yy", "all_x", "all_y",
        "after_x - x * after_n as z", "after_xx - 2 * x * after_x + x * x * after_n as zz", "after_xx - x * after_x as xz",
        "after_xy - x * after_y as zy").selectExpr(
        "*", "n * xz - all_x * z as c_xz", "n * zz - z * z as c_zz", "n * zy - z * all_y as c_zy").selectExpr(
        "*", "c_xx * c_zz - c_xz * c_xz as det").selectExpr(
        "*", "try_divide(c_zy * c_xx - c_xy * c_xz, det) as more", "try_divide(c_xy * c_zz - c_zy * c_xz, det) as slope").selectExpr(
        "*", "try_divide(more * more * det, c_xx * c_yy - c_xy * c_xy) as explained")
    possible = (F.col("after_n") >= SIDE_LAPS) & (F.col("n") - F.col("after_n") > SIDE_LAPS) & (F.col("more") >= MIN_BREAK_MS)
    best = F.max(F.when(possible, F.struct("explained", (-F.col("lap_number")).alias("minus_lap"), "slope", "more")))
    return (fits.groupBy(*TYRE_SET).agg(F.count("*").alias("laps"), best.alias("best")).where(F.col("laps") >= 2 * SIDE_LAPS + 1)
            .select(*TYRE_SET, "laps", (-F.col("best.minus_lap")).alias("cliff_lap"), F.col("best.slope").alias("slope_before"),
                    (F.col("best.slope") + F.col("best.more")).alias("slope_after"), "best.explained"))


def stint_survival(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Chance that a tyre set stays on for more than n laps, per series and compound.

    Only a change to a further set ends the life of one. Sets still on the car
    when the driver's race ended count as long as they were watched, then drop out.
    """
    sets = (tyre_set_laps(laps).groupBy(*TYRE_SET)
            .agg((F.max("lap_number") - F.min("lap_number") + 1).alias("n"),
                 F.min_by("compound", F.when(F.col("compound").isNotNull(), F.col("lap_number"))).alias("compound"))
            .withColumn("was_changed", F.col("stint") < F.max("stint").over(Window.partitionBy("event_id", "driver_id"))))
    lengths = (sets.where("compound is not null").join(calendar.select("event_id", "series"), "event_id")
               .groupBy("series", "compound", "n").agg(F.count("*").alias("ended"), F.count_if("was_changed").alias("changed")))
    kind = Window.partitionBy("series", "compound")
    lived = (lengths.withColumn("at_risk", F.sum("ended").over(kind.orderBy(F.desc("n"))))
             .withColumn("stays", 1 - F.col("changed") / F.col("at_risk")))
    up_to = kind.orderBy("n")
    product = F.when(F.min("stays").over(up_to) > 0, F.exp(F.sum(F.when(F.col("stays") > 0, F.log("stays"))).over(up_to)))
    return lived.select("series", "compound", "n", "at_risk", "changed", F.coalesce(product, F.lit(0.0)).alias("survival"))

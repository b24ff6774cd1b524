"""The fastest way to cover a race distance with one, two or three stops.

A tyre set's laps get slower or faster along a straight line, so the best
lengths of several stints on one compound follow from its slope. What is left
to try is how many stints go to each compound and how many laps.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null
from pitwall.operators.season import under_safety_car

DRY_COMPOUNDS = ("HARD", "MEDIUM", "SOFT")
WET_COMPOUNDS = ("INTERMEDIATE", "WET")
MAX_STOPS = 3


def compound_sums(laps: DataFrame) -> DataFrame:
    """Per race and compound, all that the fits need to know of its laps; the first lap of a race is left out.

    ``n, x, xx, y, xy`` are sums over clean laps of tyre age x and lap time y.
    Laps are added up before anything is shuffled.
    """
    age, time, later = nan_to_null(F.col("tyre_life")), F.col("lap_time_ms"), F.col("lap_number") != 1
    free = later & time.isNotNull() & ~under_safety_car()
    pits = {name: F.coalesce(name, F.lit(False)) for name in ("pit_in", "pit_out")}
    clean = free & ~pits["pit_in"] & ~pits["pit_out"] & age.isNotNull() & F.col("compound").isNotNull()
    total = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
    return laps.groupBy("event_id", "compound").agg(
        F.max(F.when(later, F.col("lap_number"))).alias("laps"),
        *[total(clean, value).alias(name) for name, value in
          {"n": F.lit(1), "x": age, "xx": age * age, "y": time, "xy": age * time}.items()],
        *[total(free & pit, value).alias(f"{name}_{part}") for name, pit in pits.items() for part, value in (("n", F.lit(1)), ("y", time))])


def dry_races(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """``compound_sums`` of the races without a lap on wet tyres, with lap times as losses against the race's mean clean lap."""
    race = Window.partitionBy("event_id")
    wet = F.max(F.coalesce(F.col("compound").isin(*WET_COMPOUNDS), F.lit(False))).over(race)
    mean = F.try_divide(F.sum("y").over(race), F.sum("n").over(race))
    return (compound_sums(laps).withColumns({"wet": wet, "mean": mean}).where(~F.col("wet"))
            .withColumns({"y": F.col("y") - F.col("n") * F.col("mean"), "xy": F.col("xy") - F.col("x") * F.col("mean"),
                          "pit_in_y": F.col("pit_in_y") - F.col("pit_in_n") * F.col("mean"),
                          "pit_out_y": F.col("pit_out_y") - F.col("pit_out_n") * F.col("mean")})
            .join(calendar.select("event_id", "series"), "event_id"))


def tyre_lines(races: DataFrame) -> DataFrame:
    """``series, lines``: for each dry compound the loss of a lap as ``base + slope * tyre age``."""
    sums = (races.where(F.col("compound").isin(*DRY_COMPOUNDS)).groupBy("series", "compound")
            .agg(*[F.sum(name).alias(name) for name in ("n", "x", "xx", "y", "xy")])
            .withColumn("slope", F.try_divide(F.col("n") * F.col("xy") - F.col("x") * F.col("y"),
                                              F.col("n") * F.col("xx") - F.col("x") * F.col("x")))
            .where("slope is not null").withColumn("base", (F.col("y") - F.col("slope") * F.col("x")) / F.col("n")))
    return sums.groupBy("series").agg(F.map_from_entries(F.collect_list(F.struct("compound", F.struct("base", "slope")))).alias("lines"))


def race_terms(races: DataFrame) -> DataFrame:
    """``series, laps, stop_ms``: a typical race distance and what a stop costs."""
    mean_loss = lambda pit: F.try_divide(F.sum(f"{pit}_y"), F.sum(f"{pit}_n"))
    sums = ["pit_in_n", "pit_in_y", "pit_out_n", "pit_out_y"]
    return (races.groupBy("series", "event_id").agg(F.max("laps").alias("laps"), *[F.sum(name).alias(name) for name in sums])
            .groupBy("series").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY laps)").cast("int").alias("laps"),
                                   (mean_loss("pit_in") + mean_loss("pit_out")).alias("stop_ms")))


def stint_counts() -> list[tuple[int, ...]]:
    """How many stints each dry compound can get: at least two compounds, one to ``MAX_STOPS`` stops."""
    return [n for n in product(range(MAX_STOPS + 1), repeat=len(DRY_COMPOUNDS))
            if 2 <= sum(n) <= MAX_STOPS + 1 and sum(map(bool, n)) > 1]


def stint_lengths(stints: Column, laps: Column, slope: Column) -> Column:
    """The best lengths of ``stints`` stints that share ``laps``, longest first.

    Stints are alike if laps get slower with tyre age; otherwise one is as long as possible.
    """
    some = F.greatest(stints, F.lit(1))
    short, longer = F.floor(laps / some).cast("int"), laps % some
    alike = F.concat(F.array_repeat(short + 1, longer), F.array_repeat(short, stints - longer))
    one_long = F.concat(F.array(laps - stints + 1), F.array_repeat(F.lit(1), stints - 1))
    return F.when((slope < 0) & (stints > 0), one_long).otherwise(alike)


def fastest_strategy(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per series and number of stops, the plan that loses least: ``compounds, stint_laps, loss_seconds``.

    ``loss_seconds`` counts from the best plan of the series. Series that lack
    clean laps on two dry compounds, or a stop to learn its cost from, have no
    rows. Plans that lose the same are told apart by their compounds and lengths.
    """
    races = dry_races(laps, calendar)
    hard, medium, soft = ([F.col(f"stints.{c}"), F.col(f"{c}_laps")] for c in DRY_COMPOUNDS)
    counts = F.array(*[F.struct(*[F.lit(n).alias(c) for c, n in zip(DRY_COMPOUNDS, stints)]) for stints in stint_counts()])
    every = hard[0] + medium[0] + soft[0]
    none = F.array(F.lit(0))
    plans = (race_terms(races).join(tyre_lines(races), "series").select("*", F.explode(counts).alias("stints"))
             .where(every <= F.col("laps"))
             .withColumn("HARD_laps", F.explode(F.when(hard[0] == 0, none).otherwise(
                 F.sequence(hard[0], F.col("laps") - medium[0] - soft[0]))))
             .withColumn("MEDIUM_laps", F.explode(F.when(medium[0] == 0, none).when(soft[0] == 0, F.array(F.col("laps") - hard[1]))
                                                  .otherwise(F.sequence(medium[0], F.col("laps") - hard[1] - soft[0]))))
             .withColumn("SOFT_laps", F.col("laps") - hard[1] - medium[1]).where((soft[0] > 0) | (soft[1] == 0)))
    line = {c: F.try_element_at("lines", F.lit(c)) for c in DRY_COMPOUNDS}
    lengths = {c: stint_lengths(stints, n_laps, line[c]["slope"]) for c, (stints, n_laps) in zip(DRY_COMPOUNDS, (hard, medium, soft))}
    lost = lambda c: F.aggregate(f"{c}_lengths", F.lit(0.0), lambda total, n: total + n * (
        line[c]["base"] + line[c]["slope"] * (n + 1) / 2))
    loss = (every - 1) * F.col("stop_ms") + lost("HARD") + lost("MEDIUM") + lost("SOFT")
    best = (plans.withColumns({f"{c}_lengths": found for c, found in lengths.items()})
            .select("series", (every - 1).alias("stops"), F.struct(
                loss.alias("loss"), F.concat(*[F.array_repeat(F.lit(c), F.col(f"stints.{c}")) for c in DRY_COMPOUNDS]).alias("compounds"),
                F.concat(*[f"{c}_lengths" for c in DRY_COMPOUNDS]).alias("stint_laps")).alias("plan"))
            .where("plan.loss is not null").groupBy("series", "stops").agg(F.min("plan").alias("plan")))
    least = F.min("plan.loss").over(Window.partitionBy("series"))
    return best.select("series", "stops", "plan.compounds", "plan.stint_laps", ((F.col("plan.loss") - least) / 1000).alias("loss_seconds"))

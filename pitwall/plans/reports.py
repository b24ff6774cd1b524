"""Jobs over one root folder of timing tables: calendar, laps, stints, features and reports.

Each function takes a Spark session and the folder holding the landed tables
and returns the result as a DataFrame plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import calendar as cal
from pitwall.operators import entry_lists as el
from pitwall.operators import features as feat
from pitwall.operators import laps as lap_ops
from pitwall.operators import identities, manual, race_clock, ratings
from pitwall.operators import reports as rep
from pitwall.operators import season
from pitwall.operators import stints as st
from pitwall.operators import strategy, title_race, tyre_sets
from pitwall.plans.race_data import RaceData
from pitwall.session import shared_root
from pitwall.sources.tables import RaceTables

# Calendar and laps


def race_calendar(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    return cal.race_calendar(RaceTables(spark, root).calendar, seasons)


def calendar_exclusions(spark: SparkSession, root: str) -> DataFrame:
    return cal.calendar_exclusions(RaceTables(spark, root).calendar)


def pending_races(spark: SparkSession, root: str, stored: Iterable[int] | DataFrame = ()) -> DataFrame:
    return cal.pending_races(RaceTables(spark, root).calendar, cal.stored_ids_frame(spark, stored))


def race_laps(spark: SparkSession, root: str) -> DataFrame:
    return RaceData(spark, root).clean_laps


def non_entrant_laps(spark: SparkSession, root: str) -> DataFrame:
    t = RaceTables(spark, root)
    return lap_ops.non_entrant_laps(t.laps, t.calendar, t.entrants)


def non_starters(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return lap_ops.non_starters(data.tables.entrants, data.calendar, data.clean_laps)


def late_lap_corrections(spark: SparkSession, root: str, lag: str = "1 day") -> DataFrame:
    t = RaceTables(spark, root)
    return lap_ops.late_lap_corrections(t.laps, t.calendar, lag)


def lap_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return lap_ops.lap_quality_report(RaceTables(spark, root).laps)


# Stints


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    return RaceData(spark, root).stints


def compound_runs(spark: SparkSession, root: str) -> DataFrame:
    return RaceData(spark, root).runs


def strategy_mix(spark: SparkSession, root: str) -> DataFrame:
    return st.strategy_mix(RaceData(spark, root).runs)


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    return st.pit_stop_summary(RaceData(spark, root).clean_laps)


def race_results_lap_order(spark: SparkSession, root: str) -> DataFrame:
    return st.race_results_lap_order(RaceData(spark, root).stints)


def driver_compound_share(spark: SparkSession, root: str) -> DataFrame:
    return rep.driver_compound_share(RaceData(spark, root).stints)


def stint_length_profile(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return rep.stint_length_profile(data.stints, data.calendar)


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    return rep.record_counts(RaceData(spark, root).stints)


# Lap reports


def compound_pace(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return rep.compound_pace(data.clean_laps, data.calendar)


def fastest_laps(spark: SparkSession, root: str) -> DataFrame:
    return rep.fastest_laps(RaceData(spark, root).clean_laps)


def lap_leaders(spark: SparkSession, root: str) -> DataFrame:
    return rep.lap_leaders(RaceData(spark, root).clean_laps)


def race_overview(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return rep.race_overview(data.clean_laps, data.calendar)


def driver_directory(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return rep.driver_directory(data.tables.drivers, data.clean_laps, data.calendar)


def lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return rep.lap_time_quantiles(RaceData(spark, root).clean_laps)


def distinct_drivers_per_season(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return rep.distinct_drivers_per_season(data.clean_laps, data.calendar)


def frequent_drivers_approx(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    return rep.frequent_drivers(RaceData(spark, root).clean_laps, min_share)


# Races and seasons


def tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return season.tyre_degradation(data.session_laps(), data.calendar)


def safety_car_laps(spark: SparkSession, root: str) -> DataFrame:
    return season.safety_car_laps(RaceData(spark, root).session_laps())


def overtakes(spark: SparkSession, root: str) -> DataFrame:
    return season.overtakes(RaceData(spark, root).clean_laps)


def qualifying_order(spark: SparkSession, root: str) -> DataFrame:
    return season.qualifying_order(RaceData(spark, root).session_laps("Q"))


def championship_standings(spark: SparkSession, root: str, points: Sequence[int] = season.POINTS) -> DataFrame:
    return season.championship_standings(race_results_lap_order(spark, root), RaceData(spark, root).calendar, points)


def circuit_profile(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return season.circuit_profile(data.session_laps(), data.calendar, st.pit_stop_summary(data.clean_laps))


def pre_race_features(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return season.pre_race_features(data.tables.entrants, data.calendar, qualifying_order(spark, root),
                                    race_results_lap_order(spark, root))


# Features


def driver_frequency(spark: SparkSession, root: str) -> DataFrame:
    return feat.driver_frequency(RaceData(spark, root).stints)


def top_drivers(spark: SparkSession, root: str, n: int = feat.DEFAULT_TOP_DRIVERS) -> DataFrame:
    return feat.top_drivers(feat.driver_frequency(RaceData(spark, root).stints), n)


def scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    return feat.scaling_stats(RaceData(spark, root).stints)


def stint_features(spark: SparkSession, root: str) -> DataFrame:
    return RaceData(spark, root).stint_features.select(
        "event_id", "driver_id", "compound", "year", "stint_avg_lap_time_seconds",
        "stint_length_normalized", "position_change", "driver_encoded", "year_normalized")


def fitted_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return feat.fitted_vocabulary(spark, RaceData(spark, root).feature_schema)


def feature_order(spark: SparkSession, root: str) -> DataFrame:
    return feat.feature_order(spark, RaceData(spark, root).feature_schema)


def race_results(spark: SparkSession, root: str) -> DataFrame:
    return feat.race_results(RaceData(spark, root).stints)


def race_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.race_features(RaceData(spark, root).stint_features)


def compound_usage(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return feat.compound_usage(data.stint_features, data.feature_schema)


def driver_flags(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return feat.driver_flags(data.stint_features, data.feature_schema)


def training_table(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return feat.training_table(data.training_frame(), data.feature_schema)


def training_table_labelled(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return feat.training_table(data.training_frame(drop_unlabelled=True), data.feature_schema)


def driver_season_summary(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return rep.driver_season_summary(feat.race_results(data.stints), data.calendar)


def position_gain_leaders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return rep.position_gain_leaders(driver_season_summary(spark, root), n)


def compound_position_change(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return rep.compound_position_change(data.stints, data.calendar)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return rep.classification_report(feat.race_results(data.stints), data.races)


def season_cube(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return rep.season_cube(data.clean_laps, data.calendar)


# Laps over time


def laps_as_known(spark: SparkSession, root: str) -> DataFrame:
    return lap_ops.lap_history(RaceTables(spark, root).laps)


def gap_to_car_ahead(spark: SparkSession, root: str) -> DataFrame:
    return race_clock.gap_to_car_ahead(race_clock.race_clock(RaceData(spark, root).clean_laps))


def close_fights(spark: SparkSession, root: str, limit_ms: int = race_clock.FIGHT_LIMIT_MS) -> DataFrame:
    return race_clock.close_fights(race_clock.race_clock(RaceData(spark, root).clean_laps), limit_ms)


def tyre_cliff(spark: SparkSession, root: str) -> DataFrame:
    return tyre_sets.tyre_cliff(RaceData(spark, root).session_laps())


def stint_survival(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return tyre_sets.stint_survival(data.session_laps(), data.calendar)


def fastest_strategy(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    return strategy.fastest_strategy(data.session_laps(), data.calendar)


# Drivers


def driver_ratings(spark: SparkSession, root: str) -> DataFrame:
    clock = race_clock.race_clock(RaceData(spark, root).clean_laps)
    return ratings.driver_ratings(race_clock.race_order(race_clock.latest_crossings(clock)))


def driver_identities(spark: SparkSession, root: str) -> DataFrame:
    return identities.driver_identities(RaceTables(spark, root).drivers)


# Hand-keyed sheets


def quarantine_races(spark: SparkSession, root: str) -> DataFrame:
    t = RaceTables(spark, root)
    return manual.quarantine_races(t.timing_sheets, t.calendar)


def manual_stints(spark: SparkSession, root: str) -> DataFrame:
    t = RaceTables(spark, root)
    return manual.manual_stints(t.timing_sheets, t.calendar)


def combined_stints(spark: SparkSession, root: str) -> DataFrame:
    data = RaceData(spark, root)
    hand = manual.manual_stints(data.tables.timing_sheets, data.calendar)
    return manual.combined_stints(data.stints, hand, data.calendar)


# Entry lists


def latest_entry_lists(spark: SparkSession, root: str, default_drivers: Sequence[int] = ()) -> DataFrame:
    return el.latest_entry_lists(RaceTables(spark, root).entry_lists, default_drivers)


def grid_positions(spark: SparkSession, root: str, default_drivers: Sequence[int] = ()) -> DataFrame:
    return el.grid_positions(latest_entry_lists(spark, root, default_drivers))


def season_forecast(spark: SparkSession, root: str, default_drivers: Sequence[int] = (), seed: int = 42,
                    points: Sequence[int] = season.POINTS) -> DataFrame:
    """Expected points and title chances over the coming races of each championship.

    Races with results are not to come; of the championship tables only the latest ones count.
    """
    shared_root(spark)
    calendar, results = RaceTables(spark, root).calendar, race_results_lap_order(spark, root).checkpoint()
    standings = season.championship_standings(results, calendar, points, latest_only=True).checkpoint()
    grid = grid_positions(spark, root, default_drivers).join(results.select("event_id").distinct(), "event_id", "left_anti")
    return title_race.season_forecast(grid, calendar, driver_ratings(spark, root), standings, seed, points)


def entry_list_issues(spark: SparkSession, root: str) -> DataFrame:
    t = RaceTables(spark, root)
    return el.entry_list_issues(t.entry_lists, t.drivers)

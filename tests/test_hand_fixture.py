"""Golden results on a small hand-built race weekend, with odd rows mixed in."""

from __future__ import annotations

import math

import pytest
from conftest import ts, write_tables

from pitwall.operators import features as feat
from pitwall.plans import reports
from pitwall.plans.race_data import RaceData

NAN = float("nan")

CALENDAR = [
    (1, "ABC-000-00", 2022, 1, "Alpha Grand Prix", "conventional", "Alpha Park", ts(2022, 3, 1, 13), "feed"),
    (2, "ABC-000-00", 2023, 1, "Alpha Grand Prix", "conventional", "Alpha Park", ts(2023, 3, 1, 13), "feed"),
    (3, "ABC-000-00", 2023, 2, "Beta Grand Prix", "sprint", "Beta Ring", ts(2023, 4, 1, 13), "feed"),
    (4, "ABC-000-00", 2023, None, "Gamma Grand Prix", "conventional", "Gamma Loop", ts(2023, 5, 1, 13), "feed"),
    (5, "ABC-000-00", 2023, 3, "Delta  Grand Prix ", "conventional ", "Delta Way", ts(2023, 6, 1, 13), "feed"),
    (6, "XYZ-000-00", 2024, 1, "Omega  Grand Prix ", "conventional", "Omega", ts(2024, 3, 1, 13), "feed"),
]


def lap(event, driver, number, compound, ms, position, session="R", recorded=None, pit_in=False):
    recorded = recorded or ts(2023, 3, 1, 14)
    return (event, session, driver, str(driver), f"D{driver}", number, 1.0, compound, 1.0, ms, position,
            pit_in, False, "1", False, recorded)


LAPS = [
    lap(1, 1, 1.0, "WET", 100000, 2.0), lap(1, 1, 2.0, "WET", 102000, 1.0),
    lap(2, 1, 1.0, "MEDIUM", 92000, 3.0), lap(2, 1, 2.0, "MEDIUM", 90000, 2.0, pit_in=True),
    lap(2, 1, 3.0, "HARD", 95000, 4.0), lap(2, 1, 4.0, "HARD", 91000, 2.0),
    lap(2, 1, 5.0, "HARD", 90000, 1.0, recorded=ts(2023, 3, 5)),
    lap(2, 16, 1.0, "SOFT", None, None),
    lap(2, 4, 1.0, None, 94000, 2.0), lap(2, 4, 2.0, "MEDIUM", 92000, NAN), lap(2, 4, 3.0, "MEDIUM", 94000, 3.0),
    lap(2, 44, 1.0, "SOFT", 91000, 1.0), lap(2, 44, 2.0, "HARD", 93000, 3.0), lap(2, 44, 3.0, "HARD", None, 1.0),
    lap(2, 44, 4.0, "SOFT", 89000, 1.0), lap(2, 44, 5.0, "SOFT", 90000, 2.0),
    # Odd rows: an identical copy, an older version of a lap, a lap without a number,
    # another session, a sprint weekend, and a driver missing from the entry list.
    lap(2, 44, 2.0, "HARD", 93000, 3.0),
    lap(2, 1, 5.0, "HARD", 99999, 5.0, recorded=ts(2023, 3, 1, 15)),
    lap(2, 44, NAN, "SOFT", 50000, 1.0),
    lap(2, 1, 1.0, "SOFT", 80000, NAN, session="Q"),
    lap(3, 1, 1.0, "SOFT", 80000, 1.0),
    lap(2, 77, 1.0, "SOFT", 80000, 5.0),
]

ENTRANTS = [(1, "R", 1, "1", "D1", "Team A")] + [
    (2, "R", d, str(d), f"D{d}", "Team B") for d in (1, 16, 4, 44, 99, 44)
] + [(3, "R", 1, "1", "D1", "Team A")]

EXPECTED_STINTS = {
    (1, 1, "WET"): (2022, 1, "Alpha Grand Prix", 1, 2, 2, 101.0, 2.0, 1.0),
    (2, 1, "HARD"): (2023, 1, "Alpha Grand Prix", 3, 5, 3, 92.0, 4.0, 1.0),
    (2, 1, "MEDIUM"): (2023, 1, "Alpha Grand Prix", 1, 2, 2, 91.0, 3.0, 2.0),
    (2, 16, "SOFT"): (2023, 1, "Alpha Grand Prix", 1, 1, 1, None, None, None),
    (2, 4, "MEDIUM"): (2023, 1, "Alpha Grand Prix", 2, 3, 2, 93.0, 3.0, 3.0),
    (2, 44, "HARD"): (2023, 1, "Alpha Grand Prix", 2, 3, 2, 93.0, 3.0, 1.0),
    (2, 44, "SOFT"): (2023, 1, "Alpha Grand Prix", 1, 5, 3, 90.0, 1.0, 2.0),
}


@pytest.fixture(scope="module")
def weekend(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("weekend"))
    return write_tables(spark, root, calendar=CALENDAR, laps=LAPS, entrants=ENTRANTS)


def by_key(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_stints_merge_spells_and_drop_laps_without_compound(spark, weekend):
    rows = by_key(reports.stint_summary(spark, weekend).collect(), "event_id", "driver_id", "compound")
    assert set(rows) == set(EXPECTED_STINTS)
    for key, expected in EXPECTED_STINTS.items():
        r = rows[key]
        got = (r.year, r.round, r.event_name, r.stint_start_lap, r.stint_end_lap, r.stint_length,
               r.avg_lap_time, r.start_position, r.end_position)
        assert got == expected, key


def test_stint_lengths_sum_to_laps_with_compound(spark, weekend):
    laps = reports.race_laps(spark, weekend).where("compound IS NOT NULL").count()
    stints = reports.stint_summary(spark, weekend).groupBy().sum("stint_length").first()[0]
    assert laps == stints


def test_race_laps_keep_latest_version_once(spark, weekend):
    rows = by_key(reports.race_laps(spark, weekend).collect(), "event_id", "driver_id", "lap_number")
    assert rows[(2, 1, 5)].lap_time_ms == 90000
    assert (2, 77, 1) not in rows
    assert all(r.lap_number is not None for r in rows.values())
    assert rows[(2, 4, 2)].position is None
    assert len(rows) == 16


def test_calendar_and_exclusions_partition_the_calendar(spark, weekend):
    kept = {r.event_id: r.race_key for r in reports.race_calendar(spark, weekend).collect()}
    left = {r.event_id: r.reason for r in reports.calendar_exclusions(spark, weekend).collect()}
    assert kept == {1: "2022_round_01_Alpha_Grand_Prix", 2: "2023_round_01_Alpha_Grand_Prix",
                    6: "2024_round_01_Omega__Grand_Prix_"}
    assert left == {3: "format", 4: "no_round", 5: "format"}
    assert {r.event_id for r in reports.race_calendar(spark, weekend, seasons=[2023]).collect()} == {2}


def test_pending_races_match_by_event_id(spark, weekend):
    assert {r.event_id for r in reports.pending_races(spark, weekend).collect()} == {1, 2, 6}
    assert {r.event_id for r in reports.pending_races(spark, weekend, stored=[2, 999]).collect()} == {1, 6}


def test_entry_list_gaps(spark, weekend):
    assert [(r.event_id, r.driver_id, r.rows) for r in reports.non_entrant_laps(spark, weekend).collect()] == [(2, 77, 1)]
    assert [(r.event_id, r.driver_id) for r in reports.non_starters(spark, weekend).collect()] == [(2, 99)]


def test_training_table_with_top_three(spark, weekend):
    data = RaceData(spark, weekend, n_top_drivers=3)
    schema = data.feature_schema
    assert schema.top_driver_ids == [1, 44, 4]
    assert schema.compounds == ["HARD", "MEDIUM", "SOFT", "WET"]
    assert schema.driver_values == ["1", "4", "44", "OTHER"]
    rows = by_key(data.training_frame().collect(), "event_id", "driver_id")
    expected = {
        (1, 1): (101.0, 2 / 3, 2.0, 0.0, {"compound_WET"}, 1.0, "driver_1", 1.0),
        (2, 1): (91.5, 5 / 3, 4.0, 1.0, {"compound_HARD", "compound_MEDIUM"}, 1.0, "driver_1", 2.0),
        (2, 16): (0.0, 1 / 3, 0.0, 1.0, {"compound_SOFT"}, 0.0, "driver_OTHER", 0.0),
        (2, 4): (93.0, 2 / 3, 3.0, 1.0, {"compound_MEDIUM"}, 4.0, "driver_4", 3.0),
        (2, 44): (91.5, 5 / 3, 3.0, 1.0, {"compound_HARD", "compound_SOFT"}, 44.0, "driver_44", 2.0),
    }
    assert set(rows) == set(expected)
    for key, (lap_time, length, start, year, compounds, code, flag, label) in expected.items():
        r = rows[key]
        assert r.stint_avg_lap_time_seconds == pytest.approx(lap_time)
        assert r.stint_length_normalized == pytest.approx(length)
        assert (r.start_position, r.year_normalized, r.driver_encoded, r.end_position) == (start, year, code, label)
        named = dict(zip(schema.feature_names, r.features))
        assert {c for c in schema.compound_features if named[c] == 1.0} == compounds
        assert [f for f in schema.driver_features if named[f] == 1.0] == [flag]
    labelled = {(r.event_id, r.driver_id) for r in data.training_frame(drop_unlabelled=True).collect()}
    assert labelled == set(expected) - {(2, 16)}


def test_lap_order_results_and_true_runs(spark, weekend):
    lap_order = by_key(reports.race_results_lap_order(spark, weekend).collect(), "event_id", "driver_id")
    assert (lap_order[(2, 1)].start_position, lap_order[(2, 1)].end_position) == (3.0, 1.0)
    assert (lap_order[(2, 44)].start_position, lap_order[(2, 44)].end_position) == (1.0, 2.0)
    runs = reports.compound_runs(spark, weekend).collect()
    assert len(runs) == 8
    mine = sorted((r.run, r.compound, r.start_lap, r.end_lap, r.avg_lap_time)
                  for r in runs if (r.event_id, r.driver_id) == (2, 44))
    assert mine == [(1, "SOFT", 1, 1, 91.0), (2, "HARD", 2, 3, 93.0), (3, "SOFT", 4, 5, 89.5)]
    strategies = {r.strategy: (r.stops, r.drivers) for r in reports.strategy_mix(spark, weekend).collect()
                  if r.event_id == 2}
    assert strategies["SOFT-HARD-SOFT"] == (2, 1)
    assert strategies["MEDIUM-HARD"] == (1, 1)
    pits = by_key(reports.pit_stop_summary(spark, weekend).collect(), "event_id", "driver_id")
    assert (pits[(2, 1)].laps, pits[(2, 1)].pit_entries, pits[(2, 1)].compound_changes) == (5, 1, 1)
    assert pits[(2, 4)].compound_changes == 0


def test_one_season_leaves_year_scaling_empty(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), calendar=CALENDAR,
                        laps=[r for r in LAPS if r[0] == 2], entrants=ENTRANTS)
    data = RaceData(spark, root, n_top_drivers=3)
    assert {r.year_normalized for r in data.stint_features.collect()} == {None}
    assert {r.year_normalized for r in data.training_frame().collect()} == {0.0}


def test_record_counts_roll_up(spark, weekend):
    rows = reports.record_counts(spark, weekend).collect()
    assert {(r.level, r.year, r.event_id, r.stints) for r in rows} == {
        ("race", 2022, 1, 1), ("race", 2023, 2, 6), ("season", 2022, None, 1), ("season", 2023, None, 6),
        ("total", None, None, 7)}


def test_record_counts_of_nothing_is_a_zero_total(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), calendar=CALENDAR)
    rows = reports.record_counts(spark, root).collect()
    assert [(r.level, r.stints) for r in rows] == [("total", 0)]


def test_scaling_stats_and_vocabulary(spark, weekend):
    stats = reports.scaling_stats(spark, weekend).first()
    assert (stats.max_stint_length, stats.min_year, stats.max_year) == (3, 2022, 2023)
    schema = feat.fit_feature_schema(RaceData(spark, weekend).stints, 3)
    assert schema.feature_names[:4] == feat.NUMERIC_FEATURES
    assert schema.feature_names[8] == feat.DRIVER_CODE_FEATURE
    assert not math.isnan(schema.max_stint_length)

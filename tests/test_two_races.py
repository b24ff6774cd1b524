"""Reports over two small made-up races, against values worked out by hand.

Race 1: driver 1 starts on SOFT, pits on lap 2 under a safety car and finishes first on HARD;
driver 2 runs HARD throughout; driver 3 falls back on SOFT and retires. Race 2 has one lap.
"""

from __future__ import annotations

import logging

import pytest
from conftest import ts, write_tables

from pitwall import schemas
from pitwall.operators import laps as lap_ops, model as m
from pitwall.plans import model_jobs, reports

NAN = float("nan")


def lap(event, driver, number, compound, age, time, position, status="1", pit_in=False, pit_out=None, deleted=None,
        session="R", at=ts(2023, 5, 1, 15)):
    return (event, session, driver, "7", "AAA", float(number), 1.0, compound, age, time, position, pit_in, pit_out, status,
            deleted, at)


LAPS = [
    lap(1, 1, 1, "SOFT", 1.0, 90_000, 1.0), lap(1, 1, 2, "SOFT", 2.0, 91_000, 2.0, "4", True),
    lap(1, 1, 3, "HARD", 1.0, 92_000, 2.0, pit_out=True), lap(1, 1, 4, "HARD", 2.0, 93_000, 1.0),
    lap(1, 2, 1, "HARD", 1.0, 95_000, 2.0), lap(1, 2, 2, "HARD", 2.0, 94_000, 1.0, "24", None),
    lap(1, 2, 3, "HARD", 3.0, None, 1.0), lap(1, 2, 4, "HARD", 4.0, 97_000, 2.0, "12"),
    lap(1, 2, 4, "HARD", 4.0, 93_000, 2.0, "12", at=ts(2023, 5, 3)),
    lap(1, 3, 1, "SOFT", 1.0, 99_000, 3.0), lap(1, 3, 2, "SOFT", 2.0, 98_000, 5.0, None),
    lap(2, 2, 1, "SOFT", 1.0, 80_000, 1.0), lap(2, 1, 1, "SOFT", 1.0, 81_000, 2.0),
    lap(1, 1, 1, "SOFT", 1.0, 88_000, NAN, deleted=True, session="Q"),
    lap(1, 1, 2, "SOFT", 2.0, 89_000, NAN, session="Q", at=ts(2023, 4, 30, 10, 2)),
    lap(1, 2, 1, "SOFT", 1.0, 89_000, NAN, deleted=False, session="Q", at=ts(2023, 4, 30, 10, 1)),
    lap(1, 3, 1, "SOFT", 1.0, None, NAN, session="Q"),
]
CALENDAR = [(1, "S", 2023, 1, "A gp", "conventional", "X", ts(2023, 5, 1), "feed"),
            (2, "S", 2023, 2, "B gp", "conventional", "X", ts(2023, 5, 8), "feed")]
ENTRANTS = [(e, s, d, "7", "AAA", "T") for e, s, d in
            [(1, "R", 1), (1, "R", 2), (1, "R", 3), (1, "R", 3), (2, "R", 1), (2, "R", 2), (1, "Q", 1), (1, "Q", 2), (1, "Q", 3)]]
DRIVERS = [(1, "AAA", " Ann ", "Muller", "GER", 1990), (2, "BBB", "Bo", "Müller", None, None), (9, "CCC", "Cy", "None", "X", 1)]

EXPECTED = {
    "compound_pace": {("S", 2023, "SOFT", 6, 3, 6, 539 / 6), ("S", 2023, "HARD", 6, 2, 5, 93.4)},
    "fastest_laps": {(1, 1, 1, 90_000, "SOFT"), (2, 2, 1, 80_000, "SOFT")},
    "lap_leaders": {(1, 1, 1, 1, 1), (1, 2, 2, 1, 1), (1, 3, 2, 1, 2), (1, 4, 1, 1, 2), (2, 1, 2, 1, 1)},
    "race_overview": {(1, "S", 2023, 3, 10, 2, 90_000, 845 / 9), (2, "S", 2023, 2, 2, 1, 80_000, 80.5)},
    "driver_directory": {(1, "AAA", "Ann Muller", 2, 1, 2023, 2023), (2, "BBB", "Bo Müller", 2, 1, 2023, 2023),
                         (9, "CCC", "Cy None", 0, 0, None, None)},
    "driver_season_summary": {(1, 2023, 2, 5, 0, 2, 2.0, 0.0), (2, 2023, 2, 5, 1, 2, 1.5, 0.0), (3, 2023, 1, 2, 0, 0, 5.0, -2.0)},
    "position_gain_leaders": {(2023, 1, 1, 0.0), (2023, 2, 2, 0.0), (2023, 3, 3, -2.0)},
    "compound_position_change": {("S", 2023, "SOFT", 4, 4, 0.75), ("S", 2023, "HARD", 2, 2, -0.5)},
    "stint_length_profile": {("S", "SOFT", 4, 1.5, 2), ("S", "HARD", 2, 3.0, 4)},
    "driver_compound_share": {(1, "SOFT", 3, 0.6), (1, "HARD", 2, 0.4), (2, "HARD", 4, 0.8), (2, "SOFT", 1, 0.2), (3, "SOFT", 2, 1.0)},
    "late_lap_corrections": {(1, 1, 1, ts(2023, 5, 3))},
    "frequent_drivers_approx": {(1, 5, 5 / 12), (2, 5, 5 / 12), (3, 2, 2 / 12)},
    "tyre_degradation": {("S", "SOFT", 1.0, 4, 87.5, 4, 87.5), ("S", "SOFT", 2.0, 2, 94.5, 1, 98.0), ("S", "HARD", 1.0, 2, 93.5, 1, 95.0),
                         ("S", "HARD", 2.0, 2, 93.5, 1, 93.0), ("S", "HARD", 4.0, 1, 93.0, 1, 93.0)},
    "safety_car_laps": {(1, 1, 2, (1,)), (2, 0, 0, ())},
    "overtakes": {(1, 1, 1, 0), (1, 2, 0, 1), (1, 3, 0, 0), (2, 1, 0, 0), (2, 2, 0, 0)},
    "qualifying_order": {(1, 2, 1, 89_000, 1, 0), (1, 1, 2, 89_000, 2, 0)},
    "championship_standings": {(1, 1, "S", 2023, 25, 25, 1, 1), (1, 2, "S", 2023, 18, 18, 0, 2), (1, 3, "S", 2023, 10, 10, 0, 3),
                               (2, 2, "S", 2023, 25, 43, 1, 1), (2, 1, "S", 2023, 18, 43, 1, 1), (2, 3, "S", 2023, 0, 10, 0, 3)},
    "circuit_profile": {("X", 2, 1006 / 11, 0.2, 2 / 12, 0.5)},
    "pre_race_features": {(1, 1, 2, 0, None, None, None), (1, 2, 1, 0, None, None, None), (1, 3, None, 0, None, None, None),
                          (2, 1, None, 1, 1.0, 1.0, 1.0), (2, 2, None, 1, 2.0, 2.0, 2.0)},
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("two-races")), laps=LAPS, calendar=CALENDAR, entrants=ENTRANTS,
                        drivers=DRIVERS)


def plain(row):
    return tuple(tuple(v) if isinstance(v, list) else round(v, 9) + 0.0 if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, root, name):
    rows = [plain(r) for r in getattr(reports, name)(spark, root).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {plain(r) for r in EXPECTED[name]}


def test_classification_breaks_ties_by_laps_then_driver(spark, root):
    rows = reports.classification_report(spark, root).where("event_id = 1").orderBy("position").collect()
    assert [(r.title, r.driver_id, r.indicator) for r in rows] == [("A GP", 1, "[P1]"), ("A GP", 2, "[P2]"), ("A GP", 3, "[P3]")]


def test_rows_that_differ_in_nan_and_null_are_the_same(spark, root):
    rows = [lap(1, 1, 1, "SOFT", NAN, 1, NAN), lap(1, 1, 1, "SOFT", None, 1, None), lap(1, 1, NAN, None, 1.0, None, 1.0),
            lap(1, 2, 1, "SOFT", 1.0, 1, 1.0), lap(1, 2, 1, "SOFT", 1.0, 2, 1.0)]
    laps = spark.createDataFrame(rows, schemas.LAPS)
    assert [tuple(r) for r in lap_ops.lap_quality_report(laps).collect()] == [(1, "R", 5, 4, 2, 1, 1, 1, 1, 2)]


def test_holdout_ranking_orders_test_rows(spark):
    scored = spark.createDataFrame([(1, 5, "test", 2.0, 9.0), (1, 4, "test", 2.0, 9.0), (1, 6, "test", 1.0, 10.0), (1, 7, "train", 0.0, 0.0)],
                                   "event_id long, driver_id long, split string, label double, prediction double")
    assert {tuple(r) for r in m.holdout_race_ranking(scored).collect()} == {(1, 4, 1, 2), (1, 5, 2, 3), (1, 6, 3, 1)}


def test_guards_name_what_is_missing(spark, root, scratch):
    found = {r.check: (r.passed, r.message) for r in model_jobs.missing_input_guard(spark, root).collect()}
    assert found["stints_to_train_on"] == (True, None)
    assert not found["saved_model"][0] and "train" in found["saved_model"][1]
    empty = {r.check: r for r in model_jobs.missing_input_guard(spark, write_tables(spark, scratch)).collect()}
    assert "no stints" in empty["stints_to_train_on"].message


def test_predictions_name_features_filled_with_zero(spark, scratch, caplog):
    wet = [row[:7] + (row[7].replace("HARD", "WET"),) + row[8:] for row in LAPS]
    root = write_tables(spark, scratch, laps=wet, calendar=CALENDAR, entrants=ENTRANTS)
    path = model_jobs.train(spark, root, settings=m.ForestSettings(num_trees=2)).model_path
    with caplog.at_level(logging.WARNING):
        model_jobs.predict_races(spark, root, path)
    assert "compound_WET" in caplog.text and "compound_SOFT" not in caplog.text


def test_tyre_plans_and_predictions_agree(spark, root):
    run = model_jobs.train(spark, root, settings=m.ForestSettings(num_trees=5))
    grid = spark.createDataFrame([(7, 1, 1), (7, 2, 2)], "event_id long, driver_id long, start_position int")
    lists = spark.createDataFrame([(7, "C GP")], "event_id long, race_name string")
    plans = m.tyre_plan_comparison(run.model, grid).collect()
    usual = {r.driver_id: r.predicted_position for r in m.predict_races(run.model, lists, grid).collect()}
    assert {r.driver_id: r.predicted_position for r in plans if r.plan == "MEDIUM+SOFT"} == usual
    for driver in (1, 2):
        ranked = sorted((r.plan_rank, r.predicted_position, r.plan) for r in plans if r.driver_id == driver)
        assert [r[0] for r in ranked] == list(range(1, 8)) and [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)


def test_backtest_learns_from_earlier_seasons_only(spark):
    schema = "event_id long, driver_id long, year int, finish double, qualifying_position int, races_before long, mean_finish double, recent_finish double, circuit_finish double"
    rows = [(year * 10 + race, driver, year, float(driver) if (driver, year) != (3, 2020) else None, driver, race, None, None, None)
            for year in (2019, 2020, 2021) for race in range(3) for driver in range(1, 6)]
    settings = m.ForestSettings(num_trees=5)
    found = m.backtest(spark.createDataFrame(rows, schema), settings).collect()
    assert {r.year for r in found} == {2020, 2021}
    assert all(r.predicted_rank == r.driver_id and 1 <= r.predicted_finish <= 5 for r in found)
    changed = [r[:3] + (99.0,) + r[4:] if r[2] == 2021 else r for r in rows]
    again = m.backtest(spark.createDataFrame(changed, schema), settings).collect()
    assert {(r.event_id, r.driver_id, r.predicted_finish) for r in again} == {(r.event_id, r.driver_id, r.predicted_finish) for r in found}

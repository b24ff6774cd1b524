"""The forecast during a race: what it knows after each lap, and what it may not know."""

from __future__ import annotations

import random

import pytest
from conftest import ts
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators.live_forecast import IN_RACE, described_laps, forecast_errors, forecast_rows, in_race_forecast
from pitwall.operators.model import ForestSettings

SMALL = ForestSettings(num_trees=3, max_depth=4)
LAPS = "event_id long, driver_id long, lap_number int, lap_time_ms long, position double, pit_in boolean"
KNOWN = "event_id long, driver_id long, qualifying_position int, mean_finish double, recent_finish double"


def made_up_laps(events: range, seed: int = 5) -> list[tuple]:
    """Races of six drivers and twelve laps, some of them lost, without time or place, or numbered 0."""
    chance = random.Random(seed)
    return [(event, driver, lap, chance.choice([None, 90_000, 91_000 + 300 * driver, 95_000 + chance.randrange(900)]),
             chance.choice([None, float(driver)]), chance.choice([None, True, False]))
            for event in events for driver in range(1, 7) for lap in range(13) if chance.random() < 0.85]


def rows_of(spark, laps: list[tuple]):
    events = sorted({lap[0] for lap in laps})
    calendar = spark.createDataFrame([(e, "S", 2000 + e // 2, e, "Race", "conventional", "Track", ts(2000 + e // 2, 1 + e % 2, 1), "feed")
                                      for e in events], schemas.TABLES["calendar"])
    known = spark.createDataFrame([(e, 2, 3, 2.5, None) for e in events], KNOWN)
    return forecast_rows(spark.createDataFrame(laps, LAPS), calendar, known)


def test_laps_are_described_as_by_a_plain_search(spark):
    laps = made_up_laps(range(3))
    found = {tuple(r)[:3]: r for r in described_laps(spark.createDataFrame(laps, LAPS)).collect()}
    assert len(found) == len(laps)

    def mean_time(event: int, driver: int, lap: int, last: int | None = None) -> float | None:
        past = sorted(r[2:4] for r in laps if r[:2] == (event, driver) and r[2] <= lap)
        times = [time for number, time in (past[-last:] if last else past) if number >= 1 and time is not None]
        return sum(times) / len(times) if times else None

    for event, driver, lap, *_ in laps:
        row, past = found[event, driver, lap], sorted(r for r in laps if r[:2] == (event, driver) and r[2] <= lap)
        places = [r[4] for r in past if r[4] is not None]
        assert (row.first_place, row.place) == ((places[0], places[-1]) if places else (None, None))
        assert row.stops == sum(r[5] is True for r in past)
        others = [r[1] for r in laps if (r[0], r[2]) == (event, lap)]
        mean = {other: mean_time(event, other, lap) for other in others}
        order = sorted(others, key=lambda other: (mean[other] is None, (mean[other] or 0) * lap, other))
        assert (row.drivers, row.running_place) == (len(others), order.index(driver) + 1)
        for name, value in (("gap", {k: None if v is None else v * lap for k, v in mean.items()}),
                            ("recent_gap", {other: mean_time(event, other, lap, 5) for other in others})):
            expected = None if value[driver] is None else value[driver] - min(v for v in value.values() if v is not None)
            assert row[name] == (None if expected is None else pytest.approx(expected))


def test_later_laps_of_a_race_change_nothing(spark):
    laps = made_up_laps(range(6))
    cut = [lap for lap in laps if lap[0] != 5 or lap[2] <= 4]
    known = lambda rows: sorted(tuple(r) for r in rows.where("event_id = 5 and lap_number <= 4")
                                .select("driver_id", "lap_number", "running_place", "features").collect())
    assert known(rows_of(spark, cut)) == known(rows_of(spark, laps)) != []


def test_every_lap_after_the_first_season_is_predicted_within_earlier_places(spark):
    laps = [lap for lap in made_up_laps(range(6)) if lap[0] > 1 or lap[1] in (1, 2, 3)]
    rows = rows_of(spark, laps).cache()
    assert rows.where(F.size("features") != len(IN_RACE) + 3).isEmpty()
    forecast = in_race_forecast(rows, SMALL)
    found = forecast.collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(lap[:3] for lap in laps if lap[0] > 1)
    assert all(1 <= r.predicted_finish <= (3 if r.year == 2001 else 6) for r in found)
    by_lap = {}
    for r in sorted(found, key=lambda r: (r.predicted_finish, r.driver_id)):
        by_lap.setdefault((r.event_id, r.lap_number), []).append(r.predicted_rank)
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in by_lap.values())
    assert sorted(map(tuple, found)) == sorted(map(tuple, in_race_forecast(rows.repartition(5), SMALL).collect()))
    errors = forecast_errors(forecast).collect()
    assert sum(r["rows"] for r in errors) == len(found) and {r.quarter for r in errors} == {1, 2, 3, 4}
    assert in_race_forecast(rows.where("year = 2000"), SMALL).isEmpty()

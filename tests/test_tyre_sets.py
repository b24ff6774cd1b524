"""The break in a tyre set's pace against fitting every pair of lines by least squares."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from compare import duck_rows

from pitwall.operators.tyre_sets import tyre_cliff
from pitwall.plans import reports
from pitwall.plans.sql_equivalents import RACE_LAPS_CTE, RACES, with_ctes

CLEAN_LAPS = with_ctes(RACES, RACE_LAPS_CTE) + """SELECT event_id, driver_id, CAST(stint AS INTEGER), CAST(lap_number AS INTEGER), lap_time_ms
FROM versions WHERE version = 1 AND lower(CAST(stint AS VARCHAR)) NOT IN ('nan', '-nan') AND lap_time_ms IS NOT NULL
  AND NOT coalesce(pit_in, false) AND NOT coalesce(pit_out, false) AND NOT coalesce(contains(track_status, '4'), false) AND lap_number <> 1"""


def plain_cliff(points: list[tuple[int, int]]) -> tuple:
    x, y = np.array(sorted(points), float).T
    line = np.column_stack([np.ones_like(x), x])
    error = lambda design: (fit := np.linalg.lstsq(design, y, rcond=None)[0], float(((design @ fit - y) ** 2).sum()))
    fits = []
    for k in x[3:-3]:
        (_, before, more), left = error(np.column_stack([line, np.maximum(0, x - k)]))
        if more >= 1:
            fits.append((left, int(k), before, before + more))
    if not fits:
        return (len(x), None, None, None, None)
    left, lap, before, after = min(fits)
    return (len(x), lap, before, after, 1 - left / error(line)[1])


def same_cliffs(rows, clean: list[tuple]) -> None:
    sets: dict[tuple, list] = {}
    for event, driver, stint, lap, time in clean:
        sets.setdefault((event, driver, stint), []).append((lap, time))
    expected = {key: plain_cliff(points) for key, points in sets.items() if len(points) >= 7}
    found = {tuple(row)[:3]: tuple(row)[3:] for row in rows}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key][:2] == values[:2], key
        if values[1] is not None:
            assert found[key][2:] == pytest.approx(values[2:], rel=1e-6, abs=1e-6), key


def test_cliffs_of_the_landed_laps(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    same_cliffs(reports.tyre_cliff(spark, root).collect(), duck_rows(root, CLEAN_LAPS)[1])


def test_cliffs_of_made_up_tyre_sets(spark):
    draw, laps = random.Random(2), []
    for stint in range(1, 40):
        numbers, knee = sorted(draw.sample(range(2, 60), draw.randint(5, 25))), draw.randint(5, 40)
        slope, more = draw.randint(-20, 40), draw.randint(-30, 300)
        laps += [(1, 7, stint, lap, 90_000 + slope * lap + more * max(0, lap - knee) + draw.randint(-50, 50)) for lap in numbers]
    table = spark.createDataFrame([(event, driver, float(stint), lap, time, None, None, "1") for event, driver, stint, lap, time in laps] + [
        (1, 7, 1.0, 70, 10, True, None, None), (1, 7, 1.0, 71, 10, None, True, "1"), (1, 7, 1.0, 72, 10, None, None, "24"), (1, 7, 1.0, 1, 10, None, None, "1"),
        (1, 7, 1.0, 73, None, None, None, "1"), (1, 7, None, 74, 10, None, None, "1")],
        "event_id long, driver_id long, stint double, lap_number int, lap_time_ms long, pit_in boolean, pit_out boolean, track_status string")
    same_cliffs(tyre_cliff(table).collect(), laps)

"""Ratings and identities of drivers against plain versions."""

from __future__ import annotations

import math
import os
import random
import unicodedata

import numpy as np
import pytest
from compare import duck_rows

from pitwall import schemas
from pitwall.operators.identities import driver_identities
from pitwall.plans import reports
from pitwall.plans.sql_equivalents import LIVE_RACE_ORDER


def plain_ratings(places: list[tuple]) -> dict[int, tuple]:
    """Newton's method on the whole matrix."""
    ids = {driver: k for k, driver in enumerate(sorted({driver for _, driver, _ in places}))}
    races: dict[int, list] = {}
    for event, driver, position in places:
        races.setdefault(event, []).append((position, ids[driver]))
    won, starts = np.zeros((len(ids), len(ids))), np.zeros(len(ids), int)
    for race in races.values():
        race.sort()
        for k, (_, driver) in enumerate(race):
            starts[driver] += 1
            for _, behind in race[k + 1:]:
                won[driver, behind] += 1
    met, x = won + won.T, np.zeros(len(ids))
    for _ in range(100):
        p, q = 1 / (1 + np.exp(x[None] - x[:, None])), 1 / (1 + np.exp(-x))
        slope = won.sum(1) + 1 - (met * p).sum(1) - 2 * q
        curve = -met * p * (1 - p)
        curve[np.diag_indices(len(ids))] += -curve.sum(1) + 2 * q * (1 - q)
        x += np.clip(np.linalg.solve(curve, slope), -1, 1)
    return {driver: (starts[k], won[k].sum(), won[:, k].sum(), 1500 + 400 / math.log(10) * x[k]) for driver, k in ids.items()}


def same_ratings(rows, expected: dict[int, tuple]) -> None:
    assert {row.driver_id for row in rows} == set(expected)
    for row in rows:
        assert tuple(row)[1:4] == expected[row.driver_id][:3]
        assert row.rating == pytest.approx(expected[row.driver_id][3], abs=1e-4)


def test_ratings_equal_newton_on_the_whole_matrix(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    _, rows = duck_rows(root, LIVE_RACE_ORDER)
    same_ratings(reports.driver_ratings(spark, root).collect(), plain_ratings([row[:3] for row in rows]))


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[start + (len(a) == len(b)):] == b[start + 1:]


def plain_identities(rows: list[tuple]) -> set[tuple]:
    def plain(name: str) -> str:
        letters = [c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)]
        return " ".join("".join(letters).lower().split())
    people = sorted((row[0], plain(f"{row[2]} {row[3]}"), row[4], row[5]) for row in rows)
    person = {row[0]: row[0] for row in people}
    agree = lambda x, y: x == y or x is None or y is None
    links = [(a[0], b[0]) for k, a in enumerate(people) for b in people[k + 1:]
             if agree(a[2], b[2]) and agree(a[3], b[3]) and one_edit(a[1], b[1])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if person[a] != person[b]:
                person[a] = person[b] = min(person[a], person[b])
                changed = True
    return {(driver, who, list(person.values()).count(who)) for driver, who in person.items()}


@pytest.mark.parametrize("folder", ["odd", "made up"])
def test_identities_equal_comparing_all_pairs(spark, data_dir, folder):
    if folder == "odd":
        register = spark.read.parquet(os.path.join(data_dir, folder, "drivers.parquet"))
    else:
        draw = random.Random(11)
        names = ["Ana", "Anna", "Änna", "ANA ", "Hanna", "Ann", "An", "A", "", "Bo", "Böb", "Bob", "  Bo  b"]
        rows = [(k, "X", draw.choice(names), draw.choice(["Li", "Lee", "Le", "Zu", ""]), draw.choice([None, "GER", "FRA"]),
                 draw.choice([None, 1990, 1991])) for k in range(90)]
        register = spark.createDataFrame(rows, schemas.TABLES["drivers"]).repartition(3)
    rows = [tuple(row) for row in register.collect()]
    found = driver_identities(register).collect()
    assert len(found) == len(rows)
    assert set(map(tuple, found)) == plain_identities(rows)

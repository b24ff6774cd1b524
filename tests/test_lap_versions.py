"""The choice of one version per lap, checked against a plain Python implementation on random
lap tables full of copies, corrections, ties, NaN and nulls."""

from __future__ import annotations

import datetime as dt
import math
import random

from conftest import write_tables

from pitwall.plans import reports

CALENDAR = [(1, "ABC-000-00", 2024, 1, "A GP", "conventional", "A", dt.datetime(2024, 3, 1), "feed"),
            (2, "ABC-000-00", 2024, 2, "B GP", "conventional", "B", dt.datetime(2024, 4, 1), "feed")]
ENTRANTS = [(e, "R", d, str(d), "XXX", "T") for e in (1, 2) for d in (10, 11, 12)]


def random_laps(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    stamps = [dt.datetime(2024, 3, 1, 14) + dt.timedelta(days=k) for k in range(3)]

    def maybe(values):
        return rng.choice(values)

    rows = []
    for _ in range(n):
        row = (maybe([1, 2]), maybe(["R", "R", "R", "Q"]), maybe([10, 11, 12, 13]), maybe(["5", "7"]),
               maybe(["AAA", "BBB"]), maybe([1.0, 2.0, 3.0, float("nan"), None]), maybe([1.0, 2.0]),
               maybe(["SOFT", "HARD", None]), maybe([1.0, 5.0]), maybe([90000, 91000, None]),
               maybe([1.0, 2.0, float("nan"), None]), maybe([True, False, None]), maybe([True, False]),
               maybe(["1", "4"]), maybe([True, False, None]), maybe(stamps))
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
    return rows


def _key(value):
    """Sort key putting None lowest, NaN above all numbers."""
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (1, value)


def expected_versions(rows: list[tuple]) -> set[tuple]:
    def clean(v):
        return None if isinstance(v, float) and math.isnan(v) else v

    best: dict[tuple, tuple] = {}
    for r in rows:
        (event, session, driver, car, code, lap, stint, compound, life, ms, pos, pit_in, pit_out,
         status, deleted, recorded) = r
        lap, pos = clean(lap), clean(pos)
        if session != "R" or lap is None or driver == 13:
            continue
        order = (recorded, _key(ms), _key(pos), _key(session), _key(car), _key(code), _key(stint),
                 _key(compound), _key(life), _key(pit_in), _key(pit_out), _key(status), _key(deleted))
        key = (event, driver, lap)
        if key not in best or order > best[key][0]:
            best[key] = (order, (event, driver, int(lap), compound, ms, pos, pit_in, recorded))
    return {v for _, v in best.values()}


def test_lap_versions_match_a_plain_implementation(spark, tmp_path):
    for seed in (1, 2, 3):
        laps = random_laps(seed, 400)
        root = write_tables(spark, str(tmp_path / str(seed)), calendar=CALENDAR, entrants=ENTRANTS, laps=laps)
        got = {tuple(r) for r in reports.race_laps(spark, root).collect()}
        assert got == expected_versions(laps)

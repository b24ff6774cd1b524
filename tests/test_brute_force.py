"""Approximate and parsing jobs checked against brute-force computations in Python."""

from __future__ import annotations

import bisect
import os
import random
import re

from pyspark.sql import functions as F
from pitwall.plans import reports


def test_lap_time_quantiles_are_within_the_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    times: dict[int, list[float]] = {}
    for r in reports.race_laps(spark, root).where("lap_time_ms IS NOT NULL").collect():
        times.setdefault(r.event_id, []).append(r.lap_time_ms / 1000)
    result = reports.lap_time_quantiles(spark, root).collect()
    assert {r.event_id for r in result} == set(times)
    for r in result:
        values = sorted(times[r.event_id])
        n = len(values)
        assert r.laps == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            rank = bisect.bisect_right(values, v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_distinct_driver_estimates_are_close(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    exact = (reports.race_laps(spark, root).join(spark.read.parquet(os.path.join(root, "calendar.parquet"))
                                               .select("event_id", "series", "year"), "event_id")
             .groupBy("series", "year").agg(F.countDistinct("driver_id").alias("exact")))
    rows = reports.distinct_drivers_per_season(spark, root).join(exact, ["series", "year"]).collect()
    assert rows
    for r in rows:
        if r.exact < 100:
            assert r.drivers == r.exact
        else:
            assert abs(r.drivers - r.exact) <= 0.05 * r.exact


def _python_lap_time(text: str):
    m = re.fullmatch(r"([0-9]+):([0-5][0-9])\.([0-9]{3})", text)
    if m:
        return int(m.group(1)) * 60000 + int(m.group(2)) * 1000 + int(m.group(3))
    m = re.fullmatch(r"([0-9]+)\.([0-9]{3})", text)
    if m:
        return int(m.group(1)) * 1000 + int(m.group(2))
    return None

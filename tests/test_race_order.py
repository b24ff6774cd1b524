"""The live race order under restarts, late rows, corrections and closed drivers."""

from __future__ import annotations

import os

from compare import diff
from conftest import ts, write_tables
from pitwall.sources.tables import stream_table
from pitwall.streaming.race_order import current_crossings, live_race_order


def lap(driver: int, number: float, time: int | None, minute: int, event: int = 1, month: int = 5) -> tuple:
    return (event, "R", driver, str(driver), "AAA", number, 1.0, "SOFT", 1.0, time, 1.0, False, False, "1", False, ts(2024, month, 1, 12, minute))


def test_order_follows_the_laps_until_a_driver_is_closed(spark, scratch):
    calendar = [(event, "S", 2024, event, "Race", "conventional", "Track", ts(2024, 5, 1), "feed") for event in (1, 2)]
    entrants = [(event, "R", driver, str(driver), "AAA", "Team") for event in (1, 2) for driver in (1, 2)]
    feed, work = os.path.join(scratch, "feed"), os.path.join(scratch, "work")
    root = write_tables(spark, os.path.join(scratch, "tables"), calendar=calendar, entrants=entrants)

    def after(*laps: tuple) -> list[tuple]:
        """The order of race 1 after these further laps."""
        rows = spark.createDataFrame(laps, spark.read.parquet(os.path.join(root, "laps.parquet")).schema)
        rows.coalesce(1).write.mode("append").parquet(os.path.join(feed, "laps.parquet"))
        order = live_race_order(spark, root, work_dir=work, source_root=feed, close_after_days=20)
        return sorted(tuple(row)[1:] for row in order.where("event_id = 1").collect())

    first = after(lap(1, 1.0, 100, 1), lap(2, 1.0, 90, 1), lap(2, 2.0, None, 2), lap(1, 2.0, 70, 2), lap(1, 2.0, 100, 3),
                  lap(1, float("nan"), 5, 4), lap(1, 0.0, 5, 4))
    assert first == [(1, 2, 2, 200, 0, 20), (2, 1, 2, 180, 0, 0)]
    assert after(lap(1, 1.0, 50, 9, event=2, month=6)) == first  # race 1 is closed by now
    assert after(lap(1, 3.0, 100, 10, month=6)) == first


def test_a_lap_that_arrived_at_an_unknown_time_counts_without_its_time(spark, scratch):
    calendar = [(1, "S", 2024, 1, "Race", "conventional", "Track", ts(2024, 5, 1), "feed")]
    laps = [lap(1, 1.0, 100, 1), lap(1, 2.0, 120, 2), lap(1, 2.0, 900, 3)[:-1] + (None,), lap(1, 3.0, 900, 3)[:-1] + (None,)]
    root = write_tables(spark, os.path.join(scratch, "tables"), calendar=calendar, entrants=[(1, "R", 1, "1", "AAA", "Team")], laps=laps)
    assert [tuple(row) for row in live_race_order(spark, root).collect()] == [(1, 1, 1, 3, 320, 0, 0)]


def test_each_driver_brings_one_column_besides_the_keys(spark, data_dir):
    laps = stream_table(spark, os.path.join(data_dir, "sf0.001"), "laps", None)
    for days, columns in ((None, ["event_id", "driver_id", "version"]), (20, ["event_id", "driver_id", "version", "recorded_at"])):
        rows = current_crossings(laps, days)._jdf.queryExecution().analyzed().children().head()
        assert [rows.output().apply(i).name() for i in range(rows.output().size())] == columns

"""Entry lists and hand-keyed timing sheets on small hand-built tables with odd values."""

from __future__ import annotations

import pytest
from conftest import ts, write_tables
from pitwall.plans import reports

DRIVERS = [(d, f"D{d}", "A", "B", None, None) for d in (1, 2, 3, 4)]

LISTS = [
    (10, 100, "Alpha GP", ts(2026, 3, 1), [1, 2, 3]),
    (11, 100, "Alpha Grand Prix", ts(2026, 3, 2), [3, None, 2, 3, 9, 1]),
    (12, 200, "Beta GP", ts(2026, 3, 1), None),
    (13, 300, "Gamma GP", ts(2026, 3, 1), []),
    (14, 400, "Delta GP", ts(2026, 3, 1), [4, 1]),
    (15, 400, "Delta GP", ts(2026, 3, 1), [1, 4]),
]


@pytest.fixture(scope="module")
def lists_root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("lists")), drivers=DRIVERS, entry_lists=LISTS)


def test_latest_lists_are_cleaned_and_defaulted(spark, lists_root):
    rows = {r.event_id: r for r in reports.latest_entry_lists(spark, lists_root, default_drivers=[4, 2]).collect()}
    assert (rows[100].list_id, rows[100].race_name, rows[100].drivers, rows[100].defaulted) == (
        11, "Alpha Grand Prix", [3, 2, 9, 1], False)
    assert (rows[200].drivers, rows[200].defaulted) == ([4, 2], True)
    assert (rows[300].drivers, rows[300].defaulted) == ([], False)
    assert rows[400].list_id == 15


def test_grid_positions_number_each_list(spark, lists_root):
    grid = {}
    for r in reports.grid_positions(spark, lists_root).collect():
        grid.setdefault(r.event_id, []).append((r.start_position, r.driver_id))
    assert sorted(grid[100]) == [(1, 3), (2, 2), (3, 9), (4, 1)]
    assert 300 not in grid and 200 not in grid


def test_entry_list_issues(spark, lists_root):
    rows = {r.list_id: r for r in reports.entry_list_issues(spark, lists_root).collect()}
    r = rows[11]
    assert (r.null_list, r.empty_list, r.null_ids, r.repeated_ids, r.unknown_ids, r.superseded) == (
        False, False, 1, 1, 1, False)
    assert rows[10].superseded and rows[14].superseded and not rows[15].superseded
    assert (rows[12].null_list, rows[12].null_ids, rows[12].repeated_ids, rows[12].unknown_ids) == (True, 0, 0, 0)
    assert rows[13].empty_list


CALENDAR = [
    (1, "ABC-000-00", 2020, 1, "Manual GP", "conventional", "A", ts(2020, 3, 1), "manual"),
    (2, "ABC-000-00", 2020, 2, "Bad GP", "conventional", "B", ts(2020, 4, 1), "manual"),
    (3, "ABC-000-00", 2020, 3, "Feed GP", "conventional", "C", ts(2020, 5, 1), "feed"),
]


def sheet(row_id, event, driver_ref, lap, lap_time, position, compound, session="R"):
    return (row_id, event, session, "7", driver_ref, lap, lap_time, position, compound, "sheet.csv", ts(2020, 6, 1))


SHEETS = [
    sheet(1, 1, " 7 ", "1", "1:30.750", "2", "s"),
    sheet(2, 1, "7", " 2", "91.250", "", "Soft"),
    sheet(3, 1, "7", "3", "", "1", "H"),
    sheet(4, 1, "7", "3", "1:29.000", "1", "inter"),
    sheet(5, 1, "8", "1", "1:31.000", "3", ""),
    sheet(6, 1, "8", "2", "1:31.500", "3", "W "),
    sheet(7, 1, "7", "x", "DNF", "P1", "S", session="Q"),
    # Garbage as typed on a scanned sheet, made up for the test.
    sheet(8, 2, "7", "1", "DNF", "2", "S"),
    sheet(9, 2, "abc", "0", "1:75.000", "P6", "M"),
    sheet(10, 2, "7", "2", "1:30.000", "0", "M"),
    sheet(11, 3, "7", "bad", "bad", "bad", "S"),
]


@pytest.fixture(scope="module")
def sheets_root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("sheets")), calendar=CALENDAR, timing_sheets=SHEETS)


def test_quarantine_lists_each_failed_field(spark, sheets_root):
    rows = reports.quarantine_races(spark, sheets_root).collect()
    assert [(r.event_id, r.bad_rows, r.reasons, r.first_bad_row) for r in rows] == [
        (2, 3, ["driver_ref", "lap", "lap_time", "position"], 8)]


def test_accepted_sheets_parse_into_stints(spark, sheets_root):
    rows = {(r.event_id, r.driver_id, r.compound): r for r in reports.manual_stints(spark, sheets_root).collect()}
    assert set(rows) == {(1, 7, "SOFT"), (1, 7, "INTERMEDIATE"), (1, 8, "WET")}
    soft = rows[(1, 7, "SOFT")]
    assert (soft.stint_start_lap, soft.stint_end_lap, soft.stint_length) == (1, 2, 2)
    assert soft.avg_lap_time == pytest.approx((90.750 + 91.250) / 2)
    assert (soft.start_position, soft.end_position) == (2.0, 2.0)
    assert rows[(1, 7, "INTERMEDIATE")].avg_lap_time == 89.0


def test_combined_stints_keep_both_sources(spark, sheets_root):
    rows = reports.combined_stints(spark, sheets_root).collect()
    assert {r.source for r in rows} == {"manual"}
    assert {r.event_name for r in rows} == {"Manual GP"}

"""Comparison of a Spark result with the rows of an SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["drivers", "calendar", "entrants", "laps", "timing_sheets", "entry_lists"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the landed tables of ``root``, registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalised(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def diff(spark_rows, sql_rows, digits: int = 9, show: int = 5) -> str:
    """Empty when both hold the same rows (any order, floats to ``digits`` significant digits)."""
    a, b = normalised(spark_rows, digits), normalised(sql_rows, digits)
    if a == b:
        return ""
    only_a = [r for r in a if r not in b][:show]
    only_b = [r for r in b if r not in a][:show]
    return f"spark {len(a)} rows, sql {len(b)} rows\n only spark: {only_a}\n only sql: {only_b}"

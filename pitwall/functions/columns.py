"""Scalar column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result tiers of a finishing order: the podium places, then the other
# points-scoring places 4 to 10, then nothing.
PODIUM_TIERS = {1: "[P1]", 2: "[P2]", 3: "[P3]"}
POINTS_TIER = "[POINTS]"
LAST_POINTS_PLACE = 10


def nan_to_null(c: Column) -> Column:
    """Missing values arrive as NaN or null; treat both as null."""
    return F.when(~F.isnan(c), c)


def coerce_numeric(c: Column) -> Column:
    """A value read as a number; text that does not parse, NaN and null all become 0."""
    return F.coalesce(nan_to_null(c.try_cast("double")), F.lit(0.0))


def duration_seconds(c: Column, unit: str = "ms") -> Column:
    """Lap time in fractional seconds; missing stays missing.

    ``unit`` names how the input holds the duration: ``ms`` or ``ns`` integers,
    or ``interval`` for a day-time interval (cast through a decimal, because an
    interval cannot be cast to a double directly).
    """
    if unit == "ms":
        return c / F.lit(1000.0)
    if unit == "ns":
        return c / F.lit(1e9)
    if unit == "interval":
        return c.cast("decimal(18,6)").cast("double")
    raise ValueError(f"unknown duration unit {unit!r}")


def race_key(year: Column, round_: Column, event_name: Column) -> Column:
    """Storage key of a race: ``2023_round_01_Alpha_Grand_Prix``.

    Every space of the name becomes an underscore; nothing is trimmed.
    """
    return F.format_string("%d_round_%02d_%s", year, round_, F.replace(event_name, F.lit(" "), F.lit("_")))


def result_tier(position: Column) -> Column:
    """Tier label of a finishing position: podium, points or empty."""
    expr = F.when(position <= LAST_POINTS_PLACE, F.lit(POINTS_TIER))
    for place in sorted(PODIUM_TIERS, reverse=True):
        expr = F.when(position == place, F.lit(PODIUM_TIERS[place])).otherwise(expr)
    return F.coalesce(expr, F.lit(""))


def report_line(position: Column, driver: Column, indicator: Column) -> Column:
    """Printable result line: right-aligned rank, driver and tier."""
    return F.format_string("%2d. %s %s", position, driver, indicator)


def seeded_bucket(seed: int, *keys: Column, buckets: int = 100) -> Column:
    """Stable bucket of a row key: MD5 of ``seed|key1|key2...`` in lower-case hex,
    first eight hex digits read as an unsigned integer, modulo ``buckets``.

    It depends only on the key, never on partitioning or row order.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets))


def _unit_uniform(seed: int, stream: int, *keys: Column) -> Column:
    """A uniform draw in the open interval (0, 1) fixed by seed, stream and key."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *keys)
    mantissa = F.pmod(h, F.lit(1 << 53)).cast("double")
    return (mantissa + F.lit(0.5)) / F.lit(float(1 << 53))


def seeded_normal_pair(seed: int, *keys: Column) -> tuple[Column, Column]:
    """Two independent standard normal draws fixed by the seed and the row key.

    The Box-Muller transform of two keyed uniforms: the same key gives the
    same values on any partitioning.
    """
    u1 = _unit_uniform(seed, 1, *keys)
    u2 = _unit_uniform(seed, 2, *keys)
    radius = F.sqrt(F.lit(-2.0) * F.log(u1))
    angle = F.lit(2.0 * math.pi) * u2
    return radius * F.cos(angle), radius * F.sin(angle)

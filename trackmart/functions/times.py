"""Conversions between epoch milliseconds and UTC timestamps and dates.

All conversions use interval arithmetic on `timestamp_ntz`, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    month,
    try_multiply,
    weekofyear,
    when,
    year,
)

from trackmart.functions.numbers import floor_to_multiple

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def utc_time(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, preserving fractional seconds. Returns null on overflow."""
    elapsed = try_multiply(expr("INTERVAL '0.001' SECOND"), millis)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def utc_second(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp rounded down to the second."""
    return utc_time(floor_to_multiple(millis, SECOND_MS))


def utc_hour(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp rounded down to the hour."""
    return utc_time(floor_to_multiple(millis, HOUR_MS))


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return utc_time(millis).cast("date")


def clamp_epoch_ms(millis: Column) -> Column:
    """Clamp epoch milliseconds to the years 1970 to 2099 to guard against faulty clocks."""
    min_ms = epoch_ms(date(1970, 1, 1))
    max_ms = epoch_ms(date(2099, 12, 31))
    return when(millis < min_ms, min_ms).when(millis > max_ms, max_ms).otherwise(millis)


def partition_date(millis: Column) -> Column:
    """Return the UTC partition date, clamped so that bad timestamps cannot create an unbounded number of partitions."""
    return utc_date(clamp_epoch_ms(millis))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return date_sub(day, F.weekday(day))


def calendar_parts(
    timestamp: Column, weekday_zero: Literal["monday", "sunday"]
) -> list[Column]:
    """Return the time dimension columns. `week` is the ISO week, but `year` is the calendar year."""
    if weekday_zero not in ("monday", "sunday"):
        raise ValueError(
            f"weekday_zero must be 'monday' or 'sunday', not {weekday_zero!r}"
        )
    weekday = (
        F.weekday(timestamp) if weekday_zero == "monday" else dayofweek(timestamp) - 1
    )
    return [
        hour(timestamp).alias("hour"),
        dayofmonth(timestamp).alias("day"),
        weekofyear(timestamp).alias("week"),
        month(timestamp).alias("month"),
        year(timestamp).alias("year"),
        weekday.alias("weekday"),
    ]


def date_in_filter(column: str, dates: Iterable[date | str]) -> Column:
    """Build an IN predicate on a date column that Spark can use for partition pruning and file skipping."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return expr(f"{column} IN ({date_literals})" if date_literals else "false")


def epoch_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS

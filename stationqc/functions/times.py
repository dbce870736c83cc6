"""Date and time arithmetic on logger timestamps.

Logger timestamps have no time zone. ``date_trunc``, ``timestamp_diff`` and ``unix_timestamp`` would
apply the session time zone and shift them around daylight-saving transitions, so these functions count
intervals from a fixed origin instead.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_add,
    date_sub,
    datediff,
    dayofyear,
    expr,
    lit,
    next_day,
    pmod,
    trunc,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Midnight on a Monday before any real timestamp, so interval indexes are never negative and hours,
# days and weeks all align with interval boundaries.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def interval_literal(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def timestamp_literal(value: datetime | date) -> Column:
    """Convert ``value`` to a ``timestamp_ntz`` literal, treating a date as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def intervals_between(
    start: Column | str, end: Column | str, step: timedelta
) -> Column:
    """Return the number of whole intervals of length ``step`` from ``start`` to ``end``."""
    return call_function("div", _column(end) - _column(start), interval_literal(step))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return intervals_between(start, end, MICROSECOND) / 1e6


def interval_index(ts: Column | str, step: timedelta) -> Column:
    """Return the index of the interval of length ``step`` that contains ``ts``."""
    return intervals_between(expr(_ORIGIN), ts, step)


def interval_start(index: Column | str, step: timedelta) -> Column:
    """Return the start timestamp for an index produced by :func:`interval_index`."""
    return expr(_ORIGIN) + interval_literal(step) * _column(index)


def interval_offset(ts: Column | str, step: timedelta) -> Column:
    """Return the microseconds since the interval start; timestamps with equal offsets share a grid."""
    return interval_index(ts, MICROSECOND) % (step // MICROSECOND)


def floor_timestamp(ts: Column | str, step: timedelta) -> Column:
    """Round ``ts`` down to the start of its interval of length ``step``."""
    return interval_start(interval_index(ts, step), step)


def calendar_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts``."""
    return _column(ts).cast("date")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month containing ``ts``."""
    return trunc(calendar_date(ts), "month")


def week_end(ts: Column | str) -> Column:
    """Return the last day of the Monday-to-Sunday week containing ``ts``."""
    return next_day(date_sub(calendar_date(ts), 1), "SUN")


def period_end(day: Column, first_end: Column, weeks: int) -> Column:
    """Return the first period end on or after ``day``; periods end every ``weeks`` weeks from ``first_end``."""
    return date_add(day, pmod(datediff(first_end, day), lit(7 * weeks)))


def water_year(ts: Column | str, start_month: int = 10) -> Column:
    """Return the hydrological year of ``ts``, labelled by the calendar year in which it ends."""
    return year(add_months(calendar_date(ts), (13 - start_month) % 12))


def in_season(ts: Column | str, after: int = 182, through: int = 259) -> Column:
    """Check whether the day of year is in ``(after, through]``; defaults to the snow-free summer."""
    return dayofyear(ts).between(after + 1, through)

"""Date and time arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(text: str) -> Column:
    """Return a timestamp literal without a time zone, such as ``timestamp_ntz_literal("2025-01-01")``."""
    return F.lit(text).cast("timestamp_ntz")


def calendar_day(timestamp: Column) -> Column:
    """Return the date part of a timestamp."""
    return timestamp.cast("date")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(calendar_day(timestamp), "month")


def months_apart(start: Column, end: Column) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``.

    Subtraction is used because ``timestamp_diff`` converts through the session time zone and shifts
    timestamps that fall into a daylight-saving gap.
    """
    return (end - start).cast("long")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since 1970-01-01, without time zone conversion."""
    return elapsed_seconds(timestamp_ntz_literal("1970-01-01"), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``. The inverse of :func:`to_epoch_seconds`."""
    return timestamp_ntz_literal("1970-01-01") + seconds.cast("interval second")


def stay_days(start: Column, end: Column) -> Column:
    """Return the length of stay in whole 24-hour periods, so 15:00 to 10:00 the next day is 0."""
    return F.floor(elapsed_seconds(start, end) / SECONDS_PER_DAY)


def checkin_month(checkin: Column) -> Column:
    """Return the month of the year, from 1 to 12."""
    return F.month(calendar_day(checkin))


def checkin_weekday(checkin: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(calendar_day(checkin))

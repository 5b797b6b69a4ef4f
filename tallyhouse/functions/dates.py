"""Calendar arithmetic on wall-clock timestamps, independent of the session's time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    get,
    lit,
    month,
    to_date,
    trunc,
    weekday,
    year,
)

_WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def as_date(value: date | str) -> date:
    """A date parameter, given as a date or as month/day/year text."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    try:
        return datetime.strptime(value, "%m/%d/%Y").date()
    except (TypeError, ValueError):
        raise ValueError(f"{value!r} is not a date in month/day/year form") from None


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:59 to 00:01 is one day."""
    return datediff(end, start)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``: 31 January to 1 February is one month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English weekday name, such as ``Monday``."""
    return get(lit(_WEEKDAYS), weekday(timestamp))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(to_date(timestamp), "week")


def to_microseconds(timestamp_col: str) -> Column:
    """Convert a wall-clock timestamp to epoch microseconds, ignoring the session time zone."""
    since_epoch = col(timestamp_col) - lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(19,6)") * 1_000_000).cast("long")

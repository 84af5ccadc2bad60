"""Date parsing and arithmetic. Invalid dates and dates outside the years 1 to 9999 become null."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    date_from_unix_date,
    lit,
    lower,
    nullifzero,
    pmod,
    split,
    timestamp_micros,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MONTH_NAMES = "january february march april may june july august september october november december"

_EPOCH = date(1970, 1, 1)
_FIRST_DAY = (date.min - _EPOCH).days
_LAST_DAY = (date.max - _EPOCH).days


def month_number(name: Column | str) -> Column:
    """Return 1 to 12 for a full English month name (case-insensitive), otherwise null."""
    return nullifzero(array_position(split(lit(MONTH_NAMES), " "), lower(name))).cast(
        "int"
    )


def date_from_parts(year: str, month_name: str, day: str) -> Column:
    """Build a date from year, full English month name and day-of-month columns."""
    valid_year = when(col(year).between(date.min.year, date.max.year), col(year))
    zero = lit(0)
    return try_make_timestamp_ntz(
        valid_year, month_number(month_name), col(day), zero, zero, zero
    ).cast("date")


def parse_date(text: str, pattern: str | None = None) -> Column:
    """Parse a date using a Spark datetime pattern. Defaults to year-month-day with a four-digit year."""
    raw_date = col(text)
    if pattern is not None:
        # Parse as UTC, since the session time zone could shift or reject some local times.
        return shift_date(
            utc_date(
                try_to_timestamp(concat(raw_date, lit(" Z")), lit(f"{pattern} X"))
            ),
            lit(0),
        )
    return when(
        raw_date.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
        raw_date.try_cast("date"),
    )


def shift_date(start_date: Column, days: Column) -> Column:
    """Add ``days`` to a date. Negative values shift it backwards."""
    epoch_days = unix_date(start_date) + days.cast("bigint")
    return date_from_unix_date(
        when(epoch_days.between(_FIRST_DAY, _LAST_DAY), epoch_days).cast("int")
    )


def microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def elapsed_microseconds(start: str, end: str) -> Column:
    """Return microseconds from ``start`` to ``end``. Interval arithmetic would be affected by session time zone DST."""
    return unix_micros(end) - unix_micros(start)


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + microseconds(offset))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day or other interval, regardless of session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(microseconds(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of session time zone."""
    one_day = timedelta(days=1)
    return date_from_unix_date(
        (unix_seconds(floor_time(timestamp, one_day)) / one_day.total_seconds()).cast(
            "int"
        )
    )

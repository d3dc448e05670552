"""Date parsing and conversion helpers. All results are independent of the session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    format_string,
    from_utc_timestamp,
    length,
    lit,
    month,
    raise_error,
    sequence,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Range of epoch seconds that falls within years 1 to 9999 in every time zone.
EPOCH_RANGE = (-62_135_510_400, 253_402_214_399)


def leading_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of ``text``, ignoring any time and zone; return null if it is invalid."""
    return when(
        text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"), text.substr(1, 10).try_cast("date")
    )


def parse_date(text: Column, *, strict: bool = False) -> Column:
    """Parse an exact ``yyyy-MM-dd`` string. Invalid input returns null, or raises an error if ``strict``."""
    parsed_date = when(length(text) == 10, leading_date(text))
    if not strict:
        return parsed_date
    parse_error = raise_error(format_string("Not a yyyy-MM-dd date: '%s'", text))
    return when(text.isNotNull(), coalesce(parsed_date, parse_error))


def epoch_to_local_date(epoch_seconds: Column, zone: str) -> Column:
    """Convert epoch seconds to the local date in ``zone``."""
    local_seconds = unix_seconds(
        from_utc_timestamp(timestamp_seconds(epoch_seconds), zone)
    )
    return date_from_unix_date(floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def day_range(first: Column, last: Column) -> Column:
    """Return the dates from ``first`` to ``last`` inclusive; reversed bounds give null, not a descending sequence."""
    return when(first <= last, sequence(first, last))


def count_days_inclusive(first: Column, last: Column) -> Column:
    """Count the days from ``first`` to ``last`` inclusive."""
    return datediff(last, first) + 1


def to_year_month(day: Column | str) -> Column:
    """Convert a date column to a ``yyyyMM`` integer, such as 202304."""
    return 100 * year(day) + month(day)


def date_to_year_month(day: date) -> int:
    """Convert a Python date to a ``yyyyMM`` integer, matching ``to_year_month``."""
    return 100 * day.year + day.month


def day_label(day: Column) -> Column:
    """Format a date for display on the board, such as ``Sunday, 04-30``."""
    return date_format(day, "EEEE, MM-dd")


def date_literal(day: date | None) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000, which can appear in dirty data."""
    return lit(day and day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, truncated to the second."""
    return lit(timestamp.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def combine_date_and_time(day: Column, time_of_day: time) -> Column:
    """Combine ``day`` and ``time_of_day`` into a ``timestamp_ntz``."""
    seconds = 3600 * time_of_day.hour + 60 * time_of_day.minute + time_of_day.second
    return timestamp_add("SECOND", lit(seconds), day.cast("timestamp_ntz"))

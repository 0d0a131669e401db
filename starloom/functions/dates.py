"""Date and time expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    get,
    hour,
    lit,
    lower,
    make_dt_interval,
    sequence,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from starloom.functions.numbers import matches_fully
from starloom.functions.text import map_values

# Integer date part columns. Values are kept as reported and may not form a valid date.
DATE_COLUMNS = ("year", "month", "day")

# Full English month and weekday names in calendar order, lowercased to match cleaned text.
MONTH_NAMES = "january february march april may june july august september october november december".split()
WEEKDAY_NAMES = "monday tuesday wednesday thursday friday saturday sunday".split()

SECONDS_PER_HOUR = 3600


def month_number(name: Column) -> Column:
    """Convert a full month name (case-insensitive) to 1-12, or null if it is not recognized."""
    return map_values(
        lower(name),
        {month: number for number, month in enumerate(MONTH_NAMES, 1)},
        "int",
    )


def weekday_name(date: Column) -> Column:
    """Return the lowercase weekday name of a date."""
    return get(lit(WEEKDAY_NAMES), weekday(date))


def is_weekend(date: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date) >= WEEKDAY_NAMES.index("saturday")


def calendar_date() -> Column:
    """Build a date from the year, month and day columns, or return null if the date is invalid."""
    midnight = [lit(0)] * 3
    return try_make_timestamp_ntz(*DATE_COLUMNS, *midnight).cast("date")


def format_date_parts() -> Column:
    """Format the year, month and day columns as YYYY-MM-DD without validating the date."""
    return format_string("%04d-%02d-%02d", *DATE_COLUMNS)


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string as a date, or return null if it is invalid."""
    return when(
        matches_fully(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def in_years(year: Column, years: range) -> Column:
    """Return true where ``year`` is within the contiguous range ``years``."""
    return year.between(years[0], years[-1])


def dates_in_years(years: range) -> Column:
    """Return an array of all dates in the contiguous range ``years``."""
    return sequence(
        lit(datetime.date(years[0], 1, 1)), lit(datetime.date(years[-1], 12, 31))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).try_cast("decimal(18,6)")


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add an integer number of hours to a timestamp."""
    return timestamp + make_dt_interval(hours=hours)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), hour(timestamp))

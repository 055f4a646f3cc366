"""Date parts, UTC time buckets and lenient timestamp parsing."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    regexp_replace,
    substring,
    timestamp_seconds,
    trim,
    unix_date,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})\z"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
_EPOCH_PATTERN = r"\A[0-9]{10}\z"


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def year_month(date_col: Column | str) -> Column:
    """Return the year and month of a date as a yyyymm integer."""
    return year(date_col) * 100 + month(date_col)


def day_of_week(date_col: Column | str) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7). Spark's ``dayofweek`` starts on Sunday."""
    return weekday(date_col) + 1


def in_year_range(date_col: str, years: tuple[int, int] | None) -> Column:
    """Check whether a date is in an inclusive range of years; ``None`` matches all years.

    Uses a date range predicate, which lets Parquet skip row groups; ``year(date_col)`` cannot be pushed down.
    """
    if years is None:
        return lit(True)
    start_year, end_year = years
    return col(date_col).between(
        date_literal(dt.date(start_year, 1, 1)), date_literal(dt.date(end_year, 12, 31))
    )


def date_literal(date: dt.date) -> Column:
    """Create a date literal that is independent of the JVM's default time zone."""
    return expr(f"DATE '{date.isoformat()}'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def parse_timestamp(text: Column | str) -> Column:
    """Parse a string as a timestamp, returning null for malformed input and invalid dates.

    Supported formats: ``yyyy-mm-dd``, ``yyyy/mm/dd`` and ``yyyymmdd``; ``yyyy-mm-dd``
    followed by a space or ``T``, ``hh:mm:ss`` and optionally ``Z`` or ``+hh:mm``; ten-digit epoch
    seconds. Surrounding spaces are ignored, and values without an offset are treated as UTC.
    """
    trimmed = trim(text)
    iso = regexp_replace(trimmed, _DATE_PATTERN, "$1-$3-$4T00:00:00")

    def parse_two_digits(position: int) -> Column:
        return concat(lit("0"), substring(iso, position, 2)).try_cast("long")

    epoch_days = unix_date(substring(iso, 1, 10).try_cast("date")).cast("long")
    seconds_of_day = (
        parse_two_digits(12) * SECONDS_PER_HOUR
        + parse_two_digits(15) * 60
        + parse_two_digits(18)
    )
    sign = when(substring(iso, 20, 1) == "-", -1).otherwise(1)
    offset_seconds = sign * (
        parse_two_digits(21) * SECONDS_PER_HOUR + parse_two_digits(24) * 60
    )
    return timestamp_seconds(
        when(trimmed.rlike(_EPOCH_PATTERN), trimmed.try_cast("long")).when(
            iso.rlike(_TIMESTAMP_PATTERN),
            epoch_days * SECONDS_PER_DAY + seconds_of_day - offset_seconds,
        )
    )

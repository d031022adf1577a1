"""Helpers for durations, timestamps and UTC date arithmetic."""

import re
from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

MILLISECOND = 1000
SECOND = 1000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

MICROSECONDS_PER_UNIT = {
    "microsecond": 1,
    "millisecond": MILLISECOND,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": WEEK,
}
DURATION_PART_PATTERN = rf"\s*(\d+)\s+({'|'.join(MICROSECONDS_PER_UNIT)})s?\s*"

# ISO-8601 date and time with up to nine fractional digits, and its optional UTC offset.
LOCAL_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Driver-side date type. A valid timestamp in year 1 or 9999 can have a UTC date outside the range of datetime.date.
Day = np.datetime64


def micros(duration: str) -> int:
    """Parse a duration such as ``"30 minutes"`` or ``"1 hour 15 seconds"`` into microseconds."""
    text = duration.lower()
    if not re.fullmatch(f"(?:{DURATION_PART_PATTERN})+", text):
        raise ValueError(f"{duration!r} is not a duration such as '30 minutes'")
    return sum(
        int(count) * MICROSECONDS_PER_UNIT[unit]
        for count, unit in re.findall(DURATION_PART_PATTERN, text)
    )


def floor_to(number: Column, step: int) -> Column:
    """Round the integer ``number`` down to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", floor_to(number, divisor), lit(divisor))


def floor_time(timestamp: Column | str, interval_us: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of ``interval_us`` microseconds."""
    return timestamp_micros(floor_to(unix_micros(timestamp), interval_us))


def shift_time(timestamp: Column | str, offset_us: Column | int) -> Column:
    """Add ``offset_us`` microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + offset_us)


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to the UTC date of ``timestamp``."""
    return floor_div(unix_micros(timestamp), DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(utc_epoch_day(timestamp))


def to_epoch_days(days: Iterable[Day | date]) -> list[int]:
    """Convert dates to days since the Unix epoch, matching ``unix_date``."""
    return [int(Day(day, "D").astype(int)) for day in days]


def collect_distinct_days(dates_df: DataFrame) -> list[Day]:
    """Collect the distinct dates of a single-column DataFrame to the driver."""
    return [
        Day(row[0], "D")
        for row in dates_df.select(unix_date(dates_df[0])).distinct().collect()
    ]


def truncate_to_week(day: Column) -> Column:
    """Truncate ``day`` to the Monday of its week."""
    return trunc(day, "week")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null for any other input. Values without an offset are treated as UTC.

    Spark's cast alone is too lenient: it accepts a bare year and fills in today's date for a time-only value.
    """
    text_with_offset = when(
        text.rlike(rf"\A{LOCAL_TIMESTAMP_PATTERN}{UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"\A{LOCAL_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
    return text_with_offset.try_cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as an ISO-8601 string in UTC, such as ``2025-03-11T03:00:05.120000+00:00``."""

    def format_part(unit_us: int, period_us: int, width: int) -> Column:
        value = floor(pmod(unix_micros(timestamp), lit(period_us)) / unit_us)
        return lpad(value.cast("string"), width, "0")

    hms = concat_ws(
        ":",
        format_part(HOUR, DAY, 2),
        format_part(MINUTE, HOUR, 2),
        format_part(SECOND, MINUTE, 2),
    )
    return concat(
        utc_date(timestamp).cast("string"),
        lit("T"),
        hms,
        lit("."),
        format_part(1, SECOND, 6),
        lit("+00:00"),
    )

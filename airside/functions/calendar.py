"""Date, time-of-day and timestamp expressions. All are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    get,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTES_PER_DAY = 24 * 60

# Three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_DATE_TIME = _ISO_DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Epoch seconds from the start of year 1 to the end of year 9999. Databases reject timestamps outside this range.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def flight_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return when(text.rlike(rf"^{_ISO_DATE}\z"), text.try_cast("date"))


def event_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if the string has no zone offset."""
    is_naive = text.rlike(rf"^{_ISO_DATE_TIME}\z")
    has_zone = text.rlike(rf"^{_ISO_DATE_TIME}{_ZONE}\z")
    utc_ts = concat(text, lit("Z")).try_cast("timestamp")
    zoned_ts = text.try_cast("timestamp")
    in_range = unix_seconds(zoned_ts).between(*_EPOCH_SECONDS_RANGE)
    return when(is_naive, utc_ts).when(has_zone & in_range, zoned_ts)


def is_weekend(date: Column) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null dates."""
    return coalesce(weekday(date) >= 5, lit(False))


def season(month: Column) -> Column:
    """Return the meteorological season for a month number, or null if the month is null."""
    return get(lit(list(SEASONS)), (month % 12 / 3).cast("int"))


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return year * 12 + month


def minute_of_day(time_str: Column) -> Column:
    """Parse a 1-4 digit ``hhmm`` string as minutes since midnight. Return 1440 for ``2400`` and null if invalid."""
    hhmm = time_str.try_cast("int")
    is_valid = time_str.rlike(r"^\d{1,4}\z") & (hhmm <= 2400) & (hhmm % 100 < 60)
    return when(is_valid, (hhmm / 100).cast("int") * 60 + hhmm % 100)


def hour_of_day(time_str: Column) -> Column:
    """Extract the hour (0-23) from an ``hhmm`` string."""
    return (minute_of_day(time_str) / 60).cast("int") % 24


def epoch_minute_to_timestamp(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a timestamp."""
    return timestamp_seconds(epoch_minute * 60)


def epoch_minute_to_date(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a UTC date."""
    return date_from_unix_date(floor(epoch_minute / MINUTES_PER_DAY).cast("int"))


def tumbling_window_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        tumbling_window_index(timestamp, timedelta(days=1)).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000

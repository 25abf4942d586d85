"""Date and time helpers that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    struct,
    timestamp_seconds,
    to_csv,
    unix_seconds,
    when,
)

# Inclusive range of epoch seconds for the years 1 to 9999.
_EPOCH_RANGE = (-62135596800, 253402300799)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return when(seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because, unlike ``date_format``, it accepts a time zone."""
    formatted = to_csv(
        struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"}
    )
    return when(timestamp.isNotNull(), formatted)


def format_duration(seconds: Column) -> Column:
    """Format a duration as minutes and seconds, like ``62:05``, or return null if it is negative."""
    return when(
        seconds >= 0, format_string("%d:%02d", floor(seconds / 60), seconds % 60)
    )

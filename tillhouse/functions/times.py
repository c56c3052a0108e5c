"""Strict parsing of the source feeds' timestamp formats, and date arithmetic."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    date_sub,
    floor,
    trunc,
    when,
)

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_LAST_EPOCH_SECOND = 253_402_300_799  # 9999-12-31 23:59:59


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC rather than local time."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _parse_if_matches(text: Column, pattern: str) -> Column:
    """Cast ``text`` to a timestamp if it matches ``pattern``.

    A cast alone accepts many formats, so the regex validates the format and the cast validates the date and time.
    """
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp"))


def parse_second(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp, returning null for anything else."""
    return _parse_if_matches(text, rf"{_DAY} \d\d:\d\d:\d\d")


def parse_millisecond(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS`` as a timestamp, returning null for anything else."""
    return _parse_if_matches(text, rf"{_DAY} \d\d:\d\d:\d\d\.\d\d\d")


def parse_iso_minute(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` as a timestamp, returning null for anything else."""
    return _parse_if_matches(text, rf"{_DAY}T\d\d:\d\d")


def epoch_to_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``yyyy-MM-dd`` string; null outside the years 1970 to 9999."""
    day = date_from_unix_date(floor(seconds / 86_400).try_cast("int"))
    return when(seconds.between(0, _LAST_EPOCH_SECOND), day.cast("string"))


def lookback_start(day: Column, months: int = 3) -> Column:
    """Return the latest month start strictly before ``day`` minus ``months`` months."""
    return trunc(date_sub(add_months(day, -months), 1), "month")

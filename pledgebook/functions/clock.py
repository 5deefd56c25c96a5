"""UTC date and time helpers that are independent of the Spark session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgebook.config import Policy

_SECONDS_PER_DAY = 86_400
_MICROS_PER_MINUTE = 60_000_000


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, timezone.utc)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def combine_date_and_time(day: Column | str, instant: datetime) -> Column:
    """Build a timestamp from ``day`` and the UTC time of day of ``instant``."""
    seconds = int(instant.timestamp()) % _SECONDS_PER_DAY
    return F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY + seconds
    )


def age_minutes(start: Column, end: Column) -> Column:
    """Return the minutes between two timestamps, rounded toward negative infinity."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - F.pmod(micros, _MICROS_PER_MINUTE)) / _MICROS_PER_MINUTE).cast(
        "bigint"
    )


def is_stale(start: Column, end: Column, policy: Policy) -> Column:
    """Check whether the exact time between two timestamps exceeds the freshness threshold."""
    max_age_micros = policy.stale_after_hours * 60 * _MICROS_PER_MINUTE
    return F.unix_micros(end) - F.unix_micros(start) > max_age_micros

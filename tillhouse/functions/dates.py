"""Date and time expressions whose results do not depend on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_substr,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def is_within_duration(
    start_ts: Column | str, end_ts: Column | str, duration: timedelta
) -> Column:
    """Return whether `end_ts` is at most `duration` after `start_ts`."""
    return unix_micros(end_ts) - unix_micros(start_ts) <= to_micros(duration)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / width.total_seconds())


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index produced by `time_bucket`."""
    return timestamp_micros(bucket * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def leading_date(text: Column | str) -> Column:
    """Parse a string's yyyy-MM-dd prefix as a date, or return null if it is missing or invalid.

    The rest of the string is ignored, so an order keeps the source system's local date.
    """
    return regexp_substr(text, lit(r"^(?!0000)\d{4}-\d{2}-\d{2}")).try_cast("date")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return month_start(utc_date(timestamp))

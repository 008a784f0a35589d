"""Constants and column expressions shared by the clickstream jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# A session ends after an inactivity gap longer than this.
SESSION_TIMEOUT = timedelta(minutes=30)


def is_event(*event_types: str) -> Column:
    """Return whether the event's type exactly matches one of `event_types`."""
    return col("event_type").isin(*event_types)


def event_time_if(event_type: str) -> Column:
    """Return the event timestamp if the event is of the given type, otherwise null."""
    return when(is_event(event_type), col("event_ts"))

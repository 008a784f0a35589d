"""Gap-based sessionization of events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.functions.dates import time_bucket, is_within_duration
from tillhouse.operators.joins import lookup


def assign_sessions(
    df: DataFrame, key: str, start: str, gap: timedelta, end: str | None = None
) -> DataFrame:
    """Add `session_start` and `session_end`. Inactivity longer than `gap` ends a key's session.

    Rows are point-in-time events or, with `end`, intervals such as previously computed sessions.

    Rows that start in the same time bucket of width `gap` always share a session, so they are
    pre-aggregated to one row per bucket. The window's input for a hot key, such as a crawler,
    therefore scales with its number of active buckets rather than its number of events.
    """
    bucketed_df = df.withColumn("_slot", time_bucket(start, gap))
    bucket_bounds_df = bucketed_df.groupBy(key, "_slot").agg(
        F.min(start).alias("_first"), F.max(end or start).alias("_last")
    )
    sessions_df = with_session_bounds(bucket_bounds_df, key, gap).drop(
        "_first", "_last"
    )
    return lookup(bucketed_df, sessions_df, [key, "_slot"], "inner").drop("_slot")


def with_session_bounds(
    bucket_bounds_df: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    """Add session bounds to each key's time bucket (`_slot`), active from `_first` to `_last`."""
    key_window = Window.partitionBy(key).orderBy("_slot")
    previous_end = F.max("_last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        is_within_duration(previous_end, "_first", gap), None
    ).otherwise(col("_first"))
    return (
        bucket_bounds_df.withColumn("_opening", new_session_start)
        .withColumn("session_start", F.max("_opening").over(key_window))
        .withColumn(
            "session_end", F.max("_last").over(Window.partitionBy(key, "session_start"))
        )
        .drop("_opening")
    )

"""Hourly event and visitor counts, updated incrementally from the clickstream."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from tillhouse.entities import CLICKSTREAM, INGESTED_AT
from tillhouse.functions.dates import (
    HOUR,
    time_bucket_start,
    time_bucket,
    is_within_duration,
)
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import run_concurrently, union_by_name
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import WriteProgress, Warehouse
from tillhouse.streaming.batches import catch_up, value_range
from tillhouse.streaming.replay import DEFAULT_BATCHES, replay

ALLOWED_LATENESS = timedelta(hours=72)

_GROUP_KEYS = ("hour_start", "event_type")
_GROUP_KEY_SCHEMA = "hour_start timestamp, event_type string"


def update_traffic_counts(
    stored_counts: DataFrame, events: DataFrame, late_events: DataFrame
) -> DataFrame:
    """Return the counts with the hours in `events` recomputed and `late_events` counted as late."""
    recomputed_counts = events.groupBy(*_GROUP_KEYS).agg(
        count_distinct("event_id").alias("event_count"),
        count_distinct("visitor_id").alias("visitor_count"),
    )
    # Distinct counts never decrease, so the larger of the stored and recomputed counts is current.
    return (
        union_by_name(
            [
                stored_counts,
                recomputed_counts,
                late_events.select(*_GROUP_KEYS, lit(1).alias("late_rows")),
            ]
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            zeroifnull(F.max("event_count")).alias("event_count"),
            zeroifnull(F.max("visitor_count")).alias("visitor_count"),
            zeroifnull(F.sum("late_rows")).alias("late_rows"),
        )
    )


def follow_hourly_traffic(
    clicks: DataFrame, warehouse: Warehouse, allowed_delay: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Update `hourly_traffic` with exact event and visitor counts per hour and event type.

    A row ingested more than `allowed_delay` after its event time is written to `late_clicks` and
    only counted as late. An hour is therefore final once ingestion time passes its end by that
    delay, and only the events of open hours are kept in state and recounted.
    """
    late_clicks_table = warehouse.table("late_clicks")
    state_table = warehouse.table(
        "hourly_traffic_events",
        f"{_GROUP_KEY_SCHEMA}, event_id long, visitor_id string",
    )
    traffic_table = warehouse.table(
        "hourly_traffic",
        f"{_GROUP_KEY_SCHEMA}, event_count long, visitor_count long, late_rows long",
    )
    is_on_time = is_within_duration("event_ts", INGESTED_AT, allowed_delay)

    def process_batch(batch: DataFrame, progress: WriteProgress) -> None:
        hourly_clicks = batch.withColumn(
            "hour_start", time_bucket_start(time_bucket("event_ts", HOUR), HOUR)
        )
        events = (
            hourly_clicks.filter(is_on_time)
            .select(*state_table.schema.names)
            .union(state_table.read())
        )
        totals = update_traffic_counts(
            traffic_table.read(), events, hourly_clicks.filter(~is_on_time)
        )
        _, max_ingested_micros = run_concurrently(
            warehouse.spark,
            {
                "late": partial(
                    late_clicks_table.append, batch.filter(~is_on_time), progress
                ),
                "totals": partial(traffic_table.replace, totals, progress),
                "loads": partial(value_range, batch, unix_micros(INGESTED_AT)),
            },
        )["loads"]
        # Evict events from state only after the counts that depend on them are committed.
        is_open = is_within_duration(
            "hour_start",
            timestamp_micros(lit(max_ingested_micros)),
            allowed_delay + HOUR,
        )
        state_table.replace(events.filter(is_open), progress)

    catch_up(
        drop_rows_with_nulls(clicks, *CLICKSTREAM.required),
        warehouse,
        "hourly_traffic",
        process_batch,
    )
    return traffic_table.read()


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Count distinct events and visitors per UTC hour and event type from the bronze stream.

    Rows ingested more than three days late are stored separately so that hourly counts can be
    finalised. `late_rows` is the number of such rows excluded from each hour.
    """
    run_job = partial(follow_hourly_traffic, warehouse=Warehouse(spark))
    return replay([ShopData(spark, data_dir).bronze(CLICKSTREAM)], run_job, batches)

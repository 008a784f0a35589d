"""Track each visitor's cart from the clickstream.

The `carts` table has one row per visit and cart product, with the latest add and remove timestamps.
A row with a null product covers the visit's other clicks and holds its latest purchase timestamp.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, unix_micros, when

from tillhouse.entities import CLICKSTREAM, INGESTED_AT
from tillhouse.functions.clicks import SESSION_TIMEOUT, is_event, event_time_if
from tillhouse.functions.dates import utc_month, is_within_duration
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.operators.sessions import assign_sessions
from tillhouse.runtime import checkpoint_and_measure
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import WriteProgress, Warehouse
from tillhouse.streaming.batches import (
    any_of,
    catch_up,
    overlaps_time_ranges,
    value_ranges,
)
from tillhouse.streaming.replay import DEFAULT_BATCHES, replay

_VISIT_KEYS = ("visitor_id", "session_start")

# Each of these columns holds the latest timestamp of its event type.
_EVENT_TYPE_BY_COLUMN = {
    "added_at": "add_to_cart",
    "removed_at": "remove_from_cart",
    "bought_at": "purchase",
}


def clicks_to_visits(clicks: DataFrame) -> DataFrame:
    """Convert each click to a single-event visit in the `carts` schema."""
    cart_product = when(is_event("add_to_cart", "remove_from_cart"), col("product_id"))
    return drop_rows_with_nulls(clicks, "visitor_id", "event_ts").select(
        "visitor_id",
        col("event_ts").alias("session_start"),
        col("event_ts").alias("session_end"),
        cart_product.alias("product_id"),
        *(
            event_time_if(event_type).alias(ts_col)
            for ts_col, event_type in _EVENT_TYPE_BY_COLUMN.items()
        ),
    )


def merge_visits(carts: DataFrame) -> DataFrame:
    """Merge each visitor's visits that are within the session timeout of each other."""
    intervals = carts.withColumnsRenamed(
        {"session_start": "first_click", "session_end": "last_click"}
    )
    return (
        assign_sessions(
            intervals, "visitor_id", "first_click", SESSION_TIMEOUT, end="last_click"
        )
        .groupBy(*_VISIT_KEYS, "session_end", "product_id")
        .agg(*(F.max(ts_col).alias(ts_col) for ts_col in _EVENT_TYPE_BY_COLUMN))
    )


def find_affected_visits(stored_visits: DataFrame, batch: DataFrame) -> DataFrame:
    """Return stored visits within the session timeout of their visitor's batch time range."""
    ranges = value_ranges(batch, unix_micros("session_start"))
    candidates = stored_visits.filter(
        overlaps_time_ranges("session_start", "session_end", ranges, SESSION_TIMEOUT)
    )
    visitor_bounds = batch.groupBy("visitor_id").agg(
        F.min("session_start").alias("since"), F.max("session_end").alias("until")
    )
    within_timeout = is_within_duration(
        "session_end", "since", SESSION_TIMEOUT
    ) & is_within_duration("until", "session_start", SESSION_TIMEOUT)
    return lookup(
        candidates, visitor_bounds, "visitor_id", "left_semi", where=within_timeout
    )


def find_abandoned_products(carts: DataFrame) -> DataFrame:
    """Return each visit's products whose last add was not followed by removal or any purchase."""

    def is_at_or_after_add(ts_col: str) -> Column:
        return (col(ts_col) >= col("added_at")).eqNullSafe(True)

    in_cart = drop_rows_with_nulls(carts, "product_id", "added_at").filter(
        ~is_at_or_after_add("removed_at")
    )
    purchases = drop_rows_with_nulls(carts, "bought_at").select(
        *_VISIT_KEYS, "bought_at"
    )
    products = in_cart.drop("removed_at", "bought_at")
    return lookup(
        products,
        purchases,
        _VISIT_KEYS,
        "left_anti",
        where=is_at_or_after_add("bought_at"),
    )


def _ends_in_month(month: date) -> Column:
    """Check whether a visit ends in this UTC month, using a range predicate for data skipping."""
    month_start = datetime(month.year, month.month, 1, tzinfo=UTC)
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)
    return (col("session_end") >= month_start) & (col("session_end") < next_month_start)


def follow_abandoned_carts(clicks: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally update `carts` and return the products left in a cart when its visit ended.

    Each micro-batch re-sessionizes the affected visits together with the new clicks, so a late
    click can extend a visit, merge two visits, or mark an abandoned cart as purchased.
    """
    visits = clicks_to_visits(clicks)
    carts = warehouse.table("carts", visits.schema)

    def apply_batch(batch: DataFrame, progress: WriteProgress) -> None:
        affected_visits, metrics = checkpoint_and_measure(
            find_affected_visits(carts.read(), batch),
            months=collect_set(utc_month("session_end")),
        )
        stale_keys = affected_visits.select(*_VISIT_KEYS).distinct()
        merged_visits = merge_visits(batch.union(affected_visits))
        carts.rewrite(
            lambda df: df.filter(any_of(map(_ends_in_month, metrics["months"]))),
            lambda df: lookup(df, stale_keys, _VISIT_KEYS, "left_anti").union(
                merged_visits
            ),
            progress,
            partition_by=utc_month("session_end"),
        )

    catch_up(visits, warehouse, "abandoned_carts", apply_batch)
    return find_abandoned_products(carts.read())


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the bronze clickstream and return the products left in a cart after each visit.

    These are the candidates for a reminder. A visit ends after more than 30 minutes of inactivity,
    or when the stream ends. Returns one row per visit and product, with the time it was last added.
    """
    process_stream = partial(follow_abandoned_carts, warehouse=Warehouse(spark))
    columns = ["visitor_id", "event_type", "product_id", "event_ts", INGESTED_AT]
    return replay(
        [ShopData(spark, data_dir).bronze(CLICKSTREAM).select(*columns)],
        process_stream,
        batches,
    )

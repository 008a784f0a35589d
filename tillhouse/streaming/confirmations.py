"""Match purchase clicks against the orders stream."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, unix_micros, when

from tillhouse.entities import CLICKSTREAM, INGESTED_AT, ORDERS
from tillhouse.functions.clicks import is_event
from tillhouse.functions.dates import utc_month, is_within_duration
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import as_of_join
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.operators.upsert import upsert
from tillhouse.runtime import checkpoint, run_concurrently, union_by_name
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import WriteProgress, Warehouse
from tillhouse.streaming.batches import (
    catch_up,
    union_streams,
    overlaps_time_ranges,
    part,
    value_ranges,
)
from tillhouse.streaming.replay import DEFAULT_BATCHES, replay

CONFIRMATION_TIMEOUT = timedelta(hours=48)

_PURCHASE_KEYS = ("order_id", "purchased_at")


def confirm_purchases(
    purchases: DataFrame, arrivals: DataFrame, patience: timedelta
) -> DataFrame:
    """Match each purchase to its order's next arrival within the `patience` timeout, if any."""
    joined_df = as_of_join(
        purchases, arrivals, "order_id", "purchased_at", "arrived_at", forward=True
    )
    confirmed_at = when(
        is_within_duration("purchased_at", "arrived_at", patience), col("arrived_at")
    )
    return joined_df.select(*_PURCHASE_KEYS, confirmed_at.alias("confirmed_at"))


def follow_purchase_confirmation(
    clicks: DataFrame,
    orders: DataFrame,
    settled_orders: DataFrame,
    warehouse: Warehouse,
    patience: timedelta = CONFIRMATION_TIMEOUT,
) -> DataFrame:
    """Upsert each purchase click and its order's arrival time into `purchase_confirmations`.

    An order confirms a click if it is ingested within the `patience` timeout after it. Either may
    be delivered first. Clicks on `settled_orders` need no confirmation and are excluded. Each
    micro-batch considers only its own order IDs, within `patience` of its clicks and arrivals.
    """
    arrivals = warehouse.table(
        "order_arrivals", "order_id string, arrived_at timestamp"
    )
    confirmations = warehouse.table(
        "purchase_confirmations",
        "order_id string, purchased_at timestamp, confirmed_at timestamp",
    )

    def apply_batch(batch: DataFrame, progress: WriteProgress) -> None:
        event_time = coalesce("purchases.purchased_at", "orders.arrived_at")
        ranges = value_ranges(batch, unix_micros(event_time))
        new_arrivals = part(batch, "orders").distinct()
        purchase_clicks = part(batch, "purchases")
        order_ids = (
            union_by_name([new_arrivals, purchase_clicks]).select("order_id").distinct()
        )

        def filter_affected(df: DataFrame, ts_col: str = "purchased_at") -> DataFrame:
            candidates = df.filter(
                overlaps_time_ranges(ts_col, ts_col, ranges, patience)
            )
            return lookup(candidates, order_ids, "order_id", "left_semi")

        settled_in_batch = lookup(settled_orders, order_ids, "order_id", "left_semi")
        new_purchases = lookup(
            purchase_clicks, settled_in_batch, "order_id", "left_anti"
        )
        unconfirmed = filter_affected(
            confirmations.read().filter(isnull("confirmed_at"))
        )
        pending_purchases = (
            unconfirmed.select(*_PURCHASE_KEYS).union(new_purchases).distinct()
        )
        recent_arrivals = filter_affected(arrivals.read(), "arrived_at").union(
            new_arrivals
        )
        updates = checkpoint(
            confirm_purchases(pending_purchases, recent_arrivals, patience)
        )
        merge = partial(
            upsert, changes=updates, keys=_PURCHASE_KEYS, unique_target=True
        )
        month = utc_month("purchased_at")
        run_concurrently(
            warehouse.spark,
            {
                "purchases": partial(
                    confirmations.rewrite, filter_affected, merge, progress, month
                ),
                "orders": partial(arrivals.append, new_arrivals, progress),
            },
        )

    purchases = drop_rows_with_nulls(
        clicks.filter(is_event("purchase")), "order_id", "event_ts"
    )
    valid_orders = drop_rows_with_nulls(orders, "order_id")
    combined_stream = union_streams(
        purchases=purchases.select("order_id", col("event_ts").alias("purchased_at")),
        orders=valid_orders.select("order_id", col(INGESTED_AT).alias("arrived_at")),
    )
    catch_up(combined_stream, warehouse, "purchase_confirmation", apply_batch)
    return confirmations.read().withColumn("confirmed", isnotnull("confirmed_at"))


def stream_purchase_confirmation(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Report whether each purchase click's order reached bronze within 48 hours.

    An unconfirmed purchase indicates an order that was lost between the shop and the warehouse.
    Purchases whose order is already in silver are considered settled and are excluded.
    """
    shop = ShopData(spark, data_dir)
    process_streams = partial(
        follow_purchase_confirmation,
        settled_orders=shop.silver(ORDERS),
        warehouse=Warehouse(spark),
    )
    clicks = shop.bronze(CLICKSTREAM).select(
        "event_type", "order_id", "event_ts", INGESTED_AT
    )
    return replay(
        [clicks, shop.bronze(ORDERS).select("order_id", INGESTED_AT)],
        process_streams,
        batches,
    )

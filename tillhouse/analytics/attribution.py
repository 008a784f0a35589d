"""Attribution of sales to marketing channels and product page views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    isnull,
    lit,
    struct,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.analytics.web import read_valid_clicks
from tillhouse.entities import CLICKSTREAM, ORDER_LINES, ORDERS
from tillhouse.functions.clicks import is_event
from tillhouse.functions.dates import month_start, utc_date, is_within_duration
from tillhouse.gold.facts import order_fact, read_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.markov import compute_removal_effects
from tillhouse.operators.ordered import as_of_join, with_lag_and_lead
from tillhouse.operators.rows import earliest_per_key, drop_rows_with_nulls
from tillhouse.runtime import checkpoint_and_measure, union_by_name
from tillhouse.sources.shop import ShopData

DIRECT_CHANNEL = "direct"

# Markov chain states. The prefix prevents channel names from colliding with the reserved states.
_START = "start"
_BOUGHT = "bought"
_LOST = "lost"
_CHANNEL = "channel:"


def attribute_last_touch(
    clicks: DataFrame, orders: DataFrame, lookback: timedelta
) -> DataFrame:
    """Attribute each order fact row that has a purchase click to the last touch before it."""
    purchases = earliest_per_key(
        drop_rows_with_nulls(clicks.filter(is_event("purchase")), "order_id").select(
            "order_id", "visitor_id", col("event_ts").alias("purchased_at")
        ),
        ["order_id"],
        ["purchased_at"],
    )
    touches = (
        clicks.filter(col("channel") != DIRECT_CHANNEL)
        .select("visitor_id", "channel", col("event_ts").alias("touched_at"))
        .distinct()
    )
    in_lookback = is_within_duration("touched_at", "purchased_at", lookback)
    return (
        as_of_join(purchases, touches, "visitor_id", "purchased_at", "touched_at")
        .join(orders, "order_id")
        .select(
            "order_id",
            "visitor_id",
            "purchased_at",
            when(in_lookback, col("channel"))
            .otherwise(DIRECT_CHANNEL)
            .alias("channel"),
            when(in_lookback, col("touched_at")).alias("touched_at"),
            "order_total",
        )
    )


def count_channel_transitions(clicks: DataFrame) -> DataFrame:
    """Count state transitions in visitors' channel paths, up to their first purchase if any."""
    first_purchases = (
        clicks.filter(is_event("purchase"))
        .groupBy("visitor_id")
        .agg(F.min("event_ts").alias("bought_at"))
    )
    touches = drop_rows_with_nulls(clicks, "channel").select(
        "visitor_id", "event_ts", concat(lit(_CHANNEL), "channel").alias("state")
    )
    paths = lookup(touches.distinct(), first_purchases, "visitor_id").filter(
        isnull("bought_at") | (col("event_ts") <= col("bought_at"))
    )

    def make_transition(source: Column, target: Column) -> Column:
        return struct(source.alias("source"), target.alias("target"))

    absorbing_state = when(isnull("bought_at"), _LOST).otherwise(_BOUGHT)
    outgoing = make_transition(col("state"), coalesce("next_state", absorbing_state))
    from_start = make_transition(lit(_START), col("state"))
    is_first_touch = isnull("previous_state")
    transitions = when(is_first_touch, array(from_start, outgoing)).otherwise(
        array(outgoing)
    )
    return (
        with_lag_and_lead(paths, "visitor_id", ["event_ts", "state"], "state")
        .select(inline(transitions))
        .groupBy("source", "target")
        .count()
    )


def compute_channel_attribution(clicks: DataFrame) -> DataFrame:
    """Compute the touch count, removal effect and attributed first purchases for each channel."""
    transitions, metrics = checkpoint_and_measure(
        count_channel_transitions(clicks),
        bought=F.sum(when(col("target") == _BOUGHT, col("count"))),
    )
    is_channel = col("state").startswith(_CHANNEL)
    removal_effects = compute_removal_effects(transitions, _START, _BOUGHT).filter(
        is_channel
    )
    conversion_count = lit(metrics["bought"]).cast("long")
    removal_effect = when(conversion_count > 0, zeroifnull("removal_effect"))
    share = try_divide(
        removal_effect, removal_effects.agg(F.sum("removal_effect")).scalar()
    )
    return (
        transitions.groupBy(col("source").alias("state"))
        .agg(F.sum("count").alias("touches"))
        .filter(is_channel)
        .join(removal_effects, "state", "left")
        .select(
            substr("state", lit(len(_CHANNEL) + 1)).alias("channel"),
            "touches",
            removal_effect.alias("removal_effect"),
            (conversion_count * share).alias("credited_purchases"),
        )
    )


def compute_view_conversions(
    clicks: DataFrame, sales: DataFrame, days: int
) -> DataFrame:
    """Count customer views, and those followed by an order within `days`, per month and product.

    Views and orders are aggregated to one row per customer, product and day, so the window that
    finds the next order has at most one row per day in each partition.
    """
    keys = ["customer_id", "product_id"]
    views = clicks.filter(is_event("product_view"))
    activity = union_by_name(
        [
            views.select(
                *keys, utc_date("event_ts").alias("day"), lit(True).alias("viewed")
            ),
            sales.select(*keys, col("order_date").alias("day"), "order_date"),
        ]
    )
    next_order_date = F.min("order_date").over(
        Window.partitionBy(*keys).orderBy(desc("day"))
    )
    return (
        drop_rows_with_nulls(activity, *keys, "day")
        .groupBy(*keys, "day")
        .agg(bool_or("viewed").alias("viewed"), F.max("order_date").alias("order_date"))
        .withColumn("converted", datediff(next_order_date, "day") <= days)
        .filter("viewed")
        .groupBy(month_start("day").alias("view_month"), "product_id")
        .agg(
            count("*").alias("view_count"),
            count_distinct("customer_id").alias("viewers"),
            count_if("converted").alias("converted_views"),
        )
        .withColumn("conversion", col("converted_views") / col("view_count"))
    )


def last_touch_attribution(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Attribute each web order to its visitor's last non-direct channel within `lookback`.

    An order's visitor and timestamp come from its first purchase click. Direct visits never
    override a campaign, so an order is `direct` only if it has no other touch in the window.
    """
    shop = ShopData(spark, data_dir)
    orders = order_fact(shop.silver(ORDERS), shop.silver(ORDER_LINES))
    return attribute_last_touch(read_valid_clicks(shop), orders, lookback)


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute first purchases to channels using Markov chain removal effects.

    Each visitor's channels up to their first purchase form a path through the chain. A channel's
    `removal_effect` is the fraction of modelled conversions lost without it, and actual purchases
    are allocated in proportion. Unlike last-touch attribution, this credits assisting channels.
    """
    return compute_channel_attribution(read_valid_clicks(ShopData(spark, data_dir)))


def product_view_conversion(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute the share of signed-in views that convert within `days`, per month and product.

    Views are deduplicated by customer, product and day. One order may convert several views.
    """
    shop = ShopData(spark, data_dir)
    return compute_view_conversions(shop.bronze(CLICKSTREAM), read_sales(shop), days)

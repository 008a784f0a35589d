"""Anomaly detection for orders that suggest pricing errors or abuse."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tillhouse.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from tillhouse.functions.money import finite_or_null, line_amount
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint
from tillhouse.sources.shop import ShopData

# Signals computed for each order. Higher values are more anomalous.
SIGNALS = ("price", "quantity", "value", "lines", "unknown_products", "burst")

# In a normal distribution, the 90th percentile lies this many standard deviations above the median.
_P90_Z_SCORE = 1.2816

# Floor on the estimated standard deviation, so near-constant signals do not inflate scores.
_MIN_SPREAD = 0.2


def _log_magnitude(value: Column) -> Column:
    """Return log1p of the absolute value, treating NaN and infinity as the largest finite double."""
    magnitude = least(F.abs(value.cast("double")), lit(sys.float_info.max))
    return when(value.isNotNull(), log1p(magnitude))


def compute_order_signals(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each order with its total and `SIGNALS`, which are null where they cannot be computed.

    `price` is the largest absolute log deviation of any line from its product's median price.
    `burst` compares the customer's order count that day with their median daily count, computed
    over one row per day. It uses square roots to stabilize variance across high- and low-volume
    accounts. `first_of_day` flags one order per customer and day.
    """
    median_prices = order_lines.groupBy("product_id").agg(
        percentile_approx(finite_or_null(col("unit_price")), 0.5, 100).alias(
            "usual_price"
        )
    )
    catalogue = products.select("product_id", lit(True).alias("known"))
    price_deviation = F.abs(
        _log_magnitude(col("unit_price")) - _log_magnitude(col("usual_price"))
    )
    line_signals = (
        lookup(
            order_lines,
            median_prices.join(catalogue, "product_id", "left"),
            "product_id",
        )
        .groupBy("order_id")
        .agg(
            F.sum(line_amount()).alias("order_total"),
            F.max(price_deviation).alias("price"),
            F.max(_log_magnitude(col("quantity"))).alias("quantity"),
            _log_magnitude(F.sum(line_amount())).alias("value"),
            log1p(count("*")).alias("lines"),
            log1p(count_if(isnull("known"))).alias("unknown_products"),
        )
    )
    customer_day_key = ["customer_id", "order_date"]
    median_daily_count = F.median("count").over(Window.partitionBy("customer_id"))
    bursts = (
        drop_rows_with_nulls(orders, "order_date")
        .groupBy(*customer_day_key)
        .agg(count("*").alias("count"), F.min("order_id").alias("first_order"))
        .select(
            *customer_day_key,
            "first_order",
            (sqrt("count") - sqrt(median_daily_count)).alias("burst"),
        )
    )
    enriched_orders = orders.select("order_id", *customer_day_key).join(
        line_signals, "order_id", "left"
    )
    is_first = isnull("first_order") | (col("order_id") == col("first_order"))
    signals = lookup(enriched_orders, bursts, customer_day_key)
    return signals.withColumn("first_of_day", is_first).drop("first_order")


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score each order by the highest robust z-score among its signals.

    Baselines are estimated per customer segment from medians and 90th percentiles, which are robust
    to outliers. Each customer-day counts once in the burst baseline; otherwise a large enough burst
    would dominate it. Orders scoring at least `threshold` are flagged, and `reason` names the
    signal.
    """
    shop = ShopData(spark, data_dir)
    signals = compute_order_signals(
        shop.silver(ORDERS), shop.silver(ORDER_LINES), shop.silver(PRODUCTS)
    )
    segments = shop.silver(CUSTOMERS).select("customer_id", "customer_segment")
    segmented_signals = checkpoint(lookup(signals, segments, "customer_id"))
    baseline_input = segmented_signals.withColumn(
        "burst", when(col("first_of_day"), col("burst"))
    )
    baselines = baseline_input.groupBy("customer_segment").agg(
        *(
            percentile_approx(name, [0.5, 0.9], 1000).alias(f"usual_{name}")
            for name in SIGNALS
        )
    )

    def score_signal(name: str) -> Column:
        median = col(f"usual_{name}")[0]
        p90 = col(f"usual_{name}")[1]
        spread = greatest((p90 - median) / _P90_Z_SCORE, lit(_MIN_SPREAD))
        score = greatest((col(name) - median) / spread, lit(0.0))
        return struct(score.alias("score"), lit(name).alias("signal"))

    is_anomaly = col("oddest.score") >= threshold
    return (
        lookup(segmented_signals, baselines, "customer_segment", nulls_match=True)
        .withColumn("oddest", greatest(*map(score_signal, SIGNALS)))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "order_total",
            col("oddest.score").alias("anomaly_score"),
            is_anomaly.alias("is_anomaly"),
            when(is_anomaly, col("oddest.signal")).alias("reason"),
        )
    )

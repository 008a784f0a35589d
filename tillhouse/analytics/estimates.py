"""Approximate metrics computed from sketches, whose size is independent of the row count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from tillhouse.analytics.web import read_valid_clicks
from tillhouse.entities import CLICKSTREAM, CUSTOMERS
from tillhouse.functions.dates import month_start, utc_date
from tillhouse.gold.facts import read_order_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse

# 2**14 HyperLogLog registers take at most 16 kB and have a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# With this many counters, the error in a value's count is under 0.03% of all rows.
HEAVY_KEY_COUNTERS = 10_000

# Per-task frequent-items sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 64

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def _distinct_sketch(column: str) -> Column:
    """Build a mergeable HLL sketch of a column, hashing first so that empty strings are counted."""
    return hll_sketch_agg(xxhash64(column), HLL_PRECISION)


def build_daily_kpi_summaries(order_sales: DataFrame) -> DataFrame:
    """Build one KPI summary row per order date that can be rolled up over any set of days."""
    return (
        drop_rows_with_nulls(order_sales, "order_date")
        .groupBy("order_date")
        .agg(
            count("*").alias("orders"),
            _distinct_sketch("customer_id").alias("customers"),
            F.sum("order_total").alias("revenue"),
        )
    )


def compute_period_kpis(summaries: DataFrame) -> DataFrame:
    """Roll up the daily summaries into daily, monthly, yearly and all-time KPIs."""
    period_starts = {
        "day": col("order_date"),
        "month": month_start("order_date"),
        "year": trunc("order_date", "year"),
        "all": lit(None).cast("date"),
    }
    return (
        summaries.withColumns(period_starts)
        .unpivot(
            ["orders", "customers", "revenue"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def estimate_active_visitors(clicks: DataFrame) -> DataFrame:
    """Estimate distinct visitors over the trailing `ACTIVE_WINDOW_DAYS` per day with valid clicks.

    Clicks are scanned once into daily sketches, and only the sketches are replicated per window.
    """
    daily_sketches = clicks.groupBy(utc_date("event_ts").alias("day")).agg(
        _distinct_sketch("visitor_id").alias("visitors")
    )
    window_end_dates = sequence("day", date_add("day", max(ACTIVE_WINDOW_DAYS) - 1))

    def estimate_visitors(window_days: int) -> Column:
        sketch = hll_union_agg(when(col("age") < window_days, col("visitors")))
        return hll_sketch_estimate(sketch).alias(f"visitors_{window_days}d")

    return (
        daily_sketches.select(
            "visitors", posexplode(window_end_dates).alias("age", "event_date")
        )
        .groupBy("event_date")
        .agg(*(estimate_visitors(window_days) for window_days in ACTIVE_WINDOW_DAYS))
        .filter(col("visitors_1d") > 0)
    )


def estimate_order_value_quantiles(
    order_sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count non-null order totals and estimate their p50, p90 and p99 per month and segment."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        F.round("order_total", 2),
        [percent / 100 for percent in percents],
        QUANTILE_ACCURACY,
    )
    return (
        lookup(
            drop_rows_with_nulls(order_sales, "order_date", "order_total"),
            customers,
            "customer_id",
        )
        .groupBy(month_start("order_date").alias("order_month"), "customer_segment")
        .agg(
            count("*").alias("order_count"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def find_heavy_hitters(keys: DataFrame, min_share: float) -> DataFrame:
    """Find values estimated to make up at least `min_share` of each string column's non-null rows.

    A single pass builds a frequent-items sketch per column, which avoids shuffling the long tail.
    """
    top_k = math.ceil(2 / min_share)
    merged_sketch = f"approx_top_k_combine(sketch, {HEAVY_KEY_COUNTERS})"
    return (
        drop_rows_with_nulls(
            keys.unpivot([], None, "column_name", "key_value"), "key_value"
        )
        .withColumn("merge_group", pmod(spark_partition_id(), _MERGE_GROUPS))
        .groupBy("column_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {HEAVY_KEY_COUNTERS})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_estimate({merged_sketch}, {top_k})").alias("heaviest"),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            "column_name",
            inline("heaviest").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(col("approx_rows") >= min_share * col("total_rows"))
    )


def approx_kpi_periods(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute headline KPIs per day, month and year from the small `kpi_daily_summaries` table.

    Orders and revenue are exact. Distinct customers are estimated, because they must be
    deduplicated across days without rescanning the sales.
    """
    summaries = build_daily_kpi_summaries(read_order_sales(ShopData(spark, data_dir)))
    return compute_period_kpis(
        Warehouse(spark, warehouse_dir).publish("kpi_daily_summaries", summaries)
    )


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, weekly and monthly active visitors for every UTC day with clicks."""
    return estimate_active_visitors(read_valid_clicks(ShopData(spark, data_dir)))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month and customer segment.

    Each estimate is a real order's value, rounded to cents. Unknown customers have a null segment.
    """
    shop = ShopData(spark, data_dir)
    return estimate_order_value_quantiles(
        read_order_sales(shop), shop.silver(CUSTOMERS)
    )


def approx_heavy_click_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy-hitter visitors (such as crawlers), products and pages in the clickstream.

    By default, values in at least 0.2% of a column's rows are always reported, and values in under
    0.1% never are.
    """
    clicks = ShopData(spark, data_dir).bronze(CLICKSTREAM)
    return find_heavy_hitters(
        clicks.select("visitor_id", "product_id", "context.page_path"), min_share
    )

"""Incrementally aggregate daily sales from the order and order line streams."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, row_number, when

from tillhouse.entities import ORDER_LINES, ORDERS, Entity
from tillhouse.functions.money import line_amount
from tillhouse.gold.facts import get_affected_order_ids
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint, run_concurrently, union_by_name
from tillhouse.silver.merge import get_latest_records
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import WriteProgress, Warehouse
from tillhouse.streaming.batches import catch_up, union_streams, part
from tillhouse.streaming.replay import DEFAULT_BATCHES, replay

# Revenue is summed as a decimal so that retractions leave no rounding error.
# Amounts that could overflow the decimal, or are not finite, go in `outsized`. Lines with each such
# amount are counted in a separate row, so they can also be retracted exactly.
_REVENUE_TYPE = "decimal(38,10)"
_OVERFLOW_THRESHOLD = 1e15
_METRIC_COLUMNS = ("order_count", "line_count", "priced_lines", "revenue")
_SUMS_SCHEMA = (
    "order_date date, outsized double, "
    f"order_count long, line_count long, priced_lines long, revenue {_REVENUE_TYPE}"
)
_MART_SCHEMA = "order_date date, order_count long, line_count long, revenue double"


def build_signed_changes(
    old_df: DataFrame, new_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return each record's latest version before (`sign` -1) and after (`sign` 1) the new rows."""
    signed_df = union_by_name(
        [
            old_df.withColumn("sign", explode(lit([-1, 1]))),
            new_df.withColumn("sign", lit(1)),
        ]
    )
    return get_latest_records(signed_df, replace(entity, keys=(*entity.keys, "sign")))


def compute_sales_deltas(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each order's deltas to the daily metrics from signed orders and lines."""
    sign, amount = col("sign"), line_amount()
    in_range = F.abs(amount) < _OVERFLOW_THRESHOLD
    totals = lines.groupBy(
        "order_id", "sign", when(~in_range, amount).alias("outsized")
    ).agg(
        (sign * count("*")).alias("line_count"),
        (sign * count(amount)).alias("priced_lines"),
        F.sum(when(in_range, (sign * amount).cast(_REVENUE_TYPE))).alias("revenue"),
    )
    is_first = (
        row_number().over(Window.partitionBy("order_id", "sign").orderBy("outsized"))
        == 1
    )
    deltas = totals.withColumn("order_count", when(is_first, sign).otherwise(0))
    return orders.join(deltas, ["order_id", "sign"]).select(
        "order_date", "outsized", *_METRIC_COLUMNS
    )


def compute_daily_metrics(running_totals: DataFrame) -> DataFrame:
    """Aggregate the running totals into order count, line count and revenue per order date."""
    priced_lines = col("priced_lines")
    revenue = coalesce(col("outsized") * priced_lines, col("revenue").cast("double"))
    return running_totals.groupBy("order_date").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("line_count").alias("line_count"),
        F.sum(when(priced_lines > 0, revenue)).alias("revenue"),
    )


def follow_daily_sales(
    orders: DataFrame, lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update `live_daily_sales` and return order count, line count and revenue per order date.

    Each micro-batch retracts the previous contributions of the affected orders and adds the new
    ones. A line can therefore arrive before its order, be updated, or move with its order to
    another date. The versions of unaffected orders are neither shuffled nor rewritten.
    """
    order_history = warehouse.table("daily_sales_orders", orders.schema)
    line_history = warehouse.table("daily_sales_lines", lines.schema)
    running_totals = warehouse.table("daily_sales_sums", _SUMS_SCHEMA)
    mart = warehouse.table("live_daily_sales", _MART_SCHEMA)

    def apply_batch(batch: DataFrame, progress: WriteProgress) -> None:
        new_orders = part(batch, "orders")
        new_lines = part(batch, "lines")
        affected_order_ids = checkpoint(get_affected_order_ids(new_orders, new_lines))
        old_orders = lookup(
            order_history.read(), affected_order_ids, "order_id", "left_semi"
        )
        old_lines = lookup(
            line_history.read(), affected_order_ids, "order_id", "left_semi"
        )
        deltas = compute_sales_deltas(
            build_signed_changes(old_orders, new_orders, ORDERS),
            build_signed_changes(old_lines, new_lines, ORDER_LINES),
        )
        updated_totals = (
            union_by_name([running_totals.read(), deltas])
            .groupBy("order_date", "outsized")
            .agg(*(F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS))
        )
        # Commit the totals first: they must be computed before the history tables get this batch.
        running_totals.replace(updated_totals.filter(col("line_count") > 0), progress)
        run_concurrently(
            warehouse.spark,
            {
                "orders": partial(order_history.append, new_orders, progress),
                "lines": partial(line_history.append, new_lines, progress),
                "mart": partial(
                    mart.replace, compute_daily_metrics(running_totals.read()), progress
                ),
            },
        )

    combined_stream = union_streams(
        orders=drop_rows_with_nulls(orders, *ORDERS.required),
        lines=drop_rows_with_nulls(lines, *ORDER_LINES.required),
    )
    catch_up(combined_stream, warehouse, "daily_sales", apply_batch)
    return mart.read()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Build daily sales using only the bronze order and order line streams.

    Only the latest ingested version of each order and line is counted, and a line counts only once
    its order has arrived. Returns one row per order date, with a separate row for null dates.
    """
    shop = ShopData(spark, data_dir)
    process_streams = partial(follow_daily_sales, warehouse=Warehouse(spark))
    return replay(
        [shop.bronze(ORDERS), shop.bronze(ORDER_LINES)], process_streams, batches
    )

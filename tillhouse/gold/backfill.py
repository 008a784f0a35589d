"""Backfill of the daily headline KPIs, computed in one pass instead of one merge per day.

Each version of an order or line is valid from its ingestion day (`since`, inclusive) to that of the
next version (`until`, exclusive), both in days since the epoch. Metrics are aggregated per validity
period first, so only the few distinct periods are exploded into daily rows.

An order with no lines in bronze has constant revenue, so its lines are pre-aggregated into one sum.
Line versions are only tracked for the remaining orders, which are flagged as `amended`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    date_from_unix_date,
    equal_null,
    explode,
    greatest,
    ifnull,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillhouse.entities import INGESTED_AT, ORDER_LINES, ORDERS, SOURCE_FILE, Entity
from tillhouse.functions.dates import DAY, time_bucket
from tillhouse.functions.money import line_amount
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint, union_by_name
from tillhouse.silver.merge import get_latest_records
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse

_ALWAYS, _NEVER = -(10**8), 10**8


def _daily_versions(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    dated_df = bronze_df.withColumn("since", time_bucket(INGESTED_AT, DAY))
    return get_latest_records(
        dated_df, replace(entity, keys=(*entity.keys, "since"), derived=())
    )


def _next_version_start(keys: Sequence[str]) -> Column:
    return lead("since", default=_NEVER).over(
        Window.partitionBy(*keys).orderBy("since")
    )


def _clip_to_arrival(periods: DataFrame) -> DataFrame:
    """Clip each period to start no earlier than its `arrival` day, and drop empty periods."""
    clipped = periods.withColumn("since", greatest("since", "arrival"))
    return clipped.filter("since < until").drop("arrival")


def _order_customer_periods(orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return the validity periods of each order-to-customer assignment."""
    id_columns = ["order_id", "customer_id"]
    existing = orders.select(*id_columns, lit(_ALWAYS).alias("since"))
    # `customer_id` is the first tiebreaker between versions, so later columns cannot affect it.
    versions = _daily_versions(
        new_orders.select(*id_columns, INGESTED_AT, SOURCE_FILE), ORDERS
    )
    version_window = Window.partitionBy(*ORDERS.keys).orderBy("since")
    is_first = row_number().over(version_window) == 1
    is_same_customer = equal_null(
        "customer_id", lag("customer_id").over(version_window)
    )
    return (
        union_by_name([existing, versions])
        .withColumn("starts", is_first | ~is_same_customer)
        .filter("starts")
        .select(*id_columns, "since", _next_version_start(ORDERS.keys).alias("until"))
    )


def _summarise_order_lines(lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return each order's earliest line `arrival`, `amended` flag and revenue (null if amended)."""
    existing = lines.select(
        "order_id", lit(_ALWAYS).alias("since"), line_amount().alias("revenue")
    )
    incoming = drop_rows_with_nulls(new_lines, *ORDER_LINES.required).select(
        "order_id", time_bucket(INGESTED_AT, DAY).alias("since")
    )
    is_amended = bool_or(col("since") > _ALWAYS)
    return (
        union_by_name([existing, incoming])
        .groupBy("order_id")
        .agg(
            F.min("since").alias("arrival"),
            is_amended.alias("amended"),
            when(~is_amended, F.sum("revenue")).alias("revenue"),
        )
    )


def _revenue_periods(lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the order ID, validity period and revenue of each order line version."""
    existing = lines.groupBy(*ORDER_LINES.keys).agg(
        lit(_ALWAYS).alias("since"),
        count("*").alias("copies"),
        F.sum(line_amount()).alias("revenue"),
    )
    # A new version updates every duplicate of its line in silver.
    rows_per_key = ifnull(
        F.max("copies").over(Window.partitionBy(*ORDER_LINES.keys)), lit(1)
    )
    return (
        union_by_name([existing, _daily_versions(new_lines, ORDER_LINES)])
        .withColumn("revenue", coalesce("revenue", rows_per_key * line_amount()))
        .withColumn("until", _next_version_start(ORDER_LINES.keys))
        .select("order_id", "since", "until", "revenue")
    )


def _buyer_periods(order_periods: DataFrame) -> DataFrame:
    """Return the periods in which each customer has at least one order in `order_periods`."""
    count_deltas = array(
        *(
            struct(col(day_column).alias("since"), lit(delta).alias("step"))
            for day_column, delta in (("since", 1), ("until", -1))
        )
    )
    running_count = F.sum("step").over(
        Window.partitionBy("customer_id").orderBy("since")
    )
    return (
        order_periods.select("customer_id", inline(count_deltas))
        .filter(col("since") < _NEVER)
        .groupBy("customer_id", "since")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {"until": _next_version_start(["customer_id"]), "buys": running_count > 0}
        )
        .filter("buys")
    )


def kpi_history(
    orders: DataFrame, lines: DataFrame, new_orders: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Compute KPIs for each day bronze spans, as if it were merged into silver up to that day."""
    # No join key skew: both sides are partitioned by order, with at most one row per order per day.
    customer_periods = _order_customer_periods(orders, new_orders)
    line_summary = _summarise_order_lines(lines, new_lines)
    order_periods = checkpoint(
        _clip_to_arrival(customer_periods.join(line_summary, "order_id"))
    )
    amended_orders = checkpoint(
        order_periods.filter("amended")
        .groupBy("order_id")
        .agg(F.min("since").alias("arrival"))
    )
    revenue_periods = _revenue_periods(
        lookup(lines, amended_orders, "order_id", "left_semi"), new_lines
    )

    ingest_day = time_bucket(INGESTED_AT, DAY)
    ingest_times = union_by_name(
        df.select(INGESTED_AT) for df in (new_orders, new_lines)
    )
    day_range = checkpoint(
        ingest_times.agg(
            F.min(ingest_day).alias("since"), (F.max(ingest_day) + 1).alias("until")
        )
    )
    start_day, end_day = (day or 0 for day in day_range.first())
    periods = [
        day_range,
        order_periods.withColumn("orders", lit(1)),
        _buyer_periods(order_periods).withColumn("customers", lit(1)),
        _clip_to_arrival(lookup(revenue_periods, amended_orders, "order_id", "inner")),
    ]
    valid_from = greatest("since", lit(start_day))
    valid_to = least("until", lit(end_day))
    return (
        union_by_name(periods)
        .groupBy(valid_from.alias("since"), valid_to.alias("until"))
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("orders", "customers", "revenue")
            )
        )
        .filter("since < until")
        .withColumn("day", explode(sequence("since", col("until") - 1)))
        .groupBy(date_from_unix_date(col("day").cast("int")).alias("run_date"))
        .agg(
            zeroifnull(F.sum("orders")).alias("total_orders"),
            zeroifnull(F.sum("customers")).alias("total_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def kpi_history_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite `kpi_history` with the headline KPIs as of each past day's load, and return it.

    The nightly run overwrites its KPIs, so this reconstructs what the dashboards would have shown
    on every UTC day from the first bronze load to the last. Later loads never change an earlier day.
    """
    shop = ShopData(spark, data_dir)
    history = kpi_history(
        shop.silver(ORDERS),
        shop.silver(ORDER_LINES),
        shop.bronze(ORDERS),
        shop.bronze(ORDER_LINES),
    )
    return Warehouse(spark, warehouse_dir).publish("kpi_history", history)

"""The sales fact table (one row per order line) and the order fact table (one row per order)."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.entities import ORDER_LINES, ORDERS
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import exact_line_amount, line_amount
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint, run_concurrently
from tillhouse.silver.merge import merge_rows
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Table, Warehouse

_ORDER_COLUMNS = ("order_id", "customer_id", "order_date")

# Builds a fact table from orders and their lines.
FactBuilder = Callable[[DataFrame, DataFrame], DataFrame]


def sales_fact(
    orders: DataFrame, lines: DataFrame, *further: Column | str
) -> DataFrame:
    """Inner join order lines to orders of any status, adding the customer and order date.

    Additional order or line columns passed in `further` are appended to the output.
    """
    return lookup(lines, orders, "order_id", "inner").select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        *further,
    )


def aggregate_order_lines(lines: DataFrame) -> DataFrame:
    """Aggregate lines per order. Spark prunes any aggregates that the caller does not select."""
    return lines.groupBy("order_id").agg(
        count("product_id").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("order_total"),
        F.sum(exact_line_amount()).alias("exact_total"),
    )


def order_fact(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order with its total and its count of lines with a non-null product ID.

    Both are null, not 0, for an order without lines: its lines may not have arrived yet.
    """
    orders_with_totals = orders.join(aggregate_order_lines(lines), "order_id", "left")
    return orders_with_totals.select(*_ORDER_COLUMNS, "line_count", "order_total")


def read_sales(shop: ShopData) -> DataFrame:
    """Read sales from silver, which is current even if the published fact table is stale."""
    return sales_fact(shop.silver(ORDERS), shop.silver(ORDER_LINES))


def read_order_sales(shop: ShopData) -> DataFrame:
    """Read sales from silver aggregated per order, for reports that need no product detail.

    Lines are aggregated before the shuffle, and callers can count rows instead of distinct orders.
    """
    orders = shop.silver(ORDERS).select(*_ORDER_COLUMNS)
    return orders.join(aggregate_order_lines(shop.silver(ORDER_LINES)), "order_id")


def sort_partitions_by_date(fact_df: DataFrame) -> DataFrame:
    """Sort each partition by order date, so date filters can skip most pages of each output file.

    Unlike partitioning by date, this needs no shuffle and writes at most one file per task.
    """
    return fact_df.sortWithinPartitions("order_date")


def build_fact_tables(orders: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """Build both fact tables, keyed by table name and sorted for writing."""
    return {
        "fact_sales": sort_partitions_by_date(sales_fact(orders, lines)),
        "fact_orders": sort_partitions_by_date(order_fact(orders, lines)),
    }


def get_affected_order_ids(new_orders: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the distinct IDs of the orders that merging these bronze rows could change."""
    ids_from_orders = drop_rows_with_nulls(new_orders, *ORDERS.required).select(
        "order_id"
    )
    ids_from_lines = drop_rows_with_nulls(new_lines, *ORDER_LINES.required).select(
        "order_id"
    )
    return ids_from_orders.union(ids_from_lines).distinct()


def refresh_fact(
    fact_table: Table,
    build_fact: FactBuilder,
    orders: DataFrame,
    lines: DataFrame,
    affected_ids: DataFrame,
) -> None:
    """Recompute only the orders in `affected_ids` from silver and replace their fact rows."""
    recomputed = build_fact(
        orders.join(affected_ids, "order_id", "left_semi"),
        lookup(lines, affected_ids, "order_id", "left_semi"),
    )
    fact_table.delete(
        affected_ids, instead=recomputed, partition_by=month_start("order_date")
    )


def gold_sales_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite `fact_sales` with one row per order line, and return the table.

    Lines are kept as is, including duplicates and refunds. Orphan lines with no order are dropped.
    """
    shop = ShopData(spark, data_dir)
    sales = sales_fact(shop.silver(ORDERS), shop.silver(ORDER_LINES))
    return Warehouse(spark, warehouse_dir).publish(
        "fact_sales", sort_partitions_by_date(sales)
    )


def gold_order_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite `fact_orders` with each order's line count and total, and return the table.

    Includes orders of every status and orders without lines. Refunds reduce the total.
    """
    shop = ShopData(spark, data_dir)
    orders = order_fact(shop.silver(ORDERS), shop.silver(ORDER_LINES))
    return Warehouse(spark, warehouse_dir).publish(
        "fact_orders", sort_partitions_by_date(orders)
    )


def order_fact_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge bronze orders and lines into silver, and incrementally refresh `fact_orders`.

    If the fact table is missing, it is first built from the pre-merge silver snapshot. Returns the
    updated table with a `refreshed` flag marking the orders that were recomputed.
    """
    return _run_fact_refresh(spark, data_dir, warehouse_dir, "fact_orders", order_fact)


def sales_fact_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge bronze orders and lines into silver, and refresh only affected orders in `fact_sales`.

    An order correction updates all its lines, and a late-arriving order adds its orphan lines.
    If the fact table is missing, it is first built from the pre-merge silver snapshot. Returns the
    updated table with a `refreshed` flag marking the lines that were recomputed.
    """
    return _run_fact_refresh(spark, data_dir, warehouse_dir, "fact_sales", sales_fact)


def _run_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    table_name: str,
    build_fact: FactBuilder,
) -> DataFrame:
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    orders = shop.copy_silver(ORDERS, warehouse)
    lines = shop.copy_silver(ORDER_LINES, warehouse)
    new_orders = shop.bronze(ORDERS)
    new_lines = shop.bronze(ORDER_LINES)
    fact_table = warehouse.table(table_name)
    tasks = {
        "orders": partial(merge_rows, orders, new_orders, ORDERS),
        "lines": partial(merge_rows, lines, new_lines, ORDER_LINES),
        "touched": partial(checkpoint, get_affected_order_ids(new_orders, new_lines)),
    }
    if not fact_table.exists():
        # Each DataFrame is pinned to the table version it read, so concurrent merges are safe.
        tasks["fact"] = partial(
            fact_table.replace, build_fact(orders.read(), lines.read())
        )
    affected_ids = run_concurrently(spark, tasks)["touched"]

    refresh_fact(fact_table, build_fact, orders.read(), lines.read(), affected_ids)
    flagged_df = fact_table.read().join(
        affected_ids.withColumn("refreshed", lit(True)), "order_id", "left"
    )
    return flagged_df.fillna({"refreshed": False})

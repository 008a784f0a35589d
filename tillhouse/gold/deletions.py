"""Propagation of source system deletes to the silver and gold tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.entities import (
    CUSTOMERS,
    DELETIONS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    STAR_ENTITIES,
    Entity,
)
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import line_amount
from tillhouse.gold.dimensions import build_dimension_tables
from tillhouse.gold.facts import build_fact_tables, read_order_sales
from tillhouse.gold.marts import (
    daily_sales,
    compute_headline_kpis,
    compute_lifetime_values,
)
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint, run_concurrently, union_by_name
from tillhouse.silver.merge import load_month
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse


def _build_summary_tables(shop: ShopData) -> dict[str, DataFrame]:
    """Build both marts and the KPI summary in one pass over the orders and their lines."""
    order_sales = checkpoint(read_order_sales(shop).drop("exact_total"))
    return {
        "mart_daily_sales": daily_sales(order_sales),
        "mart_customer_value": compute_lifetime_values(
            shop.silver(CUSTOMERS), order_sales
        ),
        "kpi_summary": compute_headline_kpis(order_sales),
    }


def apply_deletions(warehouse: Warehouse, tombstones: DataFrame) -> None:
    """Delete tombstoned records from silver and the star schema, then recompute marts and KPIs.

    Deletes cascade from customers to orders and from orders to lines, but not from products to
    lines. Every step is idempotent, so an interrupted run can be completed by rerunning it.
    """

    def get_deleted_keys(entity: Entity) -> DataFrame:
        entity_tombstones = tombstones.filter(col("source_name") == entity.name)
        return entity_tombstones.select(
            col("record_id").alias(entity.keys[0])
        ).distinct()

    def build_delete_task(
        table: str, keys: DataFrame, partition_by: Column | None = None
    ) -> dict:
        return {
            table: partial(
                warehouse.table(table).delete, keys, partition_by=partition_by
            )
        }

    customer_ids = checkpoint(get_deleted_keys(CUSTOMERS))
    product_ids = checkpoint(get_deleted_keys(PRODUCTS))
    customer_orders = lookup(
        warehouse.read(ORDERS.silver_table), customer_ids, "customer_id", "left_semi"
    )
    order_ids = checkpoint(
        get_deleted_keys(ORDERS).union(customer_orders.select("order_id"))
    )
    run_concurrently(
        warehouse.spark,
        build_delete_task(CUSTOMERS.silver_table, customer_ids, load_month())
        | build_delete_task(PRODUCTS.silver_table, product_ids, load_month())
        | build_delete_task(ORDER_LINES.silver_table, order_ids, load_month())
        | build_delete_task("dim_customer", customer_ids)
        | build_delete_task("dim_product", product_ids)
        | build_delete_task("fact_sales", order_ids, month_start("order_date"))
        | build_delete_task("fact_orders", order_ids, month_start("order_date")),
    )
    # Delete silver orders last, because a retry needs them to find a deleted customer's orders.
    warehouse.table(ORDERS.silver_table).delete(order_ids, partition_by=load_month())
    warehouse.publish_all(
        _build_summary_tables(ShopData(warehouse.spark, warehouse.root))
    )


def _list_published_members(warehouse: Warehouse) -> DataFrame:
    sales_by_order = warehouse.read("fact_sales").groupBy("order_id")
    members_by_table = {
        "dim_customer": warehouse.read("dim_customer").selectExpr(
            "customer_id", "null", "null"
        ),
        "dim_product": warehouse.read("dim_product").selectExpr(
            "product_id", "null", "null"
        ),
        "fact_orders": warehouse.read("fact_orders").selectExpr(
            "order_id", "null", "order_total"
        ),
        "fact_sales": sales_by_order.agg(count("*"), F.sum(line_amount())),
        "daily_sales": warehouse.read("mart_daily_sales").select(
            col("order_date").cast("string"), "order_count", "revenue"
        ),
        "customer_lifetime_value": warehouse.read("mart_customer_value").select(
            "customer_id", "order_count", "lifetime_value"
        ),
        "kpi_summary": warehouse.read("kpi_summary").selectExpr(
            "null", "total_orders", "total_revenue"
        ),
    }
    return union_by_name(
        df.toDF("member_id", "item_count", "amount").select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in members_by_table.items()
    )


def silver_delete_propagation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the tombstones in bronze_deletions to silver, the star schema, both marts and the KPIs.

    Missing gold tables are first built from silver. IDs must match exactly, and a tombstone takes
    precedence even over a newer row. Returns the remaining gold contents, one row per table and
    member, with its line or order count as `item_count` and its revenue as `amount`.
    """
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for entity in STAR_ENTITIES:
        shop.copy_silver(entity, warehouse)
    warehouse_data = ShopData(spark, warehouse.root)
    gold_tables = {
        **build_dimension_tables(
            warehouse_data.silver(CUSTOMERS), warehouse_data.silver(PRODUCTS)
        ),
        **build_fact_tables(
            warehouse_data.silver(ORDERS), warehouse_data.silver(ORDER_LINES)
        ),
    }
    if not warehouse.table("kpi_summary").exists():
        gold_tables |= _build_summary_tables(warehouse_data)
    warehouse.publish_all(
        {
            name: gold_tables[name]
            for name in gold_tables
            if not warehouse.table(name).exists()
        }
    )

    apply_deletions(warehouse, shop.bronze(DELETIONS))
    return _list_published_members(warehouse)

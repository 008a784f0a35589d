"""Data marts for dashboards: headline KPIs, daily sales, customer lifetime value and wide sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, zeroifnull

from tillhouse.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from tillhouse.functions.money import line_amount
from tillhouse.gold.dimensions import DEFAULT_CALENDAR, Calendar, calendar_attributes
from tillhouse.gold.facts import (
    sort_partitions_by_date,
    order_fact,
    read_order_sales,
    sales_fact,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse


def compute_headline_kpis(orders: DataFrame) -> DataFrame:
    """Return one row with the distinct order count, distinct customer count and total revenue.

    Order fact rows with a non-null line count equal the sales fact aggregated by order, so the KPIs
    use those rows. Each order has one customer, so grouping by customer gives exact counts of both.
    Two distinct counts on the sales fact would make Spark expand every line into three rows.
    """
    customer_totals = (
        drop_rows_with_nulls(orders, "line_count")
        .groupBy("customer_id")
        .agg(count("order_id").alias("orders"), F.sum("order_total").alias("revenue"))
    )
    return customer_totals.agg(
        zeroifnull(F.sum("orders")).alias("total_orders"),
        count("customer_id").alias("total_customers"),
        F.sum("revenue").alias("total_revenue"),
    )


def daily_sales(order_sales: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units and revenue by order date, including a null-date row."""
    daily_customer_totals = order_sales.groupBy("order_date", "customer_id").agg(
        count("*").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("order_total").alias("revenue"),
    )
    return daily_customer_totals.groupBy("order_date").agg(
        F.sum("orders").alias("order_count"),
        count("customer_id").alias("customer_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def compute_lifetime_values(customers: DataFrame, order_sales: DataFrame) -> DataFrame:
    """Compute lifetime orders and revenue for every known customer, even those without orders."""
    customer_totals = order_sales.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.sum("order_total").alias("lifetime_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return customers.join(customer_totals, "customer_id", "left").select(
        "customer_id",
        "country",
        "customer_segment",
        zeroifnull("order_count").alias("order_count"),
        "lifetime_value",
        try_divide("lifetime_value", "order_count").alias("average_order_value"),
        "first_order_date",
        "last_order_date",
    )


def build_wide_sales(
    orders: DataFrame,
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Denormalise the sales fact with dimension attributes, which are null for unmatched keys.

    Customers are joined to orders because there are fewer orders than order lines. Calendar
    attributes are derived from the order date, which avoids a join.
    """
    customer_columns = ["country", "customer_segment"]
    enriched_orders = lookup(
        orders, customers.select("customer_id", *customer_columns), "customer_id"
    )
    sales = sales_fact(
        enriched_orders, order_lines, line_amount().alias("amount"), *customer_columns
    )
    wide_sales = lookup(
        sales, products.select("product_id", "category", "subcategory"), "product_id"
    )
    date_attributes = calendar_attributes(
        when(calendar.covers("order_date"), col("order_date"))
    )
    return wide_sales.withColumns(
        {name: date_attributes[name] for name in ("date_key", "day_name")}
    )


def headline_kpis_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the single-row `kpi_summary` used by dashboards and return the published table.

    Only orders with lines are counted, including those with a null date. If there are none, the
    row is (0, 0, null).
    """
    shop = ShopData(spark, data_dir)
    orders = order_fact(shop.silver(ORDERS), shop.silver(ORDER_LINES))
    return Warehouse(spark, warehouse_dir).publish(
        "kpi_summary", compute_headline_kpis(orders)
    )


def daily_sales_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite `mart_daily_sales` with one row per order date that has sales, and return it.

    Orders with a null date share one row, so orders and revenue reconcile with the headline KPIs.
    """
    mart = daily_sales(read_order_sales(ShopData(spark, data_dir)))
    return Warehouse(spark, warehouse_dir).publish("mart_daily_sales", mart)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite `mart_customer_value` with orders and revenue per customer, and return it.

    Customers without purchases have an order count of 0 and a null lifetime value. Orders from
    unknown customers are excluded.
    """
    shop = ShopData(spark, data_dir)
    mart = compute_lifetime_values(shop.silver(CUSTOMERS), read_order_sales(shop))
    return Warehouse(spark, warehouse_dir).publish("mart_customer_value", mart)


def sales_star_flatten(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the denormalised `mart_wide_sales` for BI tools and return the published table.

    It has exactly one row per sales fact row, even if the customer, product or date is unknown.
    """
    shop = ShopData(spark, data_dir)
    mart = build_wide_sales(
        shop.silver(ORDERS),
        shop.silver(ORDER_LINES),
        shop.silver(CUSTOMERS),
        shop.silver(PRODUCTS),
    )
    return Warehouse(spark, warehouse_dir).publish(
        "mart_wide_sales", sort_partitions_by_date(mart)
    )

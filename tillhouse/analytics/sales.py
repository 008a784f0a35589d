"""Sales aggregations by category, market and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    grouping_id,
    lag,
    lit,
    row_number,
    sequence,
    when,
    year,
    zeroifnull,
)

from tillhouse.entities import CUSTOMERS, PRODUCTS
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import line_amount
from tillhouse.gold.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.gold.facts import read_order_sales, read_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint_and_measure, union_by_name
from tillhouse.sources.shop import ShopData

# 52 weeks, so that a day is compared with the same weekday.
PRIOR_YEAR_OFFSET_DAYS = 364


def build_category_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate monthly orders, units and revenue at subcategory, category and total grain."""
    levels = ["order_month", "category", "subcategory"]
    grain = (
        when(grouping("category") == 1, "total")
        .when(grouping("subcategory") == 1, "category")
        .otherwise("subcategory")
    )
    return (
        lookup(drop_rows_with_nulls(sales, "order_date"), products, "product_id")
        .withColumn("order_month", month_start("order_date"))
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            grain.alias("grain"),
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("revenue"),
        )
        .select("order_month", "grain", *levels[1:], "order_count", "units", "revenue")
    )


def build_kpi_cube(order_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the headline KPIs for all eight grouping sets of year, country and segment.

    Each customer has one country, one segment and one first order year. This makes exact distinct
    customer counts additive, so the cube can run on a small table pre-aggregated at the finest grain.
    """
    dimensions = ["order_year", "country", "customer_segment"]
    customer_window = Window.partitionBy("customer_id").orderBy("order_year")
    base_aggregates = (
        order_sales.groupBy("customer_id", year("order_date").alias("order_year"))
        .agg(count("*").alias("orders"), F.sum("order_total").alias("revenue"))
        .withColumn("is_first_year", row_number().over(customer_window) == 1)
        .join(customers, "customer_id", "left")
        .groupBy(*dimensions)
        .agg(
            F.sum("orders").alias("orders"),
            count("*").alias("buyers"),
            count_if("is_first_year").alias("new_buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    customer_count = when(grouping("order_year") == 1, F.sum("new_buyers")).otherwise(
        F.sum("buyers")
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("orders").alias("total_orders"),
            customer_count.alias("total_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
        .select(
            "rolled_up", *dimensions, "total_orders", "total_customers", "total_revenue"
        )
    )


def build_category_trend(
    sales: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute gap-filled daily revenue per category from the first to the last sale in the calendar.

    Window partitions hold one row per day, so the calendar range also bounds their size.
    """
    daily_revenue, date_bounds = checkpoint_and_measure(
        lookup(sales.filter(calendar.covers("order_date")), products, "product_id")
        .groupBy("category", col("order_date").alias("calendar_date"))
        .agg(F.sum(line_amount()).alias("revenue")),
        first=F.min("calendar_date"),
        last=F.max("calendar_date"),
    )
    dates = sequence(
        *(lit(date_bounds[bound]).cast("date") for bound in ("first", "last"))
    )
    date_spine = (
        daily_revenue.select("category")
        .distinct()
        .withColumn("calendar_date", explode(dates))
    )
    category_window = Window.partitionBy("category").orderBy("calendar_date")
    ytd_window = Window.partitionBy("category", year("calendar_date")).orderBy(
        "calendar_date"
    )
    return (
        union_by_name([daily_revenue, date_spine])
        .groupBy("category", "calendar_date")
        .agg(zeroifnull(F.sum("revenue")).alias("revenue"))
        .withColumn(
            "average_7d", avg("revenue").over(category_window.rowsBetween(-6, 0))
        )
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
        .withColumn(
            "revenue_last_year",
            lag("revenue", PRIOR_YEAR_OFFSET_DAYS).over(category_window),
        )
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales per subcategory, with category subtotals and a total.

    `grain` distinguishes subtotals from sales with a null category. Orders are counted distinctly
    within each group, so order counts are not additive. Undated orders are excluded.
    """
    shop = ShopData(spark, data_dir)
    return build_category_rollup(read_sales(shop), shop.silver(PRODUCTS))


def kpi_country_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for every dashboard filter combination of year, country and segment.

    `rolled_up` is a bitmask of the aggregated dimensions: 4 for year, 2 for country and 1 for
    segment. It distinguishes subtotals from rows whose year, country or segment is unknown.
    """
    shop = ShopData(spark, data_dir)
    return build_kpi_cube(read_order_sales(shop), shop.silver(CUSTOMERS))


def category_calendar_trend(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Report daily revenue per category, with a 7-day moving average, YTD and prior-year revenue.

    All categories cover the same dates, zero-filled on days without sales, so charts have no gaps.
    """
    shop = ShopData(spark, data_dir)
    return build_category_trend(read_sales(shop), shop.silver(PRODUCTS), calendar)

"""Product revenue rankings. Revenue is summed in exact cents so that ties are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when, zeroifnull

from tillhouse.entities import PRODUCTS
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import MONEY_DECIMAL_TYPE, exact_line_amount
from tillhouse.gold.facts import read_sales
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.rows import drop_rows_with_nulls, top_per_group
from tillhouse.runtime import checkpoint_and_measure, union_by_name
from tillhouse.sources.shop import ShopData

# A product qualifies for a class if higher-ranked products total less than this share of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def rank_monthly_best_sellers(
    sales: DataFrame, products: DataFrame, top: int
) -> DataFrame:
    """Return the `top` known products by revenue per month and category, breaking ties by id."""
    monthly_sales = (
        drop_rows_with_nulls(sales, "order_date", "quantity", "unit_price")
        .groupBy(month_start("order_date").alias("order_month"), "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(exact_line_amount()).alias("revenue"),
        )
        .join(products, "product_id")
    )
    group_keys = ["order_month", "category"]
    top_products = top_per_group(
        monthly_sales, group_keys, [desc("revenue"), "product_id"], top, "sales_rank"
    )
    return top_products.select(
        *group_keys, "sales_rank", "product_id", "product_name", "units", "revenue"
    )


def assign_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return every known product with its revenue, rank, cumulative revenue share and ABC class."""
    revenue = col("revenue")
    product_revenue = sales.groupBy("product_id").agg(
        F.sum(exact_line_amount()).alias("revenue")
    )
    catalogue, metrics = checkpoint_and_measure(
        products.join(product_revenue, "product_id", "left").select(
            "product_id", zeroifnull(revenue).cast(MONEY_DECIMAL_TYPE).alias("revenue")
        ),
        total=F.sum(when(revenue > 0, revenue)),
    )
    ranked = with_running_totals(
        catalogue.filter(revenue > 0),
        keys=[],
        order_by=[desc("revenue"), "product_id"],
        revenue_rank=lit(1),
        cumulative=revenue,
    )
    total_revenue = lit(metrics["total"]).cast(MONEY_DECIMAL_TYPE)
    preceding_revenue = col("cumulative") - revenue
    classified = ranked.select(
        "product_id",
        "revenue",
        "revenue_rank",
        (col("cumulative").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
    return union_by_name(
        [
            classified,
            catalogue.filter(revenue <= 0).withColumn("abc_class", lit("none")),
        ]
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List the `top` products by revenue in each month and category.

    Sales missing a date, quantity or price are excluded. Revenue is net of refunds.
    """
    shop = ShopData(spark, data_dir)
    return rank_monthly_best_sellers(read_sales(shop), shop.silver(PRODUCTS), top)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all products by cumulative revenue: A is the first 80%, B the next 15%, C the rest.

    This highlights the few products that drive most revenue. Products with zero or negative revenue
    get the class `none` and a null rank.
    """
    shop = ShopData(spark, data_dir)
    return assign_abc_classes(read_sales(shop), shop.silver(PRODUCTS))

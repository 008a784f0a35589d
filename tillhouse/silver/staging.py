"""A small, referentially consistent sample of silver for development and staging."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, count_distinct, lit, xxhash64

from tillhouse.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, Entity
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_running_totals
from tillhouse.quality.gates import ORDERS_HAVE_CUSTOMERS, OrphanCheck
from tillhouse.runtime import run_concurrently
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse

_LINES_HAVE_ORDERS = OrphanCheck("order_lines -> orders", "order_id")


def sample_customers(customers: DataFrame, fraction: Fraction, seed: int) -> DataFrame:
    """Return a stratified sample with exactly `fraction` of each segment's customers, rounded up.

    Customers are ranked by a seeded hash of their ID, so the sample is uniform and independent of
    row order and partitioning.
    """
    strata = ["customer_segment"]
    quota = ceil(count("*") * fraction.numerator / fraction.denominator)
    quotas = customers.groupBy(*strata).agg(quota.alias("quota"))
    hashed = customers.withColumn("lot", xxhash64(lit(seed), "customer_id"))
    ranked = with_running_totals(hashed, strata, ["lot", "customer_id"], place=lit(1))
    in_quota = col("place") <= col("quota")
    sampled = lookup(
        ranked, quotas, strata, "left_semi", where=in_quota, nulls_match=True
    )
    return sampled.select(*customers.columns)


def staging_customer_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    fraction: Fraction = Fraction(1, 10),
    seed: int = 0,
) -> DataFrame:
    """Publish a stratified sample of customers with all their orders, order lines and products.

    The four `sample_` tables are checked for orphans. Returns the order, line and distinct product
    counts for each sampled customer.
    """
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def publish_matching(
        entity: Entity, sampled: DataFrame, join_key: str
    ) -> DataFrame:
        matched = lookup(
            shop.silver(entity),
            sampled.select(join_key).distinct(),
            join_key,
            "left_semi",
        )
        return warehouse.publish(f"sample_{entity.name}", matched)

    def enforce_check(
        check: OrphanCheck, child_df: DataFrame, parent_df: DataFrame
    ) -> None:
        check.enforce(check.report(child_df, parent_df))

    sampled_customers = sample_customers(shop.silver(CUSTOMERS), fraction, seed)
    customers = warehouse.publish("sample_customers", sampled_customers)
    orders = publish_matching(ORDERS, customers, "customer_id")
    lines = publish_matching(ORDER_LINES, orders, "order_id")
    products = run_concurrently(
        spark,
        {
            "products": partial(publish_matching, PRODUCTS, lines, "product_id"),
            "check orders": partial(
                enforce_check, ORDERS_HAVE_CUSTOMERS, orders, customers
            ),
            "check lines": partial(enforce_check, _LINES_HAVE_ORDERS, lines, orders),
        },
    )["products"]

    product_lookup = products.select(
        "product_id", col("product_id").alias("known_product")
    )
    line_counts = (
        lookup(lines, orders.select("order_id", "customer_id"), "order_id", "inner")
        .transform(lookup, product_lookup, "product_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("known_product").alias("product_count"),
        )
    )
    order_counts = orders.groupBy("customer_id").agg(count("*").alias("order_count"))
    return (
        customers.select("customer_id", "customer_segment")
        .join(order_counts, "customer_id", "left")
        .join(line_counts, "customer_id", "left")
        .fillna(0)
    )

"""Market basket analysis: products bought in the same order or by the same customers."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    count_distinct,
    lit,
    size,
    sort_array,
)

from tillhouse.gold.facts import read_sales
from tillhouse.operators.overlap import find_frequent_itemsets, find_overlapping_pairs
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint
from tillhouse.sources.shop import ShopData


def _distinct_products_by(group_col: str, sales: DataFrame) -> DataFrame:
    """Return the distinct products per order or customer, including unknown product IDs."""
    items = (
        drop_rows_with_nulls(sales, "product_id")
        .select(group_col, "product_id")
        .toDF("group", "item")
    )
    return checkpoint(items.distinct())


def find_product_pairs(sales: DataFrame, min_baskets: int) -> DataFrame:
    """Find product pairs in at least `min_baskets` orders, with lift and confidence both ways."""
    baskets = _distinct_products_by("order_id", sales)
    total_baskets = baskets.agg(count_distinct("group")).scalar()
    pair_count = col("shared")
    return find_overlapping_pairs(
        baskets, lambda *_: lit(min_baskets), min_baskets
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_count.alias("pair_baskets"),
        (pair_count / col("groups_a")).alias("confidence_a_to_b"),
        (pair_count / col("groups_b")).alias("confidence_b_to_a"),
        (pair_count / col("groups_a") * total_baskets / col("groups_b")).alias("lift"),
    )


def find_frequent_product_sets(
    sales: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find itemsets that appear in at least `min_baskets` orders and meet `min_support`."""
    baskets = _distinct_products_by("order_id", sales)
    total_baskets = baskets.select("group").distinct().count()
    threshold = max(min_baskets, math.ceil(total_baskets * min_support))
    return find_frequent_itemsets(baskets, threshold).select(
        array_join(sort_array("items"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("shared").alias("basket_count"),
        (col("shared") / total_baskets).alias("support"),
    )


def find_similar_products(
    sales: DataFrame, min_similarity: Fraction, min_buyers: int
) -> DataFrame:
    """Find product pairs whose buyer sets have a Jaccard similarity of at least `min_similarity`.

    A few missed pairs would be acceptable, but the exact search is also more robust to skew: it
    isolates a guest account with many products, which MinHash would put into a single bucket.
    """
    overlap_ratio = min_similarity / (1 + min_similarity)

    def compute_min_overlap(buyers_a: Column, buyers_b: Column) -> Column:
        return ceil(
            (buyers_a + buyers_b) * overlap_ratio.numerator / overlap_ratio.denominator
        )

    overlap = col("shared")
    return find_overlapping_pairs(
        _distinct_products_by("customer_id", sales), compute_min_overlap, min_buyers
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        overlap.alias("shared_buyers"),
        (overlap / (col("groups_a") + col("groups_b") - overlap)).alias("similarity"),
    )


def basket_product_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` orders, for cross-selling.

    Confidence is the fraction of one product's orders that also contain the other. Lift is the
    ratio of observed co-occurrence to that expected by chance. Quantities and repeated lines are
    ignored.
    """
    return find_product_pairs(read_sales(ShopData(spark, data_dir)), min_baskets)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Find all frequent itemsets of two or more products, as candidates for bundles.

    Support is relative to all orders with products. Itemset size is unbounded, and subsets of a
    frequent itemset are also returned.
    """
    return find_frequent_product_sets(
        read_sales(ShopData(spark, data_dir)), min_baskets, min_support
    )


def approx_similar_products(
    spark: SparkSession,
    data_dir: str,
    min_similarity: Fraction = Fraction(1, 5),
    min_buyers: int = 5,
) -> DataFrame:
    """Find product pairs with similar sets of buyers across all orders.

    Jaccard similarity is the number of buyers of both divided by the number of buyers of either.
    Products with fewer than `min_buyers` buyers are excluded, as they would match by chance.
    """
    return find_similar_products(
        read_sales(ShopData(spark, data_dir)), min_similarity, min_buyers
    )

"""Top-k product recommendations per customer.

The model combines a customer's affinity for a product group (`shelf`), learned from purchases, with
each product's popularity in that group. If a customer has bought n products from a group, only its
n + k best sellers can reach the top k. Scoring just those candidates gives the same results as
scoring the whole catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tillhouse.entities import PRODUCTS
from tillhouse.gold.facts import read_sales
from tillhouse.models import BACKTEST_START
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.rows import top_per_group
from tillhouse.runtime import checkpoint, checkpoint_and_measure, union_by_name
from tillhouse.sources.shop import ShopData

# Prior weight, in purchases, for smoothing a customer's affinity towards the global average.
PRIOR_PURCHASES = 3

# Catch-all group containing every product. Other group keys are JSON objects, so none can collide.
_WHOLE_SHOP = "all"

# Candidate ranks are generated in pages of this size to avoid skew from customers who have bought
# nearly every product.
_PAGE_SIZE = 1000


def _rank_best_sellers(group_purchases: DataFrame) -> DataFrame:
    """Rank each group's products by `buyers`, adding the rank (`place`) and the group total."""
    popularity = group_purchases.groupBy("shelf", "product_id").agg(
        count("*").alias("buyers")
    )
    ranked = with_running_totals(
        popularity, ["shelf"], [desc("buyers"), "product_id"], place=lit(1)
    )
    totals = group_purchases.groupBy("shelf").agg(count("*").alias("shelf_buyers"))
    return checkpoint(lookup(ranked, totals, "shelf", "inner"))


def _get_candidate_ranks(group_purchases: DataFrame, offers: int) -> DataFrame:
    """Generate the ranks (`place`) to score for each customer and group they have bought from."""
    max_rank = col("owned") + offers
    page_end = least(col("page") + _PAGE_SIZE - 1, max_rank)
    return (
        group_purchases.groupBy("customer_id", "shelf")
        .agg(count("*").alias("owned"))
        .withColumn("page", explode(sequence(lit(1), max_rank, lit(_PAGE_SIZE))))
        .repartition("customer_id", "page")
        .withColumn("place", explode(sequence("page", page_end)))
    )


def recommend(purchases: DataFrame, offers: int) -> DataFrame:
    """Return the products each customer is most likely to buy next, excluding past purchases.

    `purchases` must hold distinct (customer_id, product_id, shelf) rows.
    """
    purchases, stats = checkpoint_and_measure(purchases, count=count("*"))
    group_purchases = purchases.withColumn(
        "shelf", explode(array("shelf", lit(_WHOLE_SHOP)))
    )
    candidate_ranks = _get_candidate_ranks(group_purchases, offers)
    best_sellers = _rank_best_sellers(group_purchases)

    customer_affinity = when(
        col("shelf") != _WHOLE_SHOP, col("owned") / col("shelf_buyers")
    )
    prior_affinity = PRIOR_PURCHASES / max(stats["count"], 1)
    candidates = lookup(
        candidate_ranks, best_sellers, ["shelf", "place"], "inner"
    ).select(
        "customer_id",
        "product_id",
        (col("buyers") * (zeroifnull(customer_affinity) + prior_affinity)).alias(
            "score"
        ),
    )
    unpurchased = (
        union_by_name([candidates, purchases])
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), count("shelf").alias("times_bought"))
        .filter(col("times_bought") == 0)
    )
    order_by = [desc("score"), "product_id"]
    recommendations = top_per_group(
        unpurchased, ["customer_id"], order_by, offers, "offer_rank"
    )
    return recommendations.select("customer_id", "offer_rank", "product_id", "score")


def product_recommendations(
    spark: SparkSession, data_dir: str, today: date = BACKTEST_START, offers: int = 10
) -> DataFrame:
    """Recommend the top `offers` products that each buyer has not yet purchased.

    The model is trained on sales of known products before `today`, using subcategories as product
    groups. Scores are comparable within one customer's recommendations.
    """
    shop = ShopData(spark, data_dir)
    sales = read_sales(shop)
    purchases = (
        sales.filter(col("order_date") < today)
        .select("customer_id", "product_id")
        .distinct()
    )
    group_key = to_json(struct("category", "subcategory"))
    product_groups = shop.silver(PRODUCTS).select(
        "product_id", group_key.alias("shelf")
    )
    return recommend(lookup(purchases, product_groups, "product_id", "inner"), offers)

"""Clickstream analytics: sessions, purchase funnel, search terms and navigation paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lower,
    nullif,
    regexp_replace,
    struct,
    trim,
    when,
    zeroifnull,
)

from tillhouse.entities import CLICKSTREAM
from tillhouse.functions.clicks import SESSION_TIMEOUT, is_event, event_time_if
from tillhouse.functions.dates import time_bucket, utc_date
from tillhouse.operators.graph import page_rank
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_lead_within
from tillhouse.operators.rows import earliest_per_key, drop_rows_with_nulls
from tillhouse.operators.sessions import with_session_bounds
from tillhouse.runtime import checkpoint, union_by_name
from tillhouse.sources.shop import ShopData


def read_valid_clicks(shop: ShopData) -> DataFrame:
    """Read bronze clicks that have the visitor id and timestamp needed to order them per visitor."""
    return drop_rows_with_nulls(shop.bronze(CLICKSTREAM), "visitor_id", "event_ts")


def build_session_fact(clicks: DataFrame) -> DataFrame:
    """Aggregate valid clicks into one row per session, with counts, channel and a purchase flag.

    Clicks are pre-aggregated per visitor and 30-minute bucket. Only their ids are then joined back
    to the sessions to compute distinct counts.
    """

    def build_sort_key(column: str) -> Column:
        return when(isnotnull(column), struct("event_ts", "event_id", column))

    bucket_keys = ["visitor_id", "_slot"]
    session_keys = ["visitor_id", "session_start"]
    clicks = drop_rows_with_nulls(clicks, "event_id").withColumn(
        "_slot", time_bucket("event_ts", SESSION_TIMEOUT)
    )
    bucket_summaries = clicks.groupBy(*bucket_keys).agg(
        F.min("event_ts").alias("_first"),
        F.max("event_ts").alias("_last"),
        F.min(build_sort_key("channel")).alias("origin"),
        F.max(build_sort_key("customer_id")).alias("account"),
        count_if(is_event("purchase")).alias("purchases"),
    )
    session_buckets = checkpoint(
        with_session_bounds(bucket_summaries, "visitor_id", SESSION_TIMEOUT)
    )

    def count_distinct_per_session(df: DataFrame, column: str, alias: str) -> DataFrame:
        sessionised = lookup(
            df.select(*bucket_keys, column), session_buckets, bucket_keys, "inner"
        )
        return sessionised.groupBy(*session_keys).agg(
            count_distinct(column).alias(alias)
        )

    event_counts = count_distinct_per_session(clicks, "event_id", "event_count")
    product_counts = count_distinct_per_session(
        clicks.filter(is_event("product_view")), "product_id", "products_viewed"
    )
    return (
        union_by_name([session_buckets, event_counts, product_counts])
        .groupBy(*session_keys)
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            zeroifnull(F.sum("products_viewed")).alias("products_viewed"),
            F.min("origin")["channel"].alias("channel"),
            F.max("account")["customer_id"].alias("customer_id"),
            (F.sum("purchases") > 0).alias("purchased"),
        )
    )


def build_daily_funnel(clicks: DataFrame) -> DataFrame:
    """Count the visitors reaching each purchase funnel stage per UTC day, from valid clicks.

    To avoid sorting each visitor's events, the funnel is bounded from both ends: the first view sets
    the earliest eligible cart event, and the last purchase sets the latest eligible checkout.
    """
    clicks = clicks.withColumn("event_date", utc_date("event_ts"))
    visitor_day_keys = ["visitor_id", "event_date"]
    funnel_bounds = (
        clicks.filter(is_event("product_view", "purchase"))
        .groupBy(*visitor_day_keys)
        .agg(
            F.min(event_time_if("product_view")).alias("first_view"),
            F.max(event_time_if("purchase")).alias("last_purchase"),
        )
    )
    viewers = checkpoint(drop_rows_with_nulls(funnel_bounds, "first_view"))
    cart_ts = event_time_if("add_to_cart")
    checkout_ts = event_time_if("checkout")
    precedes_purchase = checkout_ts <= col("last_purchase")
    intermediate_stages = (
        lookup(
            clicks.filter(is_event("add_to_cart", "checkout")),
            viewers,
            visitor_day_keys,
            "inner",
        )
        .groupBy(*visitor_day_keys)
        .agg(
            F.min(when(cart_ts >= col("first_view"), cart_ts)).alias("cart"),
            F.max(checkout_ts).alias("checkout"),
            F.max(when(precedes_purchase, checkout_ts)).alias("paid_checkout"),
        )
    )
    return (
        union_by_name([viewers, intermediate_stages])
        .groupBy("event_date")
        .agg(
            count("first_view").alias("viewed"),
            count("cart").alias("carted"),
            count_if(col("checkout") >= col("cart")).alias("checked_out"),
            count_if(col("paid_checkout") >= col("cart")).alias("purchased"),
        )
        .withColumn("conversion", col("purchased") / col("viewed"))
    )


def summarise_search_terms(clicks: DataFrame) -> DataFrame:
    """Compute search counts and product click-through rate per search term, from valid clicks."""
    columns = ["event_id", "event_ts", "visitor_id", "event_type", "search_text"]
    events = drop_rows_with_nulls(clicks, "event_id").select(*columns)
    deduplicated = earliest_per_key(events, ["event_id"], ["event_ts"])
    normalised_term = trim(regexp_replace(lower("search_text"), r"\s+", " "))
    return (
        with_lead_within(
            deduplicated,
            "visitor_id",
            ["event_ts", "event_id"],
            "event_type",
            SESSION_TIMEOUT,
        )
        .filter(is_event("search") & col("search_text").rlike(r"\S"))
        .groupBy(normalised_term.alias("term"))
        .agg(
            count("*").alias("searches"),
            count_distinct("visitor_id").alias("visitors"),
            count_if(col("next_event_type") == "product_view").alias("clicked"),
        )
        .withColumn("click_rate", col("clicked") / col("searches"))
    )


def compute_product_page_rank(clicks: DataFrame) -> DataFrame:
    """Compute the PageRank, in-degree and out-degree of each viewed product, from valid clicks."""
    product_views = drop_rows_with_nulls(
        clicks.filter(is_event("product_view")), "product_id"
    )
    distinct_views = product_views.select(
        "visitor_id", "event_ts", "product_id"
    ).distinct()
    # Views with no outgoing transition keep a null target, so every viewed product appears as a source.
    transitions = checkpoint(
        with_lead_within(
            distinct_views,
            "visitor_id",
            ["event_ts", "product_id"],
            "product_id",
            SESSION_TIMEOUT,
        )
        .groupBy(
            col("product_id").alias("source"),
            nullif("next_product_id", "product_id").alias("target"),
        )
        .agg(count_distinct("visitor_id").alias("weight"))
    )
    edges = drop_rows_with_nulls(transitions, "target")
    scores = page_rank(
        transitions.select(col("source").alias("node")).distinct(), edges
    )
    return (
        union_by_name([scores, edges.unpivot([], ["source", "target"], "end", "node")])
        .groupBy(col("node").alias("product_id"))
        .agg(
            F.max("score").alias("score"),
            count_if(col("end") == "target").alias("in_degree"),
            count_if(col("end") == "source").alias("out_degree"),
        )
    )


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise clicks with a 30-minute inactivity timeout and return one row per session.

    Each row has distinct event and viewed product counts, the first channel, the last customer id
    and a purchase flag. Duplicate events and arrival order do not affect the result.
    """
    return build_session_fact(read_valid_clicks(ShopData(spark, data_dir)))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors at each funnel stage: product view, add to cart, checkout and purchase.

    Stages must occur in that order within the day. Other events may occur between them, and the
    stages need not involve the same product.
    """
    return build_daily_funnel(read_valid_clicks(ShopData(spark, data_dir)))


def search_term_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search terms and how often each is immediately followed by a product view.

    A frequent term with a low click-through rate indicates a gap in the catalogue or in search.
    Terms are lowercased with whitespace collapsed, and events are deduplicated by id.
    """
    return summarise_search_terms(read_valid_clicks(ShopData(spark, data_dir)))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank viewed products by PageRank over the transitions between product pages.

    Edges are weighted by distinct visitors, so a crawler cannot inflate a score through repetition.
    """
    return compute_product_page_rank(read_valid_clicks(ShopData(spark, data_dir)))

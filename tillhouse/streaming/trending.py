"""Most viewed products per 24-hour sliding window, updated incrementally from the clickstream."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, explode, lag, sequence

from tillhouse.entities import CLICKSTREAM, INGESTED_AT, PRODUCTS
from tillhouse.functions.clicks import is_event
from tillhouse.functions.dates import (
    to_micros,
    time_bucket_start,
    time_bucket,
    utc_month,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import latest_per_key, drop_rows_with_nulls, top_per_group
from tillhouse.runtime import run_concurrently, union_by_name
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import WriteProgress, Warehouse
from tillhouse.streaming.batches import (
    any_of,
    catch_up,
    overlaps_time_ranges,
    value_ranges,
)
from tillhouse.streaming.replay import DEFAULT_BATCHES, replay

# A new window starts every `SLIDE` and spans `SLIDES_PER_WINDOW` slides.
SLIDE = timedelta(hours=6)
SLIDES_PER_WINDOW = 4

# Two views share a window if they are at most this many slides apart.
_MAX_SLIDE_OFFSET = SLIDES_PER_WINDOW - 1


def count_window_viewers(views: DataFrame) -> DataFrame:
    """Count distinct `viewers` per product and window, from views bucketed by `slide`.

    A view is counted only in windows that do not contain the visitor's previous view of the
    product. Deduplication therefore shuffles each view once rather than once per window.
    """
    slide = col("slide")
    start_slide = col("start")
    previous_slide = col("previous")
    window_spec = Window.partitionBy("visitor_id", "product_id").orderBy(slide)
    return (
        views.withColumn("previous", lag(slide).over(window_spec))
        .withColumn("start", explode(sequence(slide - _MAX_SLIDE_OFFSET, slide)))
        .filter(previous_slide.isNull() | (previous_slide < start_slide))
        .groupBy(
            time_bucket_start(start_slide, SLIDE).alias("window_start"),
            "product_id",
            "category",
        )
        .agg(count("*").alias("viewers"))
    )


def update_top_products(
    stored_rankings: DataFrame, recomputed_counts: DataFrame, top: int
) -> DataFrame:
    """Return the updated top products for each window.

    Counts never decrease, so only previously ranked or recounted products can qualify. A count
    recomputed from a partial window is an undercount and does not affect the result.
    """

    def select_top_products(counts: DataFrame) -> DataFrame:
        order_by = [desc("viewers"), "product_id"]
        return top_per_group(counts, ["window_start"], order_by, top, "view_rank")

    candidates = union_by_name(
        [stored_rankings, select_top_products(recomputed_counts)]
    ).drop("view_rank")
    max_counts = latest_per_key(candidates, ["window_start", "product_id"], ["viewers"])
    return select_top_products(max_counts).select(*stored_rankings.columns)


def follow_trending_products(
    clicks: DataFrame, products: DataFrame, warehouse: Warehouse, top: int = 10
) -> DataFrame:
    """Update `trending_products` with the known products that have the most viewers per window.

    Views are deduplicated by slide, product and visitor before being stored, which removes crawler
    repeats. Each batch recounts its products only for the windows containing their new views, and
    rewrites only the monthly partitions of those windows.
    """
    views_table = warehouse.table(
        "trending_views", "slide long, product_id string, visitor_id string"
    )
    trending_table = warehouse.table(
        "trending_products",
        "window_start timestamp, view_rank int, product_id string, category string, viewers long",
    )
    slide = col("slide")

    def process_batch(batch: DataFrame, progress: WriteProgress) -> None:
        new_views = batch.distinct().sortWithinPartitions(slide)
        slide_ranges = run_concurrently(
            warehouse.spark,
            {
                "stored": partial(views_table.append, new_views, progress),
                "slides": partial(value_ranges, batch, slide),
            },
        )["slides"]
        window_slides = explode(
            sequence(slide - _MAX_SLIDE_OFFSET, slide + _MAX_SLIDE_OFFSET)
        )
        required_keys = batch.select(
            "product_id", window_slides.alias("slide")
        ).distinct()
        product_slides = products.select("product_id", "category").join(
            required_keys, "product_id"
        )
        is_in_range = any_of(
            slide.between(first - _MAX_SLIDE_OFFSET, last + _MAX_SLIDE_OFFSET)
            for first, last in slide_ranges
        )
        recomputed_counts = count_window_viewers(
            lookup(
                views_table.read().filter(is_in_range),
                product_slides,
                required_keys.columns,
                "inner",
            )
        )

        time_ranges = [
            (first * to_micros(SLIDE), last * to_micros(SLIDE))
            for first, last in slide_ranges
        ]
        is_affected = overlaps_time_ranges(
            "window_start", "window_start", time_ranges, _MAX_SLIDE_OFFSET * SLIDE
        )

        def update_rankings(stored_rankings: DataFrame) -> DataFrame:
            top_products = update_top_products(
                stored_rankings.filter(is_affected),
                recomputed_counts.filter(is_affected),
                top,
            )
            return stored_rankings.filter(~is_affected).union(top_products)

        month = utc_month("window_start")
        trending_table.rewrite(
            lambda df: df.filter(is_affected), update_rankings, progress, month
        )

    views = drop_rows_with_nulls(
        clicks.filter(is_event("product_view")), "visitor_id", "event_ts", "product_id"
    )
    bucketed_views = views.select(
        time_bucket("event_ts", SLIDE).alias("slide"), "product_id", "visitor_id"
    )
    catch_up(bucketed_views, warehouse, "trending_products", process_batch)
    return trending_table.read()


def stream_trending_products(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Rank the bronze stream's ten most viewed products per 24-hour window with a 6-hour slide.

    Distinct visitors are counted rather than views, so page reloads do not affect the ranking.
    Late-arriving views are always counted. Ties are broken by product id.
    """
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse(spark)
    run_job = partial(
        follow_trending_products, products=shop.silver(PRODUCTS), warehouse=warehouse
    )
    columns = ["visitor_id", "event_type", "product_id", "event_ts", INGESTED_AT]
    return replay([shop.bronze(CLICKSTREAM).select(*columns)], run_job, batches)

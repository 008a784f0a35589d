"""Customer analytics: RFM scores, cohort retention, repurchase intervals and revenue bridge."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    inline,
    isnull,
    lag,
    lead,
    lit,
    months_between,
    percentile,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.entities import CUSTOMERS, ORDERS
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import MONEY_DECIMAL_TYPE
from tillhouse.gold.facts import read_order_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint, checkpoint_and_measure
from tillhouse.sources.shop import ShopData

SCORING_DATE = date(2026, 1, 1)
MAX_SCORE = 5

# Categories of month-over-month customer behaviour.
BEHAVIOURS = ("new", "returning", "growing", "shrinking", "pausing")


def compute_rfm_metrics(
    order_sales: DataFrame, scoring_day: date, amount: Column
) -> DataFrame:
    """Compute days since the last order, order count and total `amount` for each buyer."""
    return (
        order_sales.filter(col("order_date") < scoring_day)
        .groupBy("customer_id")
        .agg(
            datediff(lit(scoring_day), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            zeroifnull(F.sum(amount)).alias("monetary"),
        )
    )


def with_quintile_scores(buyers: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Add a score from 1 to 5 per metric, based on the exact fraction of buyers with a lower value.

    Distinct values are ranked rather than buyers, so ties get the same score and the many
    single-order buyers collapse to one row in the ranking.
    """
    metrics = {
        name: metric.cast(MONEY_DECIMAL_TYPE) for name, metric in metrics.items()
    }
    buyers, buyer_stats = checkpoint_and_measure(buyers, count=count("*"))
    value_counts = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_running_totals(
        value_counts, ["measure"], ["merit"], not_better=col("count")
    )
    count_below = col("not_better") - col("count")
    score = 1 + floor(try_divide(MAX_SCORE * count_below, lit(buyer_stats["count"])))
    score_lookup = checkpoint(
        ranked.select("measure", "merit", score.cast("int").alias("score"))
    )
    for name, metric in metrics.items():
        scores = score_lookup.filter(col("measure") == name).select(
            "merit", col("score").alias(name)
        )
        buyers = lookup(buyers.withColumn("merit", metric), scores, "merit").drop(
            "merit"
        )
    return buyers


def retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, order count and retention rate by cohort and month offset.

    Both windows run after an aggregation, so each window partition has one row per month.
    """
    month_offset = months_between("order_month", "cohort_month").cast("int")
    # Every member of a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        drop_rows_with_nulls(orders, "order_date")
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .count()
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(count("*").alias("active_customers"), F.sum("count").alias("order_count"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def summarise_purchase_intervals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise the days between each customer's consecutive order dates by country and segment.

    The window runs over a customer's distinct dates, and the exact percentiles keep one counter per
    distinct gap, so both are bounded by the number of days in the date range.
    """
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = (
        drop_rows_with_nulls(orders, "order_date")
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", datediff(lead("order_date").over(date_window), "order_date"))
        .withColumn("is_first", row_number().over(date_window) == 1)
    )
    percentiles = percentile("gap", [0.5, 0.9])
    return (
        drop_rows_with_nulls(gaps, "gap")
        .join(customers, "customer_id", "left")
        .groupBy("country", "customer_segment")
        .agg(
            count_if("is_first").alias("repeat_customers"),
            count("*").alias("gap_count"),
            avg("gap").alias("mean_days"),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
        )
    )


def classify_monthly_behaviour(order_sales: DataFrame) -> DataFrame:
    """Classify each customer's monthly `behaviour` by current (`spent`) and prior (`before`) spend.

    A customer has a row for each month with orders and for the following month. Each window
    partition has one row per month.
    """
    month = col("order_month")
    spend = col("spent")
    prev_spend = col("before")
    month_window = Window.partitionBy("customer_id").orderBy(month)
    active_months = (
        drop_rows_with_nulls(order_sales, "order_date")
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(zeroifnull(F.sum("exact_total")).alias("spent"))
        .withColumn("before", lag(spend).over(month_window))
        .withColumn("since_last", months_between(month, lag(month).over(month_window)))
        .withColumn("until_next", months_between(lead(month).over(month_window), month))
    )
    active = struct(
        month,
        when(isnull("since_last"), "new")
        .when(col("since_last") > 1, "returning")
        .when(spend > prev_spend, "growing")
        .otherwise("shrinking")
        .alias("behaviour"),
        spend,
        when(col("since_last") == 1, prev_spend).otherwise(0).alias("before"),
    )
    inactive = struct(
        add_months(month, 1).alias("order_month"),
        lit("pausing").alias("behaviour"),
        lit(0).cast(MONEY_DECIMAL_TYPE).alias("spent"),
        spend.alias("before"),
    )
    months = when(col("until_next") == 1, array(active)).otherwise(
        array(active, inactive)
    )
    return active_months.select(inline(months))


def build_revenue_bridge(order_sales: DataFrame) -> DataFrame:
    """Compute monthly revenue, previous-month revenue and the change due to each behaviour."""

    def sum_revenue_change(behaviour: str) -> Column:
        has_behaviour = col("behaviour") == behaviour
        spend, prev_spend = (
            F.sum(when(has_behaviour, col(name))) for name in ("spent", "before")
        )
        return (
            zeroifnull(spend - prev_spend)
            .cast(MONEY_DECIMAL_TYPE)
            .alias(f"from_{behaviour}")
        )

    return (
        classify_monthly_behaviour(order_sales)
        .groupBy("order_month")
        .agg(
            F.sum("before").alias("previous_revenue"),
            *map(sum_revenue_change, BEHAVIOURS),
            F.sum("spent").alias("revenue"),
            bool_or(col("behaviour") != "pausing").alias("has_sales"),
        )
        # Drop the month after the last sale: it is beyond the data, so no customer has paused yet.
        .withColumn(
            "has_come", bool_or("has_sales").over(Window.orderBy(desc("order_month")))
        )
        .filter("has_come")
        .drop("has_sales", "has_come")
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, scoring_day: date = SCORING_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, for targeting.

    A score of 5 means that at least 80% of all buyers rank lower. Only sales dated before
    `scoring_day` are included, and amounts are summed in exact cents.
    """
    sales = read_order_sales(ShopData(spark, data_dir))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return with_quintile_scores(
        compute_rfm_metrics(sales, scoring_day, col("exact_total")), metrics
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's first-time buyers who order again in each later month.

    Every dated order counts, with or without lines. Months in which a cohort has no orders are
    omitted.
    """
    return retention(ShopData(spark, data_dir).silver(ORDERS))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days between purchases by country and segment, for scheduling reminders.

    Orders on the same day count as one purchase. The median and the 90th percentile are exact.
    """
    shop = ShopData(spark, data_dir)
    return summarise_purchase_intervals(shop.silver(ORDERS), shop.silver(CUSTOMERS))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in revenue by customer behaviour.

    A customer is new, returns after a pause, spends more, spends less, or pauses. These five
    components exactly reconcile `previous_revenue` to `revenue`. The result has a row for each
    month with dated sales and for the following month, up to the last month with sales.
    """
    return build_revenue_bridge(read_order_sales(ShopData(spark, data_dir)))

"""Predict each buyer's churn probability and spend over the next 90 days."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    tanh,
    when,
    zeroifnull,
)

from tillhouse.entities import CUSTOMERS, ORDER_LINES, ORDERS
from tillhouse.functions.money import finite_or_null
from tillhouse.gold.facts import order_fact, read_order_sales
from tillhouse.models import BACKTEST_START
from tillhouse.models.regression import fit_glm, with_lifts
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint, checkpoint_and_measure, run_concurrently
from tillhouse.sources.shop import ShopData

HORIZON_DAYS = 90

# Training snapshots are taken this many days before the prediction date. Each age is at least the
# horizon, so the labels are known by then. The last is the same season a year earlier.
_TRAINING_AGES = (91, 182, 273, 364)
_RECENT_DAYS = (30, HORIZON_DAYS, 180)

# Prior weight, in orders, for shrinking a customer's average order value towards the segment mean.
_PRIOR_ORDERS = 4

OUTLIER_DEVIATIONS = 5


def with_damped_totals(orders: DataFrame, today: date, n_stddevs: float) -> DataFrame:
    """Add `credible_total`: the order total, soft-clipped so that outliers do not skew forecasts.

    Totals saturate smoothly at a limit, which leaves typical values almost unchanged. On a log
    scale, the limit is `n_stddevs` standard deviations above the mean of orders before `today`.
    """
    total = finite_or_null(col("order_total"))
    log_total = when(col("order_date") < today, log1p(F.abs(total)))
    checkpointed, metrics = checkpoint_and_measure(
        orders.select("customer_id", "order_date", "order_total"),
        limit=exp(zeroifnull(avg(log_total) + n_stddevs * stddev_pop(log_total))),
    )
    return checkpointed.withColumn(
        "credible_total", metrics["limit"] * tanh(total / metrics["limit"])
    )


def build_buyer_snapshots(
    orders: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Aggregate each buyer's orders as of `age` days before `today`, for 0 and each training age.

    `next_orders` and `next_value` are the labels. No other column uses data after its snapshot.
    """
    days_ago = datediff(lit(today), "order_date") - col("age")
    is_past = days_ago > 0
    is_in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)
    return (
        orders.filter(col("order_date") < today + timedelta(HORIZON_DAYS))
        .withColumn("age", explode(lit([0, *_TRAINING_AGES])))
        .filter(is_past | is_in_horizon)
        .groupBy("customer_id", "age")
        .agg(
            F.min(when(is_past, days_ago)).alias("recency"),
            F.max(days_ago).alias("tenure"),
            count_if(is_past).alias("orders"),
            *(
                count_if(days_ago.between(1, n)).alias(f"orders_{n}")
                for n in _RECENT_DAYS
            ),
            zeroifnull(F.sum(when(is_past, col("credible_total")))).alias("value"),
            count_if(is_in_horizon).alias("next_orders"),
            zeroifnull(F.sum(when(is_in_horizon, col("order_total")))).alias(
                "next_value"
            ),
        )
        .filter(col("orders") > 0)
        .join(
            customers.select("customer_id", "customer_segment"), "customer_id", "left"
        )
    )


def _split_training_and_current(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    checkpointed = checkpoint(snapshots)
    is_training = col("age") > 0
    retained = col("next_orders") > 0
    features = checkpoint(
        with_lifts(
            checkpointed,
            checkpointed.filter(is_training),
            retained,
            ["customer_segment"],
        )
    )
    return features.filter(is_training), features.filter(~is_training)


def _same_season_indicator() -> Column:
    return col("age").isin(0, _TRAINING_AGES[-1]).cast("double")


def _feature_columns() -> list[Column]:
    """Return recency, frequency and monetary (RFM) features, plus inactivity, season and segment."""
    daily_rate = col("orders") / (col("tenure") - col("recency") + HORIZON_DAYS)
    missed_orders = daily_rate * col("recency")
    return [
        log(daily_rate),
        log1p(missed_orders),
        1 / (1 + missed_orders),
        log("recency"),
        log("orders"),
        *(log1p(f"orders_{days}") for days in _RECENT_DAYS),
        asinh(col("value") / col("orders")),
        _same_season_indicator(),
        col("customer_segment_lift"),
    ]


def customer_churn_scores(
    spark: SparkSession,
    data_dir: str,
    today: date = BACKTEST_START,
    freak_deviations: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Return each buyer's predicted and actual churn (no orders in the 90 days from `today`).

    A logistic regression is trained on historical snapshots. It uses only orders dated before
    `today` and their lines, so comparing `churn_probability` with `churned` is a backtest without
    data leakage.
    """
    shop = ShopData(spark, data_dir)
    order_totals = order_fact(shop.silver(ORDERS), shop.silver(ORDER_LINES))
    orders = with_damped_totals(order_totals, today, freak_deviations)
    snapshots = build_buyer_snapshots(orders, shop.silver(CUSTOMERS), today)
    training, current = _split_training_and_current(snapshots)
    churned = col("next_orders") == 0
    probability = fit_glm(training, churned, "binomial", _feature_columns())
    return current.select(
        "customer_id", probability.alias("churn_probability"), churned.alias("churned")
    )


def customer_future_value(
    spark: SparkSession,
    data_dir: str,
    today: date = BACKTEST_START,
    freak_deviations: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Return each buyer's predicted and actual revenue in the 90 days from `today`.

    The prediction is the product of the retention probability, the expected order count if
    retained, and the average order value. All three are estimated from sales dated before `today`.
    """
    shop = ShopData(spark, data_dir)
    orders = with_damped_totals(read_order_sales(shop), today, freak_deviations)
    snapshots = build_buyer_snapshots(orders, shop.silver(CUSTOMERS), today)
    training, current = _split_training_and_current(snapshots)
    retained = col("next_orders") > 0
    # Model order counts relative to the account's recent order rate. A higher rate is more
    # predictive on its own, so other features are scaled down and one model also fits shared accounts.
    recent_rate = 1 + (col("orders_90") + col("orders_180")) / 3
    scaled_features = [
        feature / sqrt(recent_rate) for feature in (lit(1), *_feature_columns())
    ]
    relative_orders = col("next_orders") / recent_rate
    predictions = run_concurrently(
        spark,
        {
            "returns": partial(
                fit_glm, training, retained, "binomial", _feature_columns()
            ),
            "orders": partial(
                fit_glm,
                training.filter(retained),
                relative_orders,
                "poisson",
                [*scaled_features, _same_season_indicator()],
            ),
        },
    )
    expected_orders = predictions["returns"] * predictions["orders"] * recent_rate

    segment_priors = current.groupBy("customer_segment").agg(
        (_PRIOR_ORDERS * F.sum("value") / F.sum("orders")).alias("prior_value")
    )
    avg_order_value = (col("value") + col("prior_value")) / (
        col("orders") + _PRIOR_ORDERS
    )
    return lookup(current, segment_priors, "customer_segment", nulls_match=True).select(
        "customer_id",
        (expected_orders * greatest(avg_order_value, lit(0.0))).alias(
            "predicted_value"
        ),
        col("next_value").alias("actual_value"),
    )

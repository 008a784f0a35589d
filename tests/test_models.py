"""Tests for model holdout accuracy, temporal data leakage, and robustness to edge cases."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests.brute_force import roc_auc
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    at,
    read_rows,
    run_sql,
    to_sorted_tuples,
    write_input_tables,
)
from tillhouse.models import BACKTEST_START
from tillhouse.models.anomalies import order_anomaly_scores
from tillhouse.models.buyers import customer_churn_scores, customer_future_value
from tillhouse.models.categories import product_category_prediction
from tillhouse.models.clusters import customer_value_clusters
from tillhouse.models.demand import subcategory_demand_forecast
from tillhouse.models.recommendations import (
    PRIOR_PURCHASES,
    product_recommendations,
    recommend,
)
from tillhouse.models.regression import with_lifts
from tillhouse.models.visits import visit_purchase_scores
from tillhouse.runtime import create_local_dataframe

SALES = "silver_order_lines JOIN silver_orders USING (order_id)"

# For each model: its prediction column, that column's upper bound, and SQL for its other columns.
OBSERVED = {
    customer_churn_scores: (
        "churn_probability",
        1,
        """
        SELECT customer_id, NOT bool_or(order_date BETWEEN '2025-10-01' AND '2025-12-29')
        FROM silver_orders GROUP BY ALL HAVING min(order_date) < '2025-10-01'
        """,
    ),
    customer_future_value: (
        "predicted_value",
        1e9,
        f"""
        SELECT customer_id, coalesce(
            sum(quantity * unit_price) FILTER (order_date BETWEEN '2025-10-01' AND '2025-12-29'), 0)
        FROM {SALES} GROUP BY ALL HAVING min(order_date) < '2025-10-01'
        """,
    ),
    customer_value_clusters: (
        "cluster_id",
        4,
        f"""
        SELECT customer_id, DATE '2026-01-01' - max(order_date), count(DISTINCT order_id),
            greatest(sum(quantity * unit_price), 0)
        FROM {SALES} WHERE order_date < '2026-01-01' GROUP BY ALL
        """,
    ),
    subcategory_demand_forecast: (
        "forecast_orders",
        1e9,
        f"""
        WITH sales AS (SELECT * FROM {SALES} JOIN silver_products USING (product_id)),
        days AS (
            SELECT DISTINCT category, subcategory,
                DATE '2025-10-01' + CAST(unnest(range(28)) AS INTEGER) AS order_date
            FROM sales
            WHERE sales.order_date BETWEEN '2024-01-01' AND '2025-09-30'
                AND category IS NOT NULL AND subcategory IS NOT NULL
        )
        SELECT category, subcategory, order_date, count(DISTINCT order_id)
        FROM days LEFT JOIN sales USING (category, subcategory, order_date) GROUP BY ALL
        """,
    ),
    visit_purchase_scores: (
        "purchase_probability",
        1,
        """
        SELECT DISTINCT visitor_id, event_ts, EXISTS (
            SELECT * FROM bronze_clickstream
            WHERE visitor_id = visit.visitor_id AND event_type = 'purchase'
                AND event_ts > visit.event_ts AND event_ts <= visit.event_ts + INTERVAL 1 HOUR
        )
        FROM bronze_clickstream AS visit
        WHERE channel IS NOT NULL AND visitor_id IS NOT NULL AND event_ts >= '2026-03-01'
        """,
    ),
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def write_modified_tables(output_dir, data_dir, **overrides):
    return write_input_tables(
        output_dir, **{name: read_rows(data_dir, name) for name in SCHEMAS} | overrides
    )


def relative_squared_error(probabilities, labels):
    """Return the mean squared error relative to that of the best constant predictor."""
    return ((probabilities - labels) ** 2).mean() / labels.var(ddof=0)


@pytest.mark.parametrize("model", OBSERVED)
def test_predictions_are_in_range_and_actuals_match_reference_sql(
    spark, any_shop, model
):
    prediction_col, upper_bound, sql = OBSERVED[model]
    result = model(spark, any_shop).toArrow()
    assert_same_rows(result.drop_columns(prediction_col), run_sql(any_shop, sql))
    assert all(
        0 <= value <= upper_bound for value in result[prediction_col].to_pylist()
    )


@pytest.mark.parametrize(
    "model",
    [
        customer_churn_scores,
        customer_future_value,
        subcategory_demand_forecast,
        product_recommendations,
    ],
)
def test_future_and_undated_orders_do_not_leak_into_predictions(
    spark, small_shop, tmp_path, model
):
    orders = read_rows(small_shop, "silver_orders")
    past_orders = [
        row for row in orders if (row["order_date"] or date.max) < BACKTEST_START
    ]
    past_only_df = model(
        spark, write_modified_tables(tmp_path, small_shop, silver_orders=past_orders)
    )
    label_cols = ("churned", "actual_value", "actual_orders")
    assert_same_rows(
        model(spark, small_shop).drop(*label_cols), past_only_df.drop(*label_cols)
    )


def test_future_clicks_do_not_leak_into_visit_scores(spark, medium_shop, tmp_path):
    scores = to_pandas(visit_purchase_scores(spark, medium_shop)).sort_values(
        "visit_start"
    )
    cutoff = scores[scores.purchased].visit_start.iloc[10]
    clicks = read_rows(medium_shop, "bronze_clickstream")
    past_clicks = [
        click for click in clicks if click["event_ts"] and click["event_ts"] <= cutoff
    ]
    past_data_dir = write_modified_tables(
        tmp_path, medium_shop, bronze_clickstream=past_clicks
    )
    past_only_df = visit_purchase_scores(spark, past_data_dir)
    columns = ["visitor_id", "purchase_probability"]
    assert_same_rows(
        past_only_df.select(*columns),
        scores[scores.visit_start <= cutoff][columns].values,
    )


def test_models_handle_non_finite_prices(spark, small_shop, tmp_path):
    # Synthetic test data: corrupted prices.
    prices = {"nan": float("nan"), "infinite": float("inf")}
    lines = read_rows(small_shop, "silver_order_lines")
    lines += [
        {"order_id": name, "quantity": 1, "unit_price": prices[name]} for name in prices
    ]
    orders = read_rows(small_shop, "silver_orders")
    orders += [
        orders[0] | {"order_id": name, "order_date": date(2025, 6, 1)}
        for name in prices
    ]
    data_dir = write_modified_tables(
        tmp_path, small_shop, silver_orders=orders, silver_order_lines=lines
    )

    assert set(to_pandas(customer_value_clusters(spark, data_dir)).cluster_id) == set(
        range(5)
    )
    assert np.isfinite(
        to_pandas(customer_future_value(spark, data_dir)).predicted_value
    ).all()
    scores = to_pandas(order_anomaly_scores(spark, data_dir)).set_index("order_id")
    assert (
        np.isfinite(scores.anomaly_score).all()
        and scores.is_anomaly[list(prices)].all()
    )


def test_churn_accuracy(spark, large_shop):
    scores = to_pandas(customer_churn_scores(spark, large_shop))
    assert roc_auc(scores.churn_probability, scores.churned) >= 0.78
    assert relative_squared_error(scores.churn_probability, scores.churned) <= 0.85


def test_visit_accuracy(spark, large_shop):
    scores = to_pandas(visit_purchase_scores(spark, large_shop))
    assert roc_auc(scores.purchase_probability, scores.purchased) >= 0.72
    assert relative_squared_error(scores.purchase_probability, scores.purchased) < 1


def test_future_value_beats_last_quarter_baseline(spark, large_shop):
    baseline_sql = f"""
        SELECT customer_id, sum(quantity * unit_price) AS repeated FROM {SALES}
        WHERE order_date BETWEEN '2025-07-03' AND '2025-09-30' GROUP BY ALL
    """
    predictions = to_pandas(customer_future_value(spark, large_shop))
    predictions = predictions.merge(
        run_sql(large_shop, baseline_sql).to_pandas(), how="left"
    ).fillna(0)
    actual = predictions.actual_value
    top_decile = predictions.nlargest(len(predictions) // 10, "predicted_value")
    assert top_decile.actual_value.sum() >= 0.3 * actual.sum()
    assert predictions.predicted_value.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert (predictions.predicted_value - actual).abs().mean() < (
        predictions.repeated - actual
    ).abs().mean()


def test_future_value_is_robust_to_customer_skew_and_outlier_order(
    spark, large_shop, tmp_path
):
    orders = read_rows(large_shop, "silver_orders")
    for order in orders[::3]:
        order["customer_id"] = "guest"
    orders.append(
        {"order_id": "freak", "customer_id": "guest", "order_date": date(2025, 6, 1)}
    )
    lines = read_rows(large_shop, "silver_order_lines")
    lines.append({"order_id": "freak", "quantity": 10**6, "unit_price": 99.0})
    data_dir = write_input_tables(
        tmp_path,
        silver_orders=orders,
        silver_order_lines=lines,
        silver_customers=read_rows(large_shop, "silver_customers"),
    )
    predictions = to_pandas(customer_future_value(spark, data_dir))
    assert predictions.predicted_value.sum() == pytest.approx(
        predictions.actual_value.sum(), rel=0.25
    )


def test_forecast_beats_seasonal_naive_and_monthly_mean_baselines(spark, large_shop):
    sql = f"""
        SELECT category, subcategory, order_date - DATE '2025-10-01', count(DISTINCT order_id)
        FROM {SALES} JOIN silver_products USING (product_id) GROUP BY ALL
    """
    demand = {row[:3]: row[3] for row in to_sorted_tuples(run_sql(large_shop, sql))}
    rows = to_sorted_tuples(subcategory_demand_forecast(spark, large_shop))
    errors = np.zeros(3)
    for *series_key, day, forecast, actual in rows:
        history = [demand.get((*series_key, offset), 0) for offset in range(-28, 0)]
        seasonal_naive = history[-7:][(day - BACKTEST_START).days % 7]
        errors += np.abs(
            np.array([forecast, seasonal_naive, np.mean(history)]) - actual
        )
    assert errors[0] < errors[1:].min()
    assert sum(row[3] for row in rows) == pytest.approx(
        sum(row[4] for row in rows), rel=0.3
    )


def test_clusters_explain_most_of_the_variance(spark, large_shop):
    buyers = to_pandas(customer_value_clusters(spark, large_shop))
    features = np.log1p(buyers[["recency_days", "frequency", "monetary"]])
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(buyers.cluster_id).transform("mean")
    assert set(buyers.cluster_id) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()


def purchases(data_dir, date_operator):
    """Return the set of known products each customer bought in orders matching the date filter."""
    sql = f"""
        SELECT customer_id, list(product_id) FROM {SALES} JOIN silver_products USING (product_id)
        WHERE order_date {date_operator} '2025-10-01' GROUP BY ALL
    """
    return {
        customer: set(products)
        for customer, products in to_sorted_tuples(run_sql(data_dir, sql))
    }


def test_every_buyer_gets_top_k_unpurchased_products(spark, any_shop):
    past_purchases = purchases(any_shop, "<")
    sold_products = set().union(*past_purchases.values())
    recommendations = to_pandas(product_recommendations(spark, any_shop)).sort_values(
        "offer_rank"
    )
    assert set(recommendations.customer_id) <= set(past_purchases)
    for customer, purchased in past_purchases.items():
        top_k = recommendations[recommendations.customer_id == customer]
        assert list(top_k.offer_rank) == list(
            range(1, min(10, len(sold_products - purchased)) + 1)
        )
        assert (
            top_k.product_id.is_unique
            and set(top_k.product_id) <= sold_products - purchased
        )
        assert top_k.score.is_monotonic_decreasing and np.isfinite(top_k.score).all()


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(0)
    sizes = [1, 2, 5, 20] * 10 + [58, 60]
    histories = [rng.sample(range(60), size) for size in sizes]
    rows = [
        (customer, p, str(p % 4))
        for customer, purchased in enumerate(histories)
        for p in purchased
    ]
    buyer_counts = Counter(row[1] for row in rows)
    category_totals = Counter(row[1] % 4 for row in rows)

    expected = []
    for customer, purchased in enumerate(histories):
        category_counts = Counter(product % 4 for product in purchased)
        affinities = [
            category_counts[n] / category_totals[n] + PRIOR_PURCHASES / len(rows)
            for n in range(4)
        ]
        top_k = sorted(
            (-buyer_counts[p] * affinities[p % 4], p)
            for p in buyer_counts
            if p not in purchased
        )[:3]
        expected += [
            (customer, rank, p, -score) for rank, (score, p) in enumerate(top_k, 1)
        ]
    purchases_df = create_local_dataframe(
        spark, rows, "customer_id long, product_id long, shelf string"
    )
    assert_same_rows(recommend(purchases_df, 3), expected)


def test_recommendations_beat_popularity_baseline(spark, large_shop):
    past_purchases = purchases(large_shop, "<")
    holdout_purchases = purchases(large_shop, ">=")
    products, counts = np.unique(
        [p for purchased in past_purchases.values() for p in purchased],
        return_counts=True,
    )
    best_sellers = products[np.argsort(-counts, kind="stable")].tolist()
    by_customer = to_pandas(product_recommendations(spark, large_shop)).groupby(
        "customer_id"
    )
    recommendations = by_customer.product_id.agg(set)
    hits = baseline_hits = 0
    for customer in past_purchases.keys() & holdout_purchases.keys():
        purchased = past_purchases[customer]
        baseline = [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        hits += not holdout_purchases[customer].isdisjoint(recommendations[customer])
        baseline_hits += not holdout_purchases[customer].isdisjoint(baseline)
    assert hits > baseline_hits


def test_category_accuracy(spark, large_shop):
    labelled = to_pandas(product_category_prediction(spark, large_shop)).dropna(
        subset="category"
    )
    assert (labelled.predicted_category == labelled.category).mean() >= 0.8


def test_category_prediction_handles_uppercase_unseen_and_missing_text(spark, tmp_path):
    training_metadata = {"_ingested_at": at("2024-06-01")}
    training_rows = [
        training_metadata
        | {"product_id": "1", "product_name": "red kite", "category": "Toys"},
        training_metadata
        | {"product_id": "2", "product_name": "red doll", "category": "Toys"},
        training_metadata
        | {"product_id": "3", "product_name": "red crêpe pan", "category": "Kitchen"},
    ]
    scoring_rows = [
        {"product_id": "shouted", "product_name": "CRÊPE maker", "category": "Garden"},
        {"product_id": "unheard of", "product_name": "theremin"},
        training_metadata | {"product_id": "blank"},
    ]
    data_dir = write_input_tables(
        tmp_path / "trained", silver_products=training_rows + scoring_rows
    )
    predictions = to_sorted_tuples(product_category_prediction(spark, data_dir))
    assert [row[:3] for row in predictions] == [
        ("blank", None, "Toys"),
        ("shouted", "Garden", "Kitchen"),
        ("unheard of", None, "Toys"),
    ]
    assert all(0.5 <= row[3] <= 1 for row in predictions)

    cold_start_dir = write_input_tables(tmp_path / "new", silver_products=scoring_rows)
    cold_start_df = product_category_prediction(spark, cold_start_dir)
    assert [row[2:] for row in to_sorted_tuples(cold_start_df)] == [(None, None)] * 3


def test_detects_injected_anomalies_with_low_false_positive_rate(
    spark, medium_shop, tmp_path
):
    orders = read_rows(medium_shop, "silver_orders")
    lines = read_rows(medium_shop, "silver_order_lines")
    best_seller_sql = """
        SELECT product_id, median(unit_price) AS unit_price FROM silver_order_lines
        GROUP BY ALL ORDER BY count(*) DESC LIMIT 1
    """
    typical_line = run_sql(medium_shop, best_seller_sql).to_pylist()[0] | {
        "quantity": 1
    }
    # Synthetic anomalies: a misplaced decimal point, an extreme quantity, and a one-day order burst.
    anomalous_lines = {
        "price": typical_line | {"unit_price": typical_line["unit_price"] / 100},
        "quantity": typical_line | {"quantity": 400},
    }
    days = [date(2025, 6, 1) + timedelta(days=max(n - 40, 0)) for n in range(50)]
    burst_orders = [
        {"order_id": f"spree {n}", "customer_id": "spree", "order_date": day}
        for n, day in enumerate(days)
    ]
    injected_orders = burst_orders + [
        {"order_id": name, "customer_id": name} for name in anomalous_lines
    ]
    data_dir = write_modified_tables(
        tmp_path,
        medium_shop,
        silver_orders=orders + injected_orders,
        silver_order_lines=lines
        + [line | {"order_id": name} for name, line in anomalous_lines.items()],
    )
    scores = to_pandas(order_anomaly_scores(spark, data_dir)).set_index("order_id")
    expected_reasons = {
        "price": "price",
        "quantity": "quantity",
        "spree 0": "burst",
        "spree 49": None,
    }
    assert scores.reason[list(expected_reasons)].to_dict() == expected_reasons
    assert scores.is_anomaly[[row["order_id"] for row in orders]].mean() < 0.02


def test_every_order_gets_an_anomaly_score(spark, any_shop):
    scores = to_pandas(order_anomaly_scores(spark, any_shop))
    orders = read_rows(any_shop, "silver_orders")
    assert sorted(scores.order_id) == sorted(order["order_id"] for order in orders)
    assert np.isfinite(scores.anomaly_score).all() and (scores.anomaly_score >= 0).all()


def test_lift_is_computed_for_rare_value_in_high_cardinality_column(spark):
    common_rows = [
        (f"channel {number}", label)
        for number in range(30)
        for label in [True, False] * 5
    ]
    training_df = create_local_dataframe(
        spark, common_rows + [("rare", True)] * 5, "channel string, bought boolean"
    )
    scoring_df = create_local_dataframe(
        spark, [("channel 1",), ("rare",), ("unseen",)], "channel string"
    )
    lifts = dict(
        to_sorted_tuples(
            with_lifts(scoring_df, training_df, training_df.bought, ["channel"])
        )
    )
    assert lifts["rare"] > 0.3 > abs(lifts["channel 1"]) > lifts["unseen"] == 0

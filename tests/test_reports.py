"""Test reports that have no SQL equivalent against brute-force results or their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.support import assert_same_rows, read_rows, run_sql, to_sorted_tuples
from tillhouse.analytics import estimates
from tillhouse.analytics.attribution import multi_touch_attribution
from tillhouse.analytics.identity import duplicate_customer_pairs, identity_stitching
from tillhouse.analytics.web import product_navigation_rank


@pytest.fixture(params=["large_shop", "messy_shop", "empty_shop"])
def sketched_shop(request):
    """Return each sketch test dataset, including a large one as sketches are exact on small data."""
    return request.getfixturevalue(request.param)


def read_clicks_by_visitor(data_dir):
    """Return clicks grouped by visitor, skipping those with a null visitor ID or timestamp."""
    by_visitor = defaultdict(list)
    for click in read_rows(data_dir, "bronze_clickstream"):
        if click["visitor_id"] is not None and click["event_ts"] is not None:
            by_visitor[click["visitor_id"]].append(click)
    return by_visitor.values()


def test_duplicate_customer_pairs(spark, any_shop):
    match_columns = ("email", "country", "customer_name")
    customers = sorted(
        (
            row["customer_id"],
            *((row[name] or "").strip(" ").lower() for name in match_columns),
        )
        for row in read_rows(any_shop, "silver_customers")
    )
    expected = []
    for (a, email, country, name), (b, email_b, country_b, name_b) in combinations(
        customers, 2
    ):
        same_email = email == email_b != ""
        comparable = country == country_b and all((country, name, name_b))
        similar_name = comparable and brute_force.at_most_one_edit(name, name_b)
        if same_email or similar_name:
            expected.append((a, b, same_email, similar_name))
    assert_same_rows(duplicate_customer_pairs(spark, any_shop), expected)


def test_identity_stitching(spark, any_shop):
    edges = {
        (("visitor", click["visitor_id"]), ("customer", click["customer_id"]))
        for click in read_rows(any_shop, "bronze_clickstream")
        if click["visitor_id"] is not None and click["customer_id"] is not None
    }
    expected = []
    for node, component in brute_force.components(edges).items():
        customer_ids = [
            node_id for node_type, node_id in component if node_type == "customer"
        ]
        expected.append(
            (
                *node,
                min(customer_ids),
                len(customer_ids),
                len(component) - len(customer_ids),
            )
        )
    assert_same_rows(identity_stitching(spark, any_shop), expected)


def test_product_navigation_rank(spark, any_shop):
    nodes, weights = set(), Counter()
    for clicks in read_clicks_by_visitor(any_shop):
        views = {
            (click["event_ts"], click["product_id"])
            for click in clicks
            if click["event_type"] == "product_view" and click["product_id"] is not None
        }
        nodes |= {product for _, product in views}
        transitions = pairwise(sorted(views))
        session_edges = {
            (a, b)
            for (ts_a, a), (ts_b, b) in transitions
            if ts_b - ts_a <= timedelta(minutes=30)
        }
        weights.update((a, b) for a, b in session_edges if a != b)
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in weights) for endpoint in (0, 1)
    )
    scores = brute_force.page_rank(sorted(nodes), weights)

    ranks = to_sorted_tuples(product_navigation_rank(spark, any_shop))
    expected = [
        (node, score, in_degree[node], out_degree[node])
        for node, score in scores.items()
    ]
    assert_same_rows(ranks, expected, tolerance=1e-3)
    assert sum(row[1] for row in ranks) == pytest.approx(1 if nodes else 0, abs=1e-12)


def test_multi_touch_attribution(spark, any_shop):
    start, converted, lost = range(3)
    transition_counts = Counter()
    touch_counts = Counter()
    for clicks in read_clicks_by_visitor(any_shop):
        purchase_times = [
            click["event_ts"] for click in clicks if click["event_type"] == "purchase"
        ]
        channel_clicks = [click for click in clicks if click["channel"] is not None]
        touchpoints = {
            (click["event_ts"], click["channel"]) for click in channel_clicks
        }
        path = [
            channel
            for time, channel in sorted(touchpoints)
            if time <= min(purchase_times, default=time)
        ]
        if path:
            touch_counts.update(path)
            transition_counts.update(
                pairwise([start, *path, converted if purchase_times else lost])
            )
    baseline = brute_force.absorption_probability(transition_counts, start, converted)
    removal_effects = {
        channel: 1
        - brute_force.absorption_probability(
            transition_counts, start, converted, channel
        )
        / baseline
        for channel in touch_counts
    }
    conversions = sum(
        count for (_, target), count in transition_counts.items() if target == converted
    )
    expected = [
        (
            channel,
            touch_counts[channel],
            effect,
            conversions * effect / sum(removal_effects.values()),
        )
        for channel, effect in removal_effects.items()
    ]
    assert_same_rows(multi_touch_attribution(spark, any_shop), expected)


def test_approx_kpi_periods(spark, sketched_shop):
    exact = run_sql(
        sketched_shop,
        """
        SELECT grain, CAST(date_trunc(nullif(grain, 'all'), order_date) AS DATE),
            count(DISTINCT order_id), count(DISTINCT customer_id), sum(quantity * unit_price)
        FROM silver_order_lines
        JOIN (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain FROM silver_orders)
            USING (order_id)
        WHERE order_date IS NOT NULL
        GROUP BY ALL
        """,
    )
    actual = to_sorted_tuples(estimates.approx_kpi_periods(spark, sketched_shop))
    for row, (*exact_fields, customer_count, revenue) in zip(
        actual, to_sorted_tuples(exact), strict=True
    ):
        assert row == (
            *exact_fields,
            pytest.approx(customer_count, rel=0.05, abs=2),
            pytest.approx(revenue),
        )


def test_approx_active_visitors(spark, sketched_shop):
    visitors_by_day = defaultdict(set)
    for clicks in read_clicks_by_visitor(sketched_shop):
        for click in clicks:
            visitors_by_day[click["event_ts"].date()].add(click["visitor_id"])

    def count_active(day, window_days):
        visitors = set().union(
            *(
                visitors_by_day.get(day - timedelta(offset), ())
                for offset in range(window_days)
            )
        )
        return pytest.approx(len(visitors), rel=0.05, abs=2)

    expected = [
        (day, count_active(day, 1), count_active(day, 7), count_active(day, 30))
        for day in sorted(visitors_by_day)
    ]
    assert (
        to_sorted_tuples(estimates.approx_active_visitors(spark, sketched_shop))
        == expected
    )


def test_approx_order_value_quantiles(spark, sketched_shop):
    groups = run_sql(
        sketched_shop,
        """
        WITH totals AS (
            SELECT order_id, sum(quantity * unit_price) AS total
            FROM silver_order_lines GROUP BY ALL
        )
        SELECT CAST(date_trunc('month', order_date) AS DATE), customer_segment,
            list(total ORDER BY total)
        FROM silver_orders
        JOIN totals USING (order_id)
        LEFT JOIN silver_customers USING (customer_id)
        WHERE order_date IS NOT NULL AND total IS NOT NULL
        GROUP BY ALL
        """,
    )
    actual = to_sorted_tuples(
        estimates.approx_order_value_quantiles(spark, sketched_shop)
    )
    for row, (month, segment, values) in zip(
        actual, to_sorted_tuples(groups), strict=True
    ):
        n = len(values)
        assert row[:3] == (month, segment, n) and row[3] <= row[4] <= row[5]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            rank_tolerance = 0.002 * n + 1
            candidates = [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - quantile * n) <= rank_tolerance
            ]
            assert estimate == round(estimate, 2)
            assert min(abs(estimate - value) for value in candidates) <= 0.005 + 1e-9


def test_approx_heavy_click_keys(spark, sketched_shop):
    nested_clicks = read_rows(sketched_shop, "bronze_clickstream")
    clicks = [click | (click["context"] or {}) for click in nested_clicks]
    actual = to_sorted_tuples(estimates.approx_heavy_click_keys(spark, sketched_shop))
    for column in ("visitor_id", "product_id", "page_path"):
        counts = Counter(
            click[column] for click in clicks if click.get(column) is not None
        )
        total = counts.total()
        heavy_hitters = {row[1]: row[2:] for row in actual if row[0] == column}
        assert {
            value for value, count in counts.items() if count >= 0.002 * total
        } <= set(heavy_hitters)
        for value, metrics in heavy_hitters.items():
            assert counts[value] >= 0.001 * total
            assert metrics == (pytest.approx(counts[value], abs=0.001 * total), total)

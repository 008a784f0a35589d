"""Tests for report edge cases, using small synthetic datasets with hand-computed results."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, at, make_landing_row, write_input_tables
from tillhouse.analytics.attribution import last_touch_attribution
from tillhouse.analytics.customers import monthly_revenue_bridge
from tillhouse.analytics.web import click_sessions, purchase_funnel
from tillhouse.bronze.inspection import landing_resent_files, landing_schema_inference
from tillhouse.functions.money import exact_line_amount
from tillhouse.gold.backfill import kpi_history_backfill
from tillhouse.gold.deletions import silver_delete_propagation
from tillhouse.gold.history import customer_history_dimension, orders_customer_as_of
from tillhouse.quality.integrity import orphan_key_repairs
from tillhouse.runtime import create_local_dataframe
from tillhouse.silver import audit


def day(day_of_month):
    return date(2026, 3, day_of_month)


def load_timestamp(day_of_month):
    return at(day(day_of_month).isoformat())


def order(order_id, on=1, customer="kim", status="placed", **further):
    row = {"order_id": order_id, "customer_id": customer, "order_status": status}
    return row | {"_ingested_at": load_timestamp(on)} | further


def line(order_id, price, on=1, **further):
    row = {"order_id": order_id, "line_number": 1, "quantity": 1, "unit_price": price}
    return row | {"_ingested_at": load_timestamp(on)} | further


def make_click(event_time, event_type="page_view", visitor_id="v", **further):
    row = {"event_id": 1, "visitor_id": visitor_id, "event_type": event_type}
    return row | {"event_ts": at(f"2026-03-{event_time}")} | further


@pytest.fixture
def audited_shop(tmp_path):
    source_timestamp = {"order_timestamp": "2026-03-01T23:00:00-05:00"}
    return write_input_tables(
        tmp_path,
        silver_orders=[order("same"), order("blanked")],
        bronze_orders=[
            order("same", 2),
            order("blanked", 2, status=None),
            order("new", 2, status="shipped", **source_timestamp),
            order("new", 4, **source_timestamp),
            order("late", 4, **source_timestamp),
            order("new", 4, customer=None),
        ],
    )


def test_change_feed_skips_unchanged_rows_and_detects_updates_to_null(
    spark, audited_shop
):
    changes_df = audit.orders_merge_change_feed(spark, audited_shop)
    assert_same_rows(
        changes_df.select(
            "order_id", "change_type", "old_order_status", "new_order_status"
        ),
        [
            ("blanked", "update", "placed", None),
            ("new", "insert", None, "placed"),
            ("late", "insert", None, "placed"),
        ],
    )


def test_reconciliation_counts_each_ingested_order_row_once(spark, audited_shop):
    expected = [(day(2), 3, 0, 1, 0, 2), (day(4), 3, 1, 0, 2, 0)]
    assert_same_rows(audit.orders_run_reconciliation(spark, audited_shop), expected)


def test_lateness_is_measured_from_source_local_date_to_first_ingestion(
    spark, audited_shop
):
    assert_same_rows(
        audit.late_order_report(spark, audited_shop), [(day(1), 2, 1, 2.0, 3)]
    )


def test_daily_snapshot_forward_fills_gaps_and_applies_stale_updates(
    spark, audited_shop
):
    earlier_rows = [
        (day(n), status, 1) for n in (2, 3) for status in (None, "placed", "shipped")
    ]
    expected = [*earlier_rows, (day(4), None, 1), (day(4), "placed", 3)]
    assert_same_rows(audit.order_status_daily_snapshot(spark, audited_shop), expected)


def test_customer_history_and_as_of_join_handle_reverted_country(spark, tmp_path):
    initial_row, *updates = (
        {"customer_id": "kim", "country": country, "_ingested_at": load_timestamp(n)}
        for n, country in ((3, "DE"), (5, "DE"), (7, "FR"), (9, "DE"))
    )
    orders = [order(str(n), order_date=day(n)) for n in (1, 2, 5, 6)]
    data_dir = write_input_tables(
        tmp_path,
        silver_customers=[initial_row],
        bronze_customers=updates,
        silver_orders=orders,
    )
    assert_same_rows(
        customer_history_dimension(spark, data_dir).select(
            "version_number", "country", "valid_to"
        ),
        [(1, "DE", load_timestamp(7)), (2, "FR", load_timestamp(9)), (3, "DE", None)],
    )
    assert_same_rows(
        orders_customer_as_of(spark, data_dir).select("order_id", "country"),
        [("1", None), ("2", "DE"), ("5", "DE"), ("6", "FR")],
    )


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(spark, tmp_path):
    product_view = {"event_type": "product_view", "product_id": "kite"}
    clicks = [
        make_click("01T23:50", customer_id="kim", **product_view),
        make_click(
            "02T00:20", event_id=2, channel="email", customer_id="sam", **product_view
        ),
        make_click("02T00:40", channel="social"),
        make_click("02T01:10:01", "purchase", event_id=3),
    ]
    sessions_df = click_sessions(
        spark, write_input_tables(tmp_path, bronze_clickstream=clicks)
    )
    assert_same_rows(
        sessions_df.drop("visitor_id", "session_start", "session_end"),
        [(2, 1, "email", "sam", False), (1, 0, None, None, True)],
    )


def test_funnel_counts_only_in_order_stages_on_same_day(spark, tmp_path):
    stages = ("product_view", "add_to_cart", "checkout", "purchase")
    event_times = {
        "at once": ["01T10:00"] * 4,
        "cart first": ["01T10:01", "01T10:00", "01T10:02", "01T10:03"],
        "next day": ["01T23:57", "01T23:58", "01T23:59", "02T00:00"],
    }
    clicks = [
        make_click(*step, visitor_id)
        for visitor_id in event_times
        for step in zip(event_times[visitor_id], stages, strict=True)
    ]
    funnel_df = purchase_funnel(
        spark, write_input_tables(tmp_path, bronze_clickstream=clicks)
    )
    assert_same_rows(funnel_df, [(day(1), 3, 2, 2, 1, 1 / 3)])


def test_last_touch_credits_latest_campaign_in_seven_day_lookback(spark, tmp_path):
    clicks = [
        make_click("01T10:00", channel="email"),
        make_click("08T09:00", channel="direct"),
        make_click("08T10:00", "purchase", order_id="just in"),
        make_click("08T10:00:01", "purchase", order_id="just out"),
    ]
    orders = [order("just in"), order("just out")]
    data_dir = write_input_tables(
        tmp_path, bronze_clickstream=clicks, silver_orders=orders
    )
    attribution_df = last_touch_attribution(spark, data_dir).select(
        "order_id", "channel"
    )
    assert_same_rows(attribution_df, [("just in", "email"), ("just out", "direct")])


def test_resent_files_are_detected_only_within_same_source(spark, tmp_path):
    files = [
        make_landing_row("orders/b.json", "{}"),
        make_landing_row("orders/a.json", "{}", "2026-04-03"),
    ]
    files += [
        make_landing_row("products/a.json", "{}"),
        *(make_landing_row(f"orders/{n}.json", " ") for n in "cd"),
    ]
    resent_df = landing_resent_files(
        spark, write_input_tables(tmp_path, landing_files=files)
    )
    expected = [("orders/a.json", "orders/b.json")]
    assert_same_rows(resent_df.select("file_path", "original_path"), expected)


def test_orphan_key_repair_is_suggested_only_if_unambiguous(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        silver_orders=[
            order(name, customer=name) for name in ("kim", " KIM", "SAM", "lou")
        ],
        silver_customers=[{"customer_id": name} for name in ("kim", "sam", "Sam")],
    )
    repairs_df = orphan_key_repairs(spark, data_dir).drop("link", "orphan_rows")
    assert_same_rows(
        repairs_df, [(" KIM", 1, "kim"), ("SAM", 2, None), ("lou", 0, None)]
    )


def test_revenue_bridge_includes_inactive_month_and_ends_at_last_sale(spark, tmp_path):
    revenue_by_month = {1: 10, 2: 15, 3: 12, 5: 7}
    data_dir = write_input_tables(
        tmp_path,
        silver_orders=[
            order(str(month), order_date=date(2025, month, 9))
            for month in revenue_by_month
        ],
        silver_order_lines=[
            line(str(month), price) for month, price in revenue_by_month.items()
        ],
    )
    bridge_rows = monthly_revenue_bridge(spark, data_dir).collect()
    assert_same_rows(
        [(month.month, *map(int, amounts)) for month, *amounts in bridge_rows],
        [
            (1, 0, 10, 0, 0, 0, 0, 10),
            (2, 10, 0, 0, 5, 0, 0, 15),
            (3, 15, 0, 0, 0, -3, 0, 12),
            (4, 12, 0, 0, 0, 0, -12, 0),
            (5, 0, 0, 7, 0, 0, 0, 7),
        ],
    )


def test_line_amount_supports_large_prices_and_raises_on_overflow(spark):
    def compute_amount(price):
        df = create_local_dataframe(
            spark, [(3, price)], "quantity long, unit_price double"
        )
        return df.select(exact_line_amount()).first()[0]

    assert compute_amount(1e20) == Decimal("3e20") and compute_amount(None) is None
    with pytest.raises(SparkRuntimeException, match="no exact amount"):
        compute_amount(9e35)


def test_schema_inference_counts_fields_per_record_and_files_by_distinct_path(
    spark, tmp_path
):
    # Synthetic test data: duplicate JSON keys and a malformed line.
    jsonl_file = make_landing_row(
        "web/a.jsonl", '{"x": 1, "x": "1", "y": 1, "y": null}\n\n{"x": 2}\n{"x":\n{}'
    )
    json_file = make_landing_row(
        "web/b.json", '[{"x": 3, "z": null}, {"x": 4}]', "2026-03-01"
    )
    files_with_nulls = [
        json_file | {column: None}
        for column in ("file_path", "source_name", "file_format", "body")
    ]
    files = [
        jsonl_file,
        jsonl_file,
        json_file | {"landed_at": None},
        make_landing_row("web/c.json", ""),
        *files_with_nulls,
    ]
    assert_same_rows(
        landing_schema_inference(
            spark, write_input_tables(tmp_path, landing_files=files)
        ),
        [
            ("web", "x", "string", 2, 1, at("2026-04-02"), True),
            ("web", "x", "number", 6, 2, load_timestamp(1), True),
            (None, "x", "number", 2, 1, load_timestamp(1), False),
        ],
    )


def test_kpi_history_applies_corrections_by_ingestion_date(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        silver_orders=[order("a"), order("b", customer="sam")],
        silver_order_lines=[line("a", 1), line("a", 1), line("b", 10)],
        bronze_orders=[order("b", 3), order("c", 4)],
        bronze_order_lines=[line("c", 100), line("a", 2, on=3)],
    )
    expected = [(1, 2, 2, 12.0), (2, 2, 2, 12.0), (3, 2, 1, 14.0), (4, 3, 1, 114.0)]
    assert_same_rows(
        kpi_history_backfill(spark, data_dir),
        [(day(n), *kpis) for n, *kpis in expected],
    )


def test_kpi_history_handles_null_keys_duplicates_and_late_orders(spark, tmp_path):
    unnumbered_line = line("a", 1, line_number=None)
    orphan_lines = [line(None, 1000), line("orphan", 1000)]
    order_updates = [
        order("a", 2, "sam"),
        order("a", 3, "sam"),
        order("a", 4),
        order("a", 5, None),
    ]
    # Synthetic test data: a corrupt price that is corrected on the second day.
    silver_lines = [
        line("a", math.inf),
        unnumbered_line,
        unnumbered_line,
        line("b", None),
        line("late", 10),
    ]
    bronze_lines = [
        line("a", 5, on=2),
        line("a", 5, on=2),
        line("bare", 1000, line_number=None),
    ]
    data_dir = write_input_tables(
        tmp_path,
        silver_orders=[
            *map(order, ["a", "a", "bare", None]),
            order("b", customer=None),
        ],
        silver_order_lines=[*silver_lines, *orphan_lines],
        bronze_orders=[*order_updates, order("late", 3), order(None, 3)],
        bronze_order_lines=[*bronze_lines, *orphan_lines],
    )
    expected = [(2, 2, math.inf), (2, 2, 7.0), (3, 3, 17.0), (3, 2, 17.0), (3, 2, 17.0)]
    history_df = kpi_history_backfill(spark, data_dir)
    assert_same_rows(
        history_df, [(day(n), *kpis) for n, kpis in enumerate(expected, 1)]
    )


def test_customer_delete_cascades_to_orders_but_product_delete_does_not(
    spark, warehouse, tmp_path
):
    deletions = [
        ("customers", "sam"),
        ("products", "kite"),
        ("ORDERS", "a"),
        ("orders", None),
    ]
    data_dir = write_input_tables(
        tmp_path / "shop",
        silver_orders=[order("a"), order("b", customer="sam")],
        silver_order_lines=[
            line(order_id, 1, product_id="kite") for order_id in ("a", "b", None)
        ],
        silver_products=[{"product_id": "kite"}],
        bronze_deletions=[
            {"source_name": source, "record_id": key} for source, key in deletions
        ],
    )
    silver_delete_propagation(spark, data_dir, warehouse.root)
    assert_same_rows(
        warehouse.read("silver_order_lines").select("order_id"), [("a",), (None,)]
    )
    assert_same_rows(warehouse.read("silver_orders").select("order_id"), [("a",)])
    assert_same_rows(warehouse.read("kpi_summary"), [(1, 1, 1.0)])
    assert warehouse.read("silver_products").isEmpty()

"""Tests for the gold star schema and its data quality gates."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_same_rows, at, to_sorted_tuples, write_input_tables
from tillhouse.gold.deletions import silver_delete_propagation
from tillhouse.gold.dimensions import Calendar, gold_dimensions_publish
from tillhouse.gold.facts import (
    gold_order_fact,
    gold_sales_fact,
    order_fact_incremental_refresh,
    sales_fact_incremental_refresh,
)
from tillhouse.gold.fulfilment import order_fulfilment_fact
from tillhouse.gold.marts import daily_sales_mart, headline_kpis_publish
from tillhouse.gold.surrogates import late_dimension_members
from tillhouse.quality.gates import (
    GateError,
    bronze_nonempty_gate,
    gold_nonempty_gate,
    silver_orphan_gate,
)

DAY = date(2025, 5, 1)


@pytest.fixture
def corner_shop(tmp_path):
    """Write a normal order, one with only a null-valued line, one with no lines, and an orphan line."""
    line = {"order_id": "full", "product_id": "kite", "quantity": 3, "unit_price": 2.5}
    return write_input_tables(
        tmp_path / "shop",
        silver_orders=[
            {"order_id": order_id, "customer_id": customer_id, "order_date": DAY}
            for order_id, customer_id in (
                ("full", "kim"),
                ("blank", "kim"),
                ("bare", "sam"),
            )
        ],
        silver_order_lines=[
            line,
            line,
            line | {"product_id": None, "quantity": -1},
            line | {"order_id": "Full"},
            {"order_id": "blank"},
        ],
        silver_customers=[{"customer_id": "sam"}],
        bronze_orders=[{}],
    )


def test_facts_and_kpis_handle_edge_case_orders(spark, corner_shop):
    assert_same_rows(
        gold_order_fact(spark, corner_shop),
        [
            ("full", "kim", DAY, 2, 12.5),
            ("blank", "kim", DAY, 0, None),
            ("bare", "sam", DAY, None, None),
        ],
    )
    assert gold_sales_fact(spark, corner_shop).count() == 4
    assert_same_rows(headline_kpis_publish(spark, corner_shop), [(2, 1, 12.5)])


def test_reingested_status_does_not_change_milestone_dates(spark, tmp_path):
    status_updates = [
        ("placed", 1),
        ("shipped", 3),
        ("delivered", 7),
        ("placed", 8),
        ("returned", 9),
    ]
    order = {"order_id": "1", "customer_id": "kim"}
    versions = [
        order | {"order_status": status, "_ingested_at": at(f"2026-03-{day:02}")}
        for status, day in status_updates
    ]
    placed, shipped, delivered, returned = (date(2026, 3, day) for day in (1, 3, 7, 9))
    assert_same_rows(
        order_fulfilment_fact(
            spark, write_input_tables(tmp_path, bronze_orders=versions)
        ),
        [("1", placed, shipped, delivered, None, returned, 2, 4)],
    )


def test_publish_overwrites_dimensions(spark, warehouse, messy_shop, corner_shop):
    gold_dimensions_publish(spark, messy_shop, warehouse.root)
    leap_day = date(2024, 2, 29)
    gold_dimensions_publish(
        spark, corner_shop, warehouse.root, Calendar(leap_day, leap_day)
    )
    assert_same_rows(warehouse.read("dim_customer"), [("sam", None, None, None)])
    assert_same_rows(warehouse.read("dim_product"), [])
    assert_same_rows(
        warehouse.read("dim_date"), [(20240229, leap_day, 2024, 1, 2, 29, "Thursday")]
    )


def test_reports_use_silver_instead_of_stale_fact_table(spark, warehouse, messy_shop):
    stale_fact_df = gold_sales_fact(spark, messy_shop, warehouse.root)
    order_fact_incremental_refresh(spark, messy_shop, warehouse.root)
    kpis_df = headline_kpis_publish(spark, warehouse.root).drop("total_customers")
    assert (
        kpis_df.first().total_orders
        > stale_fact_df.select("order_id").distinct().count()
    )
    daily_sales_df = daily_sales_mart(spark, warehouse.root)
    assert_same_rows(daily_sales_df.groupBy().sum("order_count", "revenue"), kpis_df)


def test_milestone_date_uses_ingestion_date_of_existing_silver_status(spark, tmp_path):
    shipped_row = {
        "customer_id": "kim",
        "order_status": "shipped",
        "_ingested_at": at("2025-05-01"),
    }
    resent_row = shipped_row | {"order_id": "resent", "_ingested_at": at("2025-05-04")}
    data_dir = write_input_tables(
        tmp_path,
        silver_orders=[
            shipped_row | {"order_id": order_id} for order_id in ("only", "resent")
        ],
        bronze_orders=[
            resent_row,
            resent_row | {"order_status": "delivered"},
            {"order_id": "rejected"},
        ],
    )
    assert_same_rows(
        order_fulfilment_fact(spark, data_dir).select(
            "order_id", "shipped_on", "days_in_transit"
        ),
        [("only", DAY, None), ("resent", DAY, 3)],
    )


def test_calendar_rejects_end_before_start():
    with pytest.raises(ValueError, match="before"):
        Calendar(date(2025, 1, 2), date(2025, 1, 1))


@pytest.mark.parametrize(
    "job",
    [
        order_fact_incremental_refresh,
        sales_fact_incremental_refresh,
        silver_delete_propagation,
    ],
)
def test_incremental_jobs_are_idempotent(spark, warehouse, messy_shop, job):
    first_run_rows = to_sorted_tuples(job(spark, messy_shop, warehouse.root))
    assert_same_rows(job(spark, messy_shop, warehouse.root), first_run_rows)


def test_late_arriving_dimension_members_keep_surrogate_keys(
    spark, warehouse, tmp_path
):
    data_dir = write_input_tables(
        tmp_path / "shop",
        silver_orders=[
            {"order_id": name, "customer_id": name} for name in ("kim", "sam", "lou")
        ],
        silver_order_lines=[
            {"order_id": name} for name in ("kim", "sam", "sam", "lou", "stray")
        ],
        silver_customers=[{"customer_id": "kim", "customer_name": "Kim"}],
        silver_products=[{"product_id": "kite"}],
        bronze_customers=[
            {"customer_id": name, "customer_name": "New"} for name in ("sam", "al")
        ],
    )
    members_df = late_dimension_members(spark, data_dir, warehouse.root)
    assert_same_rows(
        members_df,
        [
            ("dim_customer", "kim", "Kim", "known", 1, 1, 1),
            ("dim_customer", "lou", None, "placeholder", 2, 2, 1),
            ("dim_customer", "sam", "New", "completed", 3, 3, 2),
            ("dim_customer", "al", "New", "new", 4, None, 0),
            ("dim_product", "kite", None, "known", 1, 1, 0),
        ],
    )
    dimension_rows = to_sorted_tuples(warehouse.read("keyed_dim_customer"))
    late_dimension_members(spark, data_dir, warehouse.root)
    assert_same_rows(warehouse.read("keyed_dim_customer"), dimension_rows)
    assert warehouse.table("keyed_fact_sales").version == 1


def test_enforced_gates_raise_with_all_violations(spark, corner_shop, empty_shop):
    empty_tables = "bronze_clickstream, bronze_customers, bronze_products"
    with pytest.raises(GateError, match=f"in {empty_tables}$"):
        bronze_nonempty_gate(spark, corner_shop, enforce=True)
    with pytest.raises(
        GateError, match="orders -> customers: 2 rows have a customer_id"
    ):
        silver_orphan_gate(spark, corner_shop, enforce=True)
    with pytest.raises(
        GateError, match="in dim_customer, dim_product, fact_orders, fact_sales$"
    ):
        gold_nonempty_gate(spark, empty_shop, enforce=True)


def test_enforced_gates_return_report_on_success(spark, small_shop, empty_shop):
    reports = [
        bronze_nonempty_gate(spark, small_shop, enforce=True),
        silver_orphan_gate(spark, empty_shop, enforce=True),
        gold_nonempty_gate(spark, small_shop, enforce=True),
    ]
    assert all(row.passed for report_df in reports for row in report_df.collect())

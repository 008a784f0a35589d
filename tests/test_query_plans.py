"""Test the query plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    SCHEMAS,
    make_landing_row,
    collect_stage_metrics,
    write_input_tables,
)
from tillhouse.analytics.products import top_products_by_category
from tillhouse.analytics.sales import kpi_country_segment_cube
from tillhouse.analytics.web import click_sessions, search_term_click_through
from tillhouse.bronze.inspection import profile_source_fields
from tillhouse.entities import CLICKSTREAM, ORDER_LINES, ORDERS
from tillhouse.gold.backfill import kpi_history_backfill
from tillhouse.gold.facts import order_fact, sales_fact
from tillhouse.gold.marts import compute_headline_kpis
from tillhouse.operators.upsert import upsert
from tillhouse.silver.merge import get_latest_records
from tillhouse.sources.landing import LandingSource, read_landing
from tillhouse.sources.shop import ShopData
from tillhouse.streaming.carts import find_affected_visits, clicks_to_visits


@pytest.fixture
def shop(spark, small_shop):
    return ShopData(spark, small_shop)


@pytest.fixture
def plan(capsys, settings):
    """Return a function that renders a DataFrame's physical plan as text, final operator first."""

    def get_physical_plan(df):
        with settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def get_scanned_columns(plan_text):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan_text)))
    )


def test_sales_fact_scans_only_output_columns(shop, plan):
    sales_df = sales_fact(shop.silver(ORDERS), shop.silver(ORDER_LINES))
    assert get_scanned_columns(plan(sales_df)) == set(sales_df.columns)


def test_click_through_report_prunes_page_path_column(spark, small_shop, plan):
    report_df = search_term_click_through(spark, small_shop)
    assert "page_path" not in get_scanned_columns(plan(report_df))
    assert (
        "page_path"
        not in spark.read.parquet(*report_df.inputFiles()).schema.simpleString()
    )


def test_order_fact_aggregates_lines_before_join(shop, plan):
    plan_text = plan(order_fact(shop.silver(ORDERS), shop.silver(ORDER_LINES)))
    assert plan_text.index("Join") < plan_text.index("partial_sum")
    assert "decimal" not in plan_text


def test_get_latest_records_pushes_down_filters_and_aggregates_before_single_shuffle(
    shop, plan
):
    plan_text = plan(get_latest_records(shop.bronze(ORDERS), ORDERS))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in plan_text
    assert plan_text.count("Exchange") == 1 and plan_text.index(
        "Exchange"
    ) < plan_text.index("partial_max")


def test_small_upsert_does_not_shuffle_target(shop, plan):
    orders_df = shop.silver(ORDERS)
    changes_df = orders_df.filter(col("order_status") == "returned")
    assert "hashpartitioning" not in plan(
        upsert(orders_df, changes_df, ORDERS.keys, unique_target=True)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_shop, plan):
    assert re.search(
        "WindowGroupLimit.*Partial", plan(top_products_by_category(spark, small_shop))
    )


def test_distinct_customer_counts_do_not_expand_sales_rows(
    spark, shop, small_shop, plan
):
    orders_df = order_fact(shop.silver(ORDERS), shop.silver(ORDER_LINES))
    assert "Expand" not in plan(compute_headline_kpis(orders_df))
    assert not re.search(
        "Expand.*customer_id", plan(kpi_country_segment_cube(spark, small_shop))
    )


def test_kpi_backfill_shuffles_lines_of_unchanged_orders_once(
    spark, tmp_path, settings
):
    orders = [{"order_id": str(i), "customer_id": "kim"} for i in range(100)]
    lines = [order | {"line_number": i} for order in orders for i in range(50)]
    data_dir = write_input_tables(
        tmp_path,
        silver_orders=orders,
        silver_order_lines=lines,
        bronze_order_lines=lines[:1],
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        metrics = collect_stage_metrics(
            spark, lambda: kpi_history_backfill(spark, data_dir)
        )
    assert metrics.rows_shuffled < 1.2 * len(lines)


def test_read_landing_parses_once_without_python_udf_or_shuffle(spark, tmp_path, plan):
    (tmp_path / "orders").mkdir()
    plan_text = plan(
        read_landing(spark, str(tmp_path), LandingSource.of(ORDERS, ("jsonl",)))
    )
    assert plan_text.count("from_json") == 1
    assert "Python" not in plan_text and "Exchange" not in plan_text


@pytest.mark.parametrize("has_large_file", [False, True])
def test_profiling_repartitions_only_skewed_input_and_shuffles_fields_once(
    spark, tmp_path, plan, has_large_file
):
    num_cores = spark.sparkContext.defaultParallelism
    input_dir = tmp_path / "50% of a+b"
    input_dir.mkdir()
    for file_index in range(num_cores):
        num_records = 100_000 if has_large_file and file_index == 0 else 1
        body = "\n".join(f'{{"id": {record_id}}}' for record_id in range(num_records))
        landing_rows = [make_landing_row(f"orders/{file_index}.jsonl", body)]
        table = pa.Table.from_pylist(landing_rows, SCHEMAS["landing_files"])
        pq.write_table(table, input_dir / f"{file_index}.parquet")
    plan_text = plan(profile_source_fields(spark.read.parquet(str(input_dir))))
    assert ("RoundRobinPartitioning" in plan_text) == (has_large_file and num_cores > 2)
    assert len(re.findall("Exchange hashpartitioning.*file_path", plan_text)) == 1


def test_type_inference_runs_regexp_replace_and_from_json_once(shop, plan):
    plan_text = plan(profile_source_fields(shop.landing_files()))
    assert plan_text.count("regexp_replace") == plan_text.count("from_json") == 1


def test_find_affected_visits_pushes_down_session_end_filter(shop, warehouse, plan):
    visits_df = clicks_to_visits(shop.bronze(CLICKSTREAM))
    plan_text = plan(
        find_affected_visits(warehouse.publish("carts", visits_df), visits_df)
    )
    assert "GreaterThanOrEqual(session_end," in plan_text


def test_sessionization_does_not_expand_click_rows(spark, small_shop, plan):
    assert "Expand" not in plan(click_sessions(spark, small_shop))

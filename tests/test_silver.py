"""Test silver-layer merges, validation and sampling."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.support import (
    assert_same_rows,
    assert_same_table,
    read_rows,
    run_sql,
    to_sorted_tuples,
    write_input_tables,
)
from tillhouse.entities import CUSTOMERS, ORDERS, STAR_ENTITIES
from tillhouse.plain_sql import load_job_sql
from tillhouse.silver import merge
from tillhouse.silver.merge import get_latest_records, merge_rows
from tillhouse.silver.screening import order_rules, validate_and_quarantine
from tillhouse.silver.staging import sample_customers, staging_customer_sample
from tillhouse.sources.shop import ShopData


@pytest.mark.parametrize("entity", STAR_ENTITIES, ids=lambda entity: entity.name)
def test_merge_is_idempotent(spark, warehouse, messy_shop, entity):
    shop = ShopData(spark, messy_shop)
    silver_table = shop.copy_silver(entity, warehouse)
    merge_rows(silver_table, shop.bronze(entity), entity)
    first_merge_rows = to_sorted_tuples(silver_table.read())
    merge_rows(silver_table, shop.bronze(entity).repartition(5), entity)
    assert_same_rows(silver_table.read(), first_merge_rows)


def test_initial_load_creates_silver_table(spark, warehouse, messy_shop):
    bronze_df = ShopData(spark, messy_shop).bronze(ORDERS)
    merge_rows(warehouse.table("silver_orders"), bronze_df, ORDERS)
    assert warehouse.read("silver_orders").schema == ORDERS.silver_schema
    assert_same_rows(
        warehouse.read("silver_orders"), get_latest_records(bronze_df, ORDERS)
    )


def test_accepted_and_rejected_rows_reconcile_with_input(spark, warehouse, messy_shop):
    orders_df = ShopData(spark, messy_shop).bronze(ORDERS)
    violation_counts = validate_and_quarantine(
        warehouse, "orders", orders_df, order_rules()
    )

    quarantine_df = warehouse.read("quarantine_orders")
    rejected_df = quarantine_df.filter("rejected").select(*orders_df.columns)
    assert_same_rows(warehouse.read("accepted_orders").union(rejected_df), orders_df)
    violations = [
        rule for row in quarantine_df.collect() for rule in row.broken_rules.split(",")
    ]
    assert violation_counts == Counter(violations)


def test_stratified_sample_keeps_ten_percent_per_segment_with_related_rows(
    spark, warehouse, any_shop
):
    sample = to_sorted_tuples(staging_customer_sample(spark, any_shop, warehouse.root))

    segment_sizes = Counter(
        row["customer_segment"] for row in read_rows(any_shop, "silver_customers")
    )
    expected_sizes = {
        segment: math.ceil(size / 10) for segment, size in segment_sizes.items()
    }
    assert Counter(row[1] for row in sample) == expected_sizes
    population = run_sql(
        any_shop,
        """
        SELECT customer_id, customer_segment, count(DISTINCT order_id),
            count(silver_order_lines.order_id), count(DISTINCT silver_products.product_id)
        FROM silver_customers
        LEFT JOIN silver_orders USING (customer_id)
        LEFT JOIN silver_order_lines USING (order_id)
        LEFT JOIN silver_products USING (product_id)
        GROUP BY ALL
        """,
    )
    assert len(set(sample)) == len(sample) and set(sample) <= set(
        to_sorted_tuples(population)
    )
    for entity in STAR_ENTITIES:
        assert warehouse.read(f"sample_{entity.name}").schema == entity.silver_schema


def test_sample_depends_on_seed_but_not_row_order(spark, medium_shop):
    customers_df = ShopData(spark, medium_shop).silver(CUSTOMERS)
    sample = to_sorted_tuples(sample_customers(customers_df, Fraction(1, 10), seed=1))
    assert (
        to_sorted_tuples(
            sample_customers(customers_df.repartition(7), Fraction(1, 10), seed=1)
        )
        == sample
    )
    assert (
        to_sorted_tuples(sample_customers(customers_df, Fraction(1, 10), seed=2))
        != sample
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (merge.silver_orders_merge, "order_status"),
        (merge.silver_orders_merge, "order_date"),
        (merge.silver_order_lines_merge, "quantity"),
        (merge.silver_customers_merge, "customer_segment"),
        (merge.silver_products_merge, "category"),
    ],
)
def test_merge_preserves_values_of_partitioned_target(
    spark, medium_shop, tmp_path, job, column
):
    silver_name = job.__name__.removesuffix("_merge")
    target_df = spark.read.parquet(f"{medium_shop}/{silver_name}.parquet").limit(150)
    target_df = target_df.filter(~target_df[column].cast("string").eqNullSafe(""))
    bronze_name = silver_name.replace("silver", "bronze")
    tables = {
        silver_name: target_df.toArrow().to_pylist(),
        bronze_name: read_rows(medium_shop, bronze_name),
    }
    unpartitioned_dir = write_input_tables(tmp_path / "plain", **tables)
    partitioned_dir = tmp_path / "split"
    for name, partition_cols in ((silver_name, [column]), (bronze_name, [])):
        writer = spark.read.parquet(
            f"{unpartitioned_dir}/{name}.parquet"
        ).write.partitionBy(partition_cols)
        writer.option("maxRecordsPerFile", 2 * len(partition_cols)).parquet(
            f"{partitioned_dir}/{name}.parquet"
        )
    assert len(list(partitioned_dir.glob(f"{silver_name}.parquet/*/*.parquet"))) >= 50
    assert_same_table(
        job(spark, str(partitioned_dir)), run_sql(unpartitioned_dir, load_job_sql(job))
    )

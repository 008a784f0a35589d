"""Tests for using catalog tables as job sources and targets."""

from __future__ import annotations

import uuid

import pytest

from tests.support import assert_same_rows, at, to_sorted_tuples, write_input_tables
from tillhouse.cli import main
from tillhouse.gold.marts import headline_kpis_publish
from tillhouse.plans.rehearsals import catalog_warehouse_run
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.catalog import Catalog, CatalogNames
from tillhouse.sources.shop import CATALOG_PREFIX


@pytest.fixture
def schema(spark):
    name = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name}")
    return name


def test_run_output_is_visible_to_sql_and_jobs_and_rerun_is_idempotent(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "shop",
        bronze_orders=[{"order_id": "1", "customer_id": "kim"}],
        bronze_customers=[{"customer_id": "kim"}],
        bronze_products=[{"_ingested_at": at("2025-12-31")}],
        bronze_clickstream=[{}],
        silver_products=[{"product_id": "kite"}],
        silver_order_lines=[{"order_id": "1", "quantity": 2, "unit_price": 4.5}],
    )
    report_df = catalog_warehouse_run(spark, data_dir)
    assert_same_rows(
        report_df.filter("NOT fresh"), [("bronze.products", 1, None, False)]
    )
    assert_same_rows(spark.sql("SELECT * FROM gold.kpi_summary"), [(1, 1, 9.0)])
    assert_same_rows(headline_kpis_publish(spark, CATALOG_PREFIX), [(1, 1, 9.0)])

    rows_before = {
        name: to_sorted_tuples(spark.table(name))
        for name in ("silver.orders", "gold.fact_sales")
    }
    config_path = tmp_path / "nightly.toml"
    config_path.write_text(
        f'warehouse_dir = "{tmp_path}"\nmerged = ["orders"]\n[catalog]\n'
    )
    assert main(["nightly", str(config_path)]) == 0
    for name, rows in rows_before.items():
        assert_same_rows(spark.table(name), rows)
        assert str(tmp_path) in spark.table(name).inputFiles()[0]


@pytest.mark.parametrize("partitioned", [False, True])
def test_upsert_matches_on_differently_named_key_columns(
    spark, schema, tmp_path, partitioned
):
    writer = create_local_dataframe(
        spark, [(1, "a"), (2, "b")], "key long, value string"
    ).write
    if partitioned:
        writer = writer.partitionBy("value").option("path", str(tmp_path / "it's here"))
    writer.saveAsTable(f"{schema}.t")
    catalog = Catalog(spark, CatalogNames(gold=schema), str(tmp_path / "it's new"))
    changes_df = create_local_dataframe(
        spark, [(2, None), (3, "c")], "id long, value string"
    )
    assert catalog.upsert("t", changes_df, on={"key": "id"}) == 3
    assert_same_rows(spark.table(f"{schema}.t"), [(1, "a"), (2, None), (3, "c")])
    assert spark.catalog.listColumns(f"{schema}.t")[-1].isPartition == partitioned


def test_refuses_unsafe_overwrite_of_preexisting_tables(spark, schema, empty_shop):
    df = create_local_dataframe(spark, [(1, "a")], "key long, value string")
    df.write.partitionBy("value").saveAsTable(f"{schema}.orders")
    catalog_names = CatalogNames(silver=schema)
    with pytest.raises(ValueError, match="without removing its files"):
        Catalog(spark, catalog_names).replace("silver_orders", df)
    with pytest.raises(ValueError, match="exist already"):
        catalog_warehouse_run(spark, empty_shop, catalog_names)
    assert_same_rows(spark.table(f"{schema}.orders"), df)

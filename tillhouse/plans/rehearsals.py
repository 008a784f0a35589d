"""Dry runs of the nightly pipeline on copies of the input tables, leaving the originals intact."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.bronze.ingest import NIGHTLY_SOURCES, restore_landing_sources
from tillhouse.entities import (
    CUSTOMERS,
    NIGHTLY_ENTITIES,
    ORDERS,
    STAR_ENTITIES,
    Entity,
)
from tillhouse.functions.money import line_amount
from tillhouse.plans.config import RunConfig
from tillhouse.plans.nightly import STAR_TABLES, CatalogRun, NightlyRun, StepReport
from tillhouse.quality.gates import build_freshness_report
from tillhouse.runtime import create_local_dataframe, union_by_name
from tillhouse.sources.catalog import Catalog, CatalogNames
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse

_RUN_ID = "rehearsal"
_KPI_COLUMNS = "total_orders long, total_customers long, total_revenue double"


def _copy_to_warehouse(shop: ShopData, bronze: tuple[Entity, ...]) -> Warehouse:
    warehouse = Warehouse(shop.spark)
    for entity in bronze:
        shop.copy_bronze(entity, warehouse)
    for entity in STAR_ENTITIES:
        shop.copy_silver(entity, warehouse)
    return warehouse


def _sum_step_counts(reports: Mapping[str, StepReport], step: str) -> Column:
    """Return the sum of a step's counts, or null if the run did not reach that step."""
    return lit(sum(reports[step].counts.values()) if step in reports else None).cast(
        "long"
    )


def _read_kpis(reports: Mapping[str, StepReport], warehouse: Warehouse) -> DataFrame:
    """Return the published KPIs, or a row of nulls if the run did not reach the KPI step."""
    if "kpis" in reports:
        return warehouse.read("kpi_summary")
    return create_local_dataframe(warehouse.spark, [(None, None, None)], _KPI_COLUMNS)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archived landing files, merging orders and customers.

    Returns one summary row with the first failed gate, the ingested row count, the silver order and
    orphan counts, and the KPIs. Metrics for steps downstream of a failed gate are null.
    """
    shop = ShopData(spark, data_dir)
    warehouse = _copy_to_warehouse(shop, bronze=NIGHTLY_ENTITIES)
    config = RunConfig(
        warehouse.root,
        landing_dir=restore_landing_sources(shop.landing_files(), NIGHTLY_SOURCES),
        only_new_files=False,
        merged=(ORDERS, CUSTOMERS),
    )
    reports = NightlyRun(spark, config, _RUN_ID).execute()
    failed_gates = (
        step.removesuffix("_gate") for step, report in reports.items() if report.failed
    )
    return _read_kpis(reports, warehouse).select(
        lit(next(failed_gates, None)).cast("string").alias("failed_gate"),
        _sum_step_counts(reports, "ingest").alias("ingested_rows"),
        _sum_step_counts(reports, "merge_orders").alias("order_rows"),
        _sum_step_counts(reports, "silver_gate").alias("orphan_orders"),
        "*",
    )


def nightly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: start from bronze, stop after merging only orders, then restart.

    This is the worst case, because the new orders' customers are not in silver yet. A third
    execution changes nothing. Returns one row with the final silver row counts, the orphan counts
    at the interruption and at the end, and the KPIs, which are null if a gate fails.
    """
    warehouse = _copy_to_warehouse(ShopData(spark, data_dir), bronze=STAR_ENTITIES)
    config = RunConfig(warehouse.root)
    interrupted_run = NightlyRun(spark, config, _RUN_ID)
    interrupted_run.execute(only=["merge_orders"])
    orphans_at_stop = interrupted_run.orphan_report().first().orphan_count

    NightlyRun(spark, config, _RUN_ID).execute()
    reports = NightlyRun(spark, config, _RUN_ID).execute()
    return _read_kpis(reports, warehouse).select(
        _sum_step_counts(reports, "merge_orders").alias("order_rows"),
        _sum_step_counts(reports, "merge_customers").alias("customer_rows"),
        _sum_step_counts(reports, "merge_products").alias("product_rows"),
        _sum_step_counts(reports, "merge_order_lines").alias("line_rows"),
        lit(orphans_at_stop).cast("long").alias("orphans_at_stop"),
        _sum_step_counts(reports, "silver_gate").alias("orphans_at_end"),
        "*",
    )


def catalog_warehouse_run(
    spark: SparkSession, data_dir: str, names: CatalogNames = CatalogNames()
) -> DataFrame:
    """Copy the input to session catalog tables and run the pipeline on them from bronze to KPIs.

    Orders and customers are merged. Afterwards every table can be queried by name in SQL, such as
    gold.kpi_summary. Raises rather than overwriting a table that this library did not create.

    Returns one row per table with its `row_count` (null if a failed gate left it unpublished),
    `revenue` for fact and KPI tables, and `fresh` for bronze tables (loaded on the latest run date).
    """
    shop = ShopData(spark, data_dir)
    catalog = Catalog(spark, names)
    bronze = {entity.bronze_table: shop.bronze(entity) for entity in NIGHTLY_ENTITIES}
    silver = {entity.silver_table: shop.silver(entity) for entity in STAR_ENTITIES}
    # Map each gold table to the step the run must reach for it to be published.
    gold_steps = dict.fromkeys(STAR_TABLES, "facts") | {"kpi_summary": "kpis"}
    if conflicting_tables := list(
        map(names.of, filter(catalog.is_foreign, bronze | silver | gold_steps))
    ):
        raise ValueError(f"{conflicting_tables} exist already; pass other names")
    catalog.publish_all(bronze | silver)
    config = RunConfig(catalog.root, merged=(ORDERS, CUSTOMERS), catalog=names)
    reports = CatalogRun(spark, config, _RUN_ID).execute()

    revenue_exprs = {
        "fact_sales": line_amount(),
        "fact_orders": col("order_total"),
        "kpi_summary": col("total_revenue"),
    }

    def summarize_table(table: str) -> DataFrame:
        if table in gold_steps and gold_steps[table] not in reports:
            return create_local_dataframe(
                spark, [(names.of(table),)], "table_name string"
            )
        return catalog.read(table).agg(
            lit(names.of(table)).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(revenue_exprs.get(table, lit(None).cast("double"))).alias("revenue"),
        )

    freshness_df = build_freshness_report(
        {names.of(table): catalog.read(table) for table in bronze}
    )
    summary_df = union_by_name(
        [freshness_df, *map(summarize_table, silver | gold_steps)]
    )
    return summary_df.select("table_name", "row_count", "revenue", "fresh")

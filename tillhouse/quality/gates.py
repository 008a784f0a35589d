"""Data quality gates between layers. Each builds a report that can be enforced to fail a run."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tillhouse.entities import (
    CUSTOMERS,
    INGESTED_AT,
    NIGHTLY_ENTITIES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
)
from tillhouse.functions.dates import utc_date
from tillhouse.gold.dimensions import build_dimension_tables
from tillhouse.gold.facts import build_fact_tables
from tillhouse.operators.joins import find_orphans
from tillhouse.runtime import (
    checkpoint_and_measure,
    create_local_dataframe,
    union_by_name,
)
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LATEST_RUN_SUFFIX = " in the latest run"


class GateError(ValueError):
    """Raised when an enforced quality gate fails. `counts` holds all of the gate's metrics."""

    def __init__(self, message: str, counts: dict[str, int]) -> None:
        super().__init__(message)
        self.counts = counts


@dataclass(frozen=True)
class OrphanCheck:
    """Referential integrity check of a child's `key` against `parent_key` (defaults to `key`)."""

    name: str
    key: str
    parent_key: str | None = None

    def report(self, child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Return one row with the orphan count. Child rows are counted per key before the join."""
        key_counts_df = child_df.groupBy(self.key).agg(count("*").alias("_rows"))
        orphan_count = zeroifnull(F.sum("_rows"))
        return find_orphans(key_counts_df, parent_df, self.key, self.parent_key).agg(
            lit(self.name).alias("check_name"),
            orphan_count.alias("orphan_count"),
            (orphan_count == 0).alias("passed"),
        )

    def enforce(self, report_df: DataFrame) -> dict[str, int]:
        """Raise if the report counts any orphans, otherwise return the count by check name."""
        result = report_df.first()
        counts = {self.name: result.orphan_count}
        if not result.passed:
            raise GateError(
                f"{self.name}: {result.orphan_count} rows have a {self.key} without a parent",
                counts,
            )
        return counts


ORDERS_HAVE_CUSTOMERS = OrphanCheck("orders -> customers", "customer_id")


def build_row_count_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `row_count` and whether it is non-empty (`passed`)."""
    counts_df = union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return counts_df.withColumn("passed", col("row_count") > 0)


def count_rows_per_run(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, Column]:
    """Return row counts per bronze table and UTC ingestion date, and the latest date overall."""
    run_counts_df, metrics = checkpoint_and_measure(
        _aggregate_run_counts(tables), last_day=F.max("run_date")
    )
    return run_counts_df, lit(metrics["last_day"]).cast("date")


def _aggregate_run_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    run_dates_df = union_by_name(
        df.select(
            lit(name).alias("table_name"), utc_date(INGESTED_AT).alias("run_date")
        )
        for name, df in tables.items()
    )
    return run_dates_df.groupBy("table_name", "run_date").agg(
        count("*").alias("row_count")
    )


def build_freshness_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the row count and freshness of each bronze table.

    Includes the columns of `build_row_count_report`, plus each table's row count on the latest
    ingestion date across all tables. A table is `fresh` if it received rows on that date.
    """
    run_counts_df = _aggregate_run_counts(tables)
    zero_counts_df = create_local_dataframe(
        run_counts_df.sparkSession,
        [(name, 0) for name in tables],
        "table_name string, row_count long",
    )
    # The single-partition window processes one row per table and day, regardless of table size.
    is_latest = col("run_date") == F.max("run_date").over(Window.partitionBy(lit(0)))
    return (
        union_by_name([run_counts_df, zero_counts_df])
        .withColumn("latest_rows", when(is_latest, col("row_count")).otherwise(0))
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            (F.sum("row_count") > 0).alias("passed"),
            F.sum("latest_rows").alias("latest_run_rows"),
            (F.sum("latest_rows") > 0).alias("fresh"),
        )
    )


def enforce_not_empty(report_df: DataFrame) -> dict[str, int]:
    """Raise a single error listing all empty tables in a report, otherwise return the row counts.

    A table that `build_freshness_report` marks as stale (no rows in the latest run) still passes.
    It is logged and gets an extra count of 0, keyed by its name plus `LATEST_RUN_SUFFIX`.
    """
    rows = report_df.collect()
    counts = {row.table_name: row.row_count for row in rows}
    if stale_tables := sorted(
        row.table_name for row in rows if "fresh" in row and not row.fresh
    ):
        log.warning("the latest run added no rows to %s", ", ".join(stale_tables))
        counts |= {f"{name}{LATEST_RUN_SUFFIX}": 0 for name in stale_tables}
    if empty_tables := sorted(row.table_name for row in rows if not row.passed):
        raise GateError(f"no rows in {', '.join(empty_tables)}", counts)
    return counts


def bronze_nonempty_gate(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Report whether each nightly bronze table has rows, and whether the latest run added any.

    With `enforce`, raise a single error listing all empty tables. Non-empty stale tables pass.
    """
    shop = ShopData(spark, data_dir)
    tables = {entity.bronze_table: shop.bronze(entity) for entity in NIGHTLY_ENTITIES}
    report_df = build_freshness_report(tables)
    if enforce:
        enforce_not_empty(report_df)
    return report_df


def silver_orphan_gate(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Report how many silver orders reference a customer that is missing from silver.

    Gold would include these orders in its totals without attributing them to a customer. With
    `enforce`, any orphaned order raises an error.
    """
    shop = ShopData(spark, data_dir)
    report_df = ORDERS_HAVE_CUSTOMERS.report(
        shop.silver(ORDERS), shop.silver(CUSTOMERS)
    )
    if enforce:
        ORDERS_HAVE_CUSTOMERS.enforce(report_df)
    return report_df


def gold_nonempty_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Publish the five star schema tables and report whether each published table has rows.

    With `enforce`, raise a single error listing all empty tables, so no KPI is refreshed from them.
    """
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    star_tables = {
        **build_dimension_tables(shop.silver(CUSTOMERS), shop.silver(PRODUCTS)),
        **build_fact_tables(shop.silver(ORDERS), shop.silver(ORDER_LINES)),
    }
    warehouse.publish_all(star_tables)
    report_df = build_row_count_report(
        {name: warehouse.read(name) for name in star_tables}
    )
    if enforce:
        enforce_not_empty(report_df)
    return report_df

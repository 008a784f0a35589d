"""Bronze-to-silver merge logic shared by all entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.entities import (
    CUSTOMERS,
    INGESTED_AT,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SOURCE_FILE,
    Entity,
)
from tillhouse.functions.dates import utc_month
from tillhouse.operators.rows import latest_per_key, drop_rows_with_nulls
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import WriteProgress, Table, Warehouse


def load_month() -> Column:
    """Return the ingestion month, silver's partition key. Most updates affect recent loads."""
    return utc_month(INGESTED_AT)


def get_latest_records(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return the most recently ingested record for each key, with silver's derived columns.

    Rows with a null required column are dropped first, so they cannot supersede a valid version.
    """
    valid = drop_rows_with_nulls(bronze, *entity.required)
    latest = latest_per_key(valid, entity.keys, [INGESTED_AT, SOURCE_FILE])
    return latest.withColumns(
        {column.name: column.expression() for column in entity.derived}
    )


def merge_rows(
    silver: Table,
    bronze: DataFrame,
    entity: Entity,
    progress: WriteProgress | None = None,
) -> None:
    """Upsert bronze rows into a silver table, creating it if it does not exist.

    A bronze row overwrites the entire existing row, even with nulls and even if the existing row is
    newer. New bronze columns are added to the silver schema.
    """
    changes = get_latest_records(bronze, entity)
    silver.widen(changes.schema)
    silver.upsert(
        changes,
        entity.keys,
        progress,
        partition_by=load_month(),
        unique_changes=True,
        unique_target=entity.unique_in_silver,
    )


def merge_new_loads(silver: Table, bronze: Table, entity: Entity) -> None:
    """Merge incrementally, reading only the bronze loads added since the last merge."""
    merged_version = silver.position("merge") or 0
    latest_version = bronze.version
    if latest_version > merged_version:
        merge_rows(
            silver,
            bronze.read(since=merged_version),
            entity,
            WriteProgress("merge", latest_version),
        )


def _merge_and_read(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, entity: Entity
) -> DataFrame:
    shop = ShopData(spark, data_dir)
    silver = shop.copy_silver(entity, Warehouse(spark, warehouse_dir))
    merge_rows(silver, shop.bronze(entity), entity)
    return silver.read()


def silver_orders_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge bronze orders into silver and return the merged table, with one row per order.

    Rows without an order ID or customer ID are dropped, and each order's latest ingested version is
    kept. `order_date` is parsed from the timestamp's date prefix, or is null if there is none.
    """
    return _merge_and_read(spark, data_dir, warehouse_dir, ORDERS)


def silver_order_lines_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new and updated order lines and return the merged table, which feeds both fact tables.

    The merge key is the order ID and line number. Existing rows with duplicate or null keys are
    kept, and a quantity of zero is not treated as a delete.
    """
    return _merge_and_read(spark, data_dir, warehouse_dir, ORDER_LINES)


def silver_customers_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new and updated customers into silver and return the merged table.

    The table feeds the orphan check and the customer dimension. Each row is a customer's latest
    ingested record in full, with string values unchanged.
    """
    return _merge_and_read(spark, data_dir, warehouse_dir, CUSTOMERS)


def silver_products_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new and updated products into silver and return the merged table.

    The table feeds the product dimension. Each row is a product's latest ingested record in full,
    with string values unchanged.
    """
    return _merge_and_read(spark, data_dir, warehouse_dir, PRODUCTS)

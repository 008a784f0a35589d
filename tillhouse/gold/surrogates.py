"""Star schema with stable surrogate keys and support for late-arriving dimension members."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from tillhouse.entities import CUSTOMERS, PRODUCTS, Entity
from tillhouse.gold.dimensions import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from tillhouse.gold.facts import sort_partitions_by_date, read_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint, run_concurrently, union_by_name
from tillhouse.silver.merge import get_latest_records
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Table, Warehouse


class KeyedDimension(NamedTuple):
    """A dimension with a surrogate `key`. `columns` starts with the natural key and member name."""

    name: str
    entity: Entity
    columns: tuple[str, ...]
    key: str

    @property
    def id(self) -> str:
        return self.columns[0]

    def first_load(self, table: Table, records: DataFrame, sales: DataFrame) -> None:
        """Write the known members, plus a placeholder for each natural key found only in sales."""
        referenced_ids = drop_rows_with_nulls(sales, self.id).select(self.id).distinct()
        placeholders = referenced_ids.join(records, self.id, "left_anti")
        members = union_by_name([self._members(records), placeholders]).fillna(
            {"is_placeholder": True}
        )
        table.replace(self._numbered(members, after=0))

    def update(self, table: Table, bronze: DataFrame) -> None:
        """Upsert the latest records, keeping existing keys and adding new ones above the max."""
        existing = table.read()
        latest = self._members(get_latest_records(bronze, self.entity))
        changes = checkpoint(
            latest.join(existing.select(self.id, self.key), self.id, "left")
        )
        max_key = existing.agg(zeroifnull(F.max(self.key))).first()[0]
        new_members = self._numbered(
            changes.filter(isnull(self.key)).drop(self.key), after=max_key
        )
        keyed_changes = union_by_name(
            [drop_rows_with_nulls(changes, self.key), new_members]
        )
        table.upsert(keyed_changes, [self.id], unique_changes=True, unique_target=True)

    def report(self, before: DataFrame, after: DataFrame, fact: DataFrame) -> DataFrame:
        """Return each member's status, keys before and after an update, and fact row count."""
        previous = before.select(self.id, self.key, "is_placeholder")
        status = (
            when(isnull("first_key"), "new")
            .when(col("is_placeholder"), "placeholder")
            .when(col("was_placeholder"), "completed")
            .otherwise("known")
        )
        return (
            after.join(
                previous.toDF(self.id, "first_key", "was_placeholder"), self.id, "left"
            )
            .join(fact.groupBy(self.key).count(), self.key, "left")
            .select(
                lit(self.name).alias("dimension_name"),
                col(self.id).alias("member_id"),
                col(self.columns[1]).alias("member_name"),
                status.alias("status"),
                col(self.key).alias("member_key"),
                "first_key",
                zeroifnull("count").alias("sales_rows"),
            )
        )

    def _members(self, records: DataFrame) -> DataFrame:
        return records.select(*self.columns, lit(False).alias("is_placeholder"))

    def _numbered(self, members: DataFrame, after: int) -> DataFrame:
        numbered = with_running_totals(members, [], [self.id], **{self.key: lit(1)})
        return numbered.withColumn(self.key, col(self.key) + after)


KEYED_DIMENSIONS = (
    KeyedDimension("dim_customer", CUSTOMERS, CUSTOMER_COLUMNS, "customer_key"),
    KeyedDimension("dim_product", PRODUCTS, PRODUCT_COLUMNS, "product_key"),
)


def late_dimension_members(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the star schema and resolve late-arriving dimension members.

    The initial load builds `keyed_dim_customer`, `keyed_dim_product` and `keyed_fact_sales` from
    silver, with a placeholder for each natural key found only in sales. Bronze records are then
    upserted into the dimensions. Surrogate keys are stable, so the fact table is not rewritten.
    Returns one row per member with its status: known, new, completed or placeholder.
    """
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    tables = {
        dim.name: warehouse.table(f"keyed_{dim.name}") for dim in KEYED_DIMENSIONS
    }
    fact = warehouse.table("keyed_fact_sales")
    if not fact.exists():
        sales = checkpoint(read_sales(shop))
        initial_loads = {
            dim.name: partial(
                dim.first_load, tables[dim.name], shop.silver(dim.entity), sales
            )
            for dim in KEYED_DIMENSIONS
        }
        run_concurrently(spark, initial_loads)
        for dim in KEYED_DIMENSIONS:
            sales = lookup(
                sales, tables[dim.name].read().select(dim.id, dim.key), dim.id
            )
        fact.replace(sort_partitions_by_date(sales))

    def update_and_report(dim: KeyedDimension) -> DataFrame:
        table = tables[dim.name]
        before = table.read()
        dim.update(table, shop.bronze(dim.entity))
        return dim.report(before, table.read(), fact.read())

    updates = {dim.name: partial(update_and_report, dim) for dim in KEYED_DIMENSIONS}
    return union_by_name(run_concurrently(spark, updates).values())

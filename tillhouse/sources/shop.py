"""The input tables that jobs read from their `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.entities import Entity
from tillhouse.sources.archive import ARCHIVE_SCHEMA
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.warehouse import EXPORT_SUFFIX, Table, Warehouse, read_paths

# Pass this as `data_dir` to read tables from the session catalog, such as silver.orders.
CATALOG_PREFIX = "catalog:"


class ShopData:
    """Read-only access to a warehouse, an export with a NAME.parquet per table, or the catalog."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def bronze(self, entity: Entity) -> DataFrame:
        return self._read(entity.bronze_table, entity.bronze_schema)

    def silver(self, entity: Entity) -> DataFrame:
        return self._read(entity.silver_table, entity.silver_schema)

    def landing_files(self) -> DataFrame:
        """Read the landing archive: one row per delivered file, with its text content."""
        return self._read("landing_files", StructType.fromDDL(ARCHIVE_SCHEMA))

    def copy_bronze(self, entity: Entity, warehouse: Warehouse) -> Table:
        """Return the warehouse's bronze table, initializing it from the input if missing."""
        return self._copy(entity.bronze_table, entity.bronze_schema, warehouse)

    def copy_silver(self, entity: Entity, warehouse: Warehouse) -> Table:
        """Return the warehouse's silver table, initializing it from the input if missing."""
        return self._copy(entity.silver_table, entity.silver_schema, warehouse)

    def _paths(self, name: str) -> list[str]:
        table = Table(self.spark, f"{self.data_dir}/{name}")
        return table.paths if table.exists() else [f"{table.path}{EXPORT_SUFFIX}"]

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if self.data_dir == CATALOG_PREFIX:
            return Catalog(self.spark).read(name).to(schema)
        return read_paths(self.spark, schema, self._paths(name))

    def _copy(self, name: str, schema: StructType, warehouse: Warehouse) -> Table:
        table = warehouse.table(name)
        if table.exists():
            return table
        if self.data_dir == CATALOG_PREFIX:
            table.replace(self._read(name, schema))
        else:
            table.adopt(self._paths(name), schema)
        return table

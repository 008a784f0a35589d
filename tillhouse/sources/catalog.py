"""Read and write tables in the Spark session catalog."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.upsert import check_unique, upsert
from tillhouse.runtime import checkpoint, run_concurrently, new_scratch_folder

_COMMENT = "Written by Tillhouse"


@dataclass(frozen=True)
class CatalogNames:
    """Where the tables are in the catalog. By default silver_orders is silver.orders, and so on.

    Attributes:
        tables: full catalog names for tables that deviate, by their name in a warehouse.
    """

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    tables: Mapping[str, str] = field(default_factory=dict)

    def of(self, table: str) -> str:
        layer, _, entity = table.partition("_")
        schema = {"bronze": self.bronze, "silver": self.silver}.get(layer)
        return self.tables.get(
            table, f"{schema}.{entity}" if schema else f"{self.gold}.{table}"
        )


class Catalog:
    """Reads and replaces catalog tables, addressed by their warehouse table names.

    Any table type can be read. Writes go to a new folder under `root` before the table location is
    switched, so a failed job leaves the table intact and no files are ever deleted. This requires
    a Parquet table, which must be external if it is partitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        names: CatalogNames = CatalogNames(),
        root: str | None = None,
    ) -> None:
        self.spark = spark
        self.names = names
        self.root = root or new_scratch_folder(spark, "catalog")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.names.of(table))

    def is_foreign(self, table: str) -> bool:
        """Return whether the table exists and was not created by this library."""
        return self.exists(table) and self._details(table).get("Comment") != _COMMENT

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.names.of(table))

    def replace(self, table: str, rows: DataFrame) -> int:
        """Overwrite the table with `rows`, keeping its partitioning, and return the row count."""
        name = self.names.of(table)
        details = {}
        partition_columns = []
        if self.exists(table):
            details = self._details(table)
            partition_columns = [
                c.name for c in self.spark.catalog.listColumns(name) if c.isPartition
            ]
        can_set_location = (
            details and not partition_columns and self.read(table).dtypes == rows.dtypes
        )
        if details and not (
            details.get("Provider", "").lower() == "parquet"
            and "Num Buckets" not in details
            and (can_set_location or details["Type"] == "EXTERNAL")
        ):
            raise ValueError(f"{name} cannot be replaced without removing its files")

        location = f"{self.root}/{table}/{uuid.uuid4().hex}"
        rows.write.partitionBy(partition_columns).parquet(location)
        if can_set_location:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}"
            )
        else:
            self._create(name, location, rows.schema, partition_columns)
        self.spark.catalog.refreshTable(name)
        return self.read(table).count()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace multiple tables concurrently and return their row counts."""
        writes = {
            table: partial(self.replace, table, rows) for table, rows in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def upsert(self, table: str, changes: DataFrame, on: Mapping[str, str]) -> int:
        """Upsert `changes` into the table and return its new row count.

        Args:
            on: maps each key column of the table to the matching column of `changes`.
        """
        changes = checkpoint(
            changes.withColumnsRenamed({source: key for key, source in on.items()})
        )
        check_unique(changes, list(on))
        if not self.exists(table):
            return self.replace(table, changes)
        return self.replace(table, upsert(self.read(table), changes, list(on)))

    def _details(self, table: str) -> dict[str, str]:
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.names.of(table)}")
        return {row.col_name: row.data_type for row in description.collect()}

    def _create(
        self, name: str, location: str, schema: StructType, partition_columns: list[str]
    ) -> None:
        """Create or recreate an external table. Dropping an external table preserves its files."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"COMMENT {_quote_sql_string(_COMMENT)} LOCATION {_quote_sql_string(location)}"
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Deduplication of bronze rows from files that were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.entities import CLICKSTREAM, INGESTED_AT, SOURCE_FILE
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Table, Warehouse


def drop_duplicate_loads(bronze: Table) -> DataFrame:
    """Rewrite a bronze table with only each file's first load, and return per-file row counts.

    Duplicates within a single load or across different files are source data and are preserved.
    """
    bronze_df = bronze.read()
    rows_per_load = bronze_df.groupBy(SOURCE_FILE, INGESTED_AT).count()
    file_stats = checkpoint(
        rows_per_load.groupBy(SOURCE_FILE).agg(
            F.min(INGESTED_AT).alias(INGESTED_AT),
            count("*").alias("load_count"),
            F.sum("count").alias("rows_before"),
        )
    )
    load_keys = [SOURCE_FILE, INGESTED_AT]
    bronze.replace(
        lookup(bronze_df, file_stats.select(*load_keys), load_keys, "left_semi")
    )

    remaining_counts = (
        bronze.read().groupBy(SOURCE_FILE).agg(count("*").alias("rows_after"))
    )
    return file_stats.join(remaining_counts, SOURCE_FILE).withColumnsRenamed(
        {SOURCE_FILE: "source_file", INGESTED_AT: "first_ingested_at"}
    )


def bronze_reload_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact bronze clickstream, the largest table, by keeping only the first load of each file.

    Returns one row per file with its first ingestion time, load count and row counts before and after.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return drop_duplicate_loads(
        ShopData(spark, data_dir).copy_bronze(CLICKSTREAM, warehouse)
    )

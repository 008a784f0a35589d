"""Ingestion of landing files into bronze, tagging each row with its ingestion time and source file."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import (
    CLICKSTREAM,
    INGESTED_AT,
    NIGHTLY_ENTITIES,
    PRODUCTS,
    SOURCE_FILE,
)
from tillhouse.runtime import run_concurrently, new_scratch_folder, union_by_name
from tillhouse.sources.archive import restore_files
from tillhouse.sources.landing import (
    LandingSource,
    infer_fields,
    read_landing,
    stream_landing,
)
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import WriteProgress, Warehouse
from tillhouse.streaming.batches import await_query, start_catch_up_query

log = logging.getLogger(__name__)

NIGHTLY_SOURCES = tuple(LandingSource.of(entity) for entity in NIGHTLY_ENTITIES)

# The field shown as `detail` next to each record id in the ingestion report.
_DETAIL_FIELDS = {
    "orders": "order_timestamp",
    "customers": "customer_name",
    "products": "product_name",
    "clickstream": "context.page_path",
}


def with_ingestion_time(
    records: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Convert landing records to bronze rows by adding the ingestion time, which defaults to now."""
    ingestion_ts = lit(ingested_at) if ingested_at else current_timestamp()
    data_columns = [name for name in records.columns if name != SOURCE_FILE]
    return records.select(*data_columns, ingestion_ts.alias(INGESTED_AT), SOURCE_FILE)


def next_load_time(warehouse: Warehouse, sources: Sequence[LandingSource]) -> datetime:
    """Return the current time, or just after the last load if clock skew put that in the future.

    Silver keeps the most recently ingested row, so ingestion times must increase monotonically.
    """
    now = datetime.now(UTC)
    tables = [
        warehouse.table(source.table, source.entity.bronze_schema) for source in sources
    ]
    last_loads = union_by_name(
        table.read(since=table.version - 1).select(INGESTED_AT) for table in tables
    )
    last_load_micros = last_loads.agg(F.max(unix_micros(INGESTED_AT))).first()[0] or 0
    return max(
        now,
        datetime.fromtimestamp(0, UTC) + timedelta(microseconds=last_load_micros + 1),
    )


def _reconcile_schema(
    warehouse: Warehouse, landing_dir: str, source: LandingSource
) -> LandingSource:
    """Return the source with its write schema resolved.

    Newly declared fields are added to the target table. A source with no declared fields uses the
    table's schema, or infers one from its files if the table does not exist yet.
    """
    table = warehouse.table(source.table)
    if source.entity.fields:
        table.widen(source.entity.fields)
        return source
    if table.exists():
        schema = table.read().drop(INGESTED_AT, SOURCE_FILE).schema
    else:
        schema = infer_fields(warehouse.spark, landing_dir, source)
    return replace(source, entity=replace(source.entity, fields=schema))


def load_all_files(
    warehouse: Warehouse,
    landing_dir: str,
    source: LandingSource,
    ingested_at: datetime | None = None,
    progress: WriteProgress | None = None,
) -> int:
    """Append all of the source's files, even if already loaded, and return the written row count."""
    source = _reconcile_schema(warehouse, landing_dir, source)
    if not source.entity.fields:
        return 0
    bronze_df = with_ingestion_time(
        read_landing(warehouse.spark, landing_dir, source), ingested_at
    )
    rows_written = warehouse.table(source.table).append(bronze_df, progress)
    log.info("appended %d rows to %s", rows_written, source.table)
    return rows_written


def start_incremental_load(
    warehouse: Warehouse,
    landing_dir: str,
    source: LandingSource,
    ingested_at: datetime | None = None,
    on_batch: Callable[[int], object] = lambda row_count: None,
) -> StreamingQuery | None:
    """Start a non-blocking streaming query that appends files not yet loaded incrementally.

    Returns None if the source has no schema and no files to infer one from.

    Args:
        on_batch: Callback invoked with the number of rows written by each micro-batch.
    """
    source = _reconcile_schema(warehouse, landing_dir, source)
    if not source.entity.fields:
        return None
    table = warehouse.table(source.table)
    return start_catch_up_query(
        with_ingestion_time(
            stream_landing(warehouse.spark, landing_dir, source), ingested_at
        ),
        warehouse,
        f"ingest/{source.table}/{source.folder}",
        lambda batch, progress: on_batch(table.append(batch, progress)),
    )


def load_new_files(
    warehouse: Warehouse,
    landing_dir: str,
    source: LandingSource,
    ingested_at: datetime | None = None,
) -> int:
    """Run `start_incremental_load` to completion and return the number of rows written."""
    batch_row_counts: list[int] = []
    if query := start_incremental_load(
        warehouse, landing_dir, source, ingested_at, batch_row_counts.append
    ):
        await_query(query)
    log.info("appended %d new rows to %s", sum(batch_row_counts), source.table)
    return sum(batch_row_counts)


def restore_landing_sources(
    archive: DataFrame, sources: Sequence[LandingSource], landing_dir: str | None = None
) -> str:
    """Restore the sources' archived files to a landing directory, by default a new one."""
    landing_dir = landing_dir or new_scratch_folder(archive.sparkSession, "landing")
    source_names = [source.entity.name for source in sources]
    formats = sorted({extension for source in sources for extension in source.formats})
    file_filter = col("source_name").isin(source_names) & col("file_format").isin(
        formats
    )
    restore_files(archive.filter(file_filter), landing_dir)
    return landing_dir


def bronze_batch_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sources: Sequence[LandingSource] = NIGHTLY_SOURCES,
) -> DataFrame:
    """Load the archived JSON files into bronze and list each stored record with its source file.

    Each source is read from its landing directory with its own schema and appended to its own table.
    Bronze preserves raw data, so duplicates and null ids are kept. Malformed files and lines are
    skipped. The report shows each record's id and one descriptive field as `detail`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing_dir = restore_landing_sources(
        ShopData(spark, data_dir).landing_files(), sources
    )
    load_source = partial(
        load_all_files, warehouse, landing_dir, ingested_at=datetime.now(UTC)
    )
    run_concurrently(
        spark, {source.table: partial(load_source, source) for source in sources}
    )

    def list_records(source: LandingSource) -> DataFrame:
        entity = source.entity
        return warehouse.read(source.table).select(
            lit(entity.name).alias("source_name"),
            col(SOURCE_FILE).alias("file_path"),
            col(entity.keys[0]).cast("string").alias("record_id"),
            col(_DETAIL_FIELDS.get(entity.name, entity.keys[-1]))
            .cast("string")
            .alias("detail"),
        )

    return union_by_name(list_records(source) for source in sources)


def bronze_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2026, 4, 16, tzinfo=UTC),
) -> DataFrame:
    """Replay the archived clickstream files through the incremental load.

    The load runs three times: on files that landed before `stop_at`, on the remaining files, and
    with no new files. Each file is ingested into bronze exactly once.
    """
    warehouse = Warehouse(spark)
    source = LandingSource.of(CLICKSTREAM)
    archive = ShopData(spark, data_dir).landing_files()
    landing_dir = new_scratch_folder(spark, "landing")
    is_before_cutoff = col("landed_at") < lit(stop_at)
    for file_filter in (is_before_cutoff, ~is_before_cutoff):
        restore_landing_sources(archive.filter(file_filter), [source], landing_dir)
        load_new_files(warehouse, landing_dir, source)
    load_new_files(warehouse, landing_dir, source)

    events = warehouse.table(source.table, CLICKSTREAM.bronze_schema).read()
    file_path = col(SOURCE_FILE).alias("file_path")
    return events.select(*CLICKSTREAM.fields.names, "context.*", file_path).drop(
        "context"
    )


def products_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the CSV product exports into bronze and return the stored rows.

    Quoted fields may contain commas, quotes and line breaks. Empty fields are read as null. Records
    with the wrong number of fields, such as trailer records, are dropped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source = LandingSource.of(PRODUCTS, formats=("csv",))
    landing_dir = restore_landing_sources(
        ShopData(spark, data_dir).landing_files(), [source]
    )
    load_all_files(warehouse, landing_dir, source)
    bronze_df = warehouse.read(source.table)
    return bronze_df.select(*PRODUCTS.fields.names, col(SOURCE_FILE).alias("file_path"))

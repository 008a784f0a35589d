"""Incrementally update silver tables from the bronze streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.entities import CLICKSTREAM, INGESTED_AT, ORDERS, SOURCE_FILE, Entity
from tillhouse.operators.rows import earliest_per_key, drop_rows_with_nulls
from tillhouse.runtime import fits_broadcast
from tillhouse.silver.merge import merge_rows
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import WriteProgress, Warehouse
from tillhouse.streaming.batches import any_of, catch_up, value_ranges
from tillhouse.streaming.replay import DEFAULT_BATCHES, replay


def follow_merge(bronze: DataFrame, warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Upsert each batch of bronze rows into the entity's silver table, and return that table."""
    silver_table = warehouse.table(entity.silver_table, entity.silver_schema)

    def process_batch(batch: DataFrame, progress: WriteProgress) -> None:
        merge_rows(silver_table, batch, entity, progress)

    catch_up(bronze, warehouse, f"merge_{entity.name}", process_batch)
    return silver_table.read()


def follow_click_dedupe(clicks: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the first occurrence of each event to `silver_clickstream`, and return that table.

    Events are deduplicated against the stored ids, so duplicates are detected however late they
    arrive. When trackers assign sequential ids, a batch skips the files outside its id ranges. A
    batch small enough to broadcast also filters the stored rows to its own ids before any shuffle.
    """
    events = (
        drop_rows_with_nulls(clicks, *CLICKSTREAM.required)
        .select(*CLICKSTREAM.fields.names, "context.*", INGESTED_AT, SOURCE_FILE)
        .drop("context")
    )
    silver_table = warehouse.table(CLICKSTREAM.silver_table, events.schema)
    event_id = col("event_id")

    def read_candidate_duplicates(batch_ids: DataFrame) -> DataFrame:
        id_ranges = value_ranges(batch_ids, event_id)
        candidates = silver_table.read().filter(
            any_of(event_id.between(*bounds) for bounds in id_ranges)
        )
        # Without a broadcast, this join would rescan the batch and still shuffle all `candidates`.
        return (
            candidates.join(batch_ids, "event_id", "left_semi")
            if fits_broadcast(batch_ids)
            else candidates
        )

    def process_batch(batch: DataFrame, progress: WriteProgress) -> None:
        new_events = earliest_per_key(batch, ["event_id"], [INGESTED_AT, "event_ts"])
        if silver_table.exists():
            new_events = new_events.join(
                read_candidate_duplicates(batch.select("event_id")),
                "event_id",
                "left_anti",
            )
        silver_table.append(new_events, progress)

    catch_up(events, warehouse, "click_dedupe", process_batch)
    return silver_table.read()


def stream_orders_merge(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream bronze orders into a copy of silver, and return the final table.

    Each batch upserts only newly arrived rows. The result is the same as merging all of bronze at
    once, regardless of batch boundaries or stream restarts.
    """
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse(spark)
    shop.copy_silver(ORDERS, warehouse)
    run_job = partial(follow_merge, warehouse=warehouse, entity=ORDERS)
    return replay([shop.bronze(ORDERS)], run_job, batches)


def stream_click_dedupe(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Build the deduplicated silver clickstream from the bronze stream.

    The earliest ingested row for each event is kept in full. Clicks without an id or a timestamp
    are dropped, but clicks are never dropped for arriving late.
    """
    run_job = partial(follow_click_dedupe, warehouse=Warehouse(spark))
    return replay([ShopData(spark, data_dir).bronze(CLICKSTREAM)], run_job, batches)

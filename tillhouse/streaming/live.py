"""Streaming jobs configured to read the bronze and silver tables of a live warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.entities import (
    CLICKSTREAM,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillhouse.sources.folders import HadoopFolder
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.carts import follow_abandoned_carts
from tillhouse.streaming.confirmations import follow_purchase_confirmation
from tillhouse.streaming.daily_sales import follow_daily_sales
from tillhouse.streaming.orphan_hold import follow_orphan_hold
from tillhouse.streaming.silver import follow_click_dedupe, follow_merge
from tillhouse.streaming.traffic import follow_hourly_traffic
from tillhouse.streaming.trending import follow_trending_products


def read_table_stream(table: Table, reader_name: str) -> DataFrame:
    """Stream a table's snapshot as of this reader's first run, followed by all later appends.

    Only committed directories are listed, so a failed append is never read.
    Rewriting the table does not redeliver any rows.
    """
    data_root = f"{table.path}/data/"
    readers_dir = HadoopFolder(table.spark, f"{table.path}/_readers")
    state_file = f"{reader_name}.json"
    if not readers_dir.holds(state_file):
        append_count, paths = len(table.appended), table.paths
        if not all(path.startswith(data_root) for path in paths):
            # A file stream has a single root, so copy externally stored rows under it.
            paths = [f"{data_root}{uuid.uuid4().hex}-start"]
            table.read().write.parquet(paths[0])
        readers_dir.add(state_file, {"appends": append_count, "paths": paths})
    initial_state = readers_dir.read(state_file)
    paths = initial_state["paths"] + table.appended[initial_state["appends"] :]
    dir_names = ",".join(path.rpartition("/data/")[2] for path in paths) or "nothing"
    return table.spark.readStream.schema(table.schema).parquet(
        f"{data_root}{{{dir_names}}}"
    )


class LiveStream(NamedTuple):
    """A streaming job's `follow_` function and its input tables.

    Attributes:
        bronze: the bronze tables read as streams.
        silver: the silver tables read as current snapshots.
        known_at_start: the silver tables whose keys are snapshotted on the job's first run.
    """

    name: str
    follow: Callable[..., DataFrame]
    bronze: tuple[Entity, ...]
    silver: tuple[Entity, ...] = ()
    known_at_start: tuple[Entity, ...] = ()

    def catch_up(self, warehouse: Warehouse) -> DataFrame:
        """Process the bronze loads ingested since the last call, and return the result."""

        def read_bronze_stream(entity: Entity) -> DataFrame:
            table = warehouse.table(entity.bronze_table, entity.bronze_schema)
            return read_table_stream(table, self.name)

        def read_silver(entity: Entity) -> DataFrame:
            return warehouse.table(entity.silver_table, entity.silver_schema).read()

        def get_or_create_initial_keys(entity: Entity) -> DataFrame:
            keys_table = warehouse.table(f"{self.name}_starting_{entity.name}")
            if not keys_table.exists():
                keys_table.replace(read_silver(entity).select(*entity.keys))
            return keys_table.read()

        static_dfs = [
            *map(read_silver, self.silver),
            *map(get_or_create_initial_keys, self.known_at_start),
        ]
        return self.follow(
            *map(read_bronze_stream, self.bronze), *static_dfs, warehouse
        )


LIVE_STREAMS = {
    stream.name: stream
    for stream in (
        LiveStream("orders_merge", partial(follow_merge, entity=ORDERS), (ORDERS,)),
        LiveStream("click_dedupe", follow_click_dedupe, (CLICKSTREAM,)),
        LiveStream("hourly_traffic", follow_hourly_traffic, (CLICKSTREAM,)),
        LiveStream(
            "trending_products", follow_trending_products, (CLICKSTREAM,), (PRODUCTS,)
        ),
        LiveStream("abandoned_carts", follow_abandoned_carts, (CLICKSTREAM,)),
        LiveStream("daily_sales", follow_daily_sales, (ORDERS, ORDER_LINES)),
        LiveStream(
            "orphan_hold",
            follow_orphan_hold,
            (ORDERS, CUSTOMERS),
            known_at_start=(CUSTOMERS,),
        ),
        LiveStream(
            "purchase_confirmation",
            follow_purchase_confirmation,
            (CLICKSTREAM, ORDERS),
            known_at_start=(ORDERS,),
        ),
    )
}

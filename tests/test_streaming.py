"""Tests that streaming results are independent of micro-batch boundaries and crashes."""

from __future__ import annotations

import math
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat_ws, explode, lit, timestamp_seconds

from tests.support import (
    assert_same_rows,
    assert_same_table,
    at,
    run_sql,
    collect_stage_metrics,
    write_input_tables,
)
from tillhouse.entities import CLICKSTREAM, CUSTOMERS, ORDERS, PRODUCTS, STAR_ENTITIES
from tillhouse.plain_sql import load_job_sql
from tillhouse.runtime import create_local_dataframe
from tillhouse.silver.merge import merge_new_loads, silver_orders_merge
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Table
from tillhouse.streaming.batches import catch_up, value_ranges
from tillhouse.streaming.carts import stream_abandoned_carts
from tillhouse.streaming.confirmations import stream_purchase_confirmation
from tillhouse.streaming.daily_sales import stream_daily_sales
from tillhouse.streaming.live import LIVE_STREAMS, read_table_stream
from tillhouse.streaming.orphan_hold import follow_orphan_hold, stream_orphan_hold
from tillhouse.streaming.replay import replay
from tillhouse.streaming.silver import stream_click_dedupe, stream_orders_merge
from tillhouse.streaming.traffic import follow_hourly_traffic, stream_hourly_traffic
from tillhouse.streaming.trending import stream_trending_products

STREAM_JOBS = [
    stream_orders_merge,
    stream_daily_sales,
    stream_orphan_hold,
    stream_purchase_confirmation,
    stream_click_dedupe,
    stream_hourly_traffic,
    stream_trending_products,
    stream_abandoned_carts,
]


def run_batch_sql(job, data_dir):
    return run_sql(
        data_dir, load_job_sql(silver_orders_merge if job is STREAM_JOBS[0] else job)
    )


@pytest.mark.parametrize("batches", [1, 7])
@pytest.mark.parametrize("job", STREAM_JOBS)
def test_results_are_independent_of_batch_boundaries(spark, messy_shop, job, batches):
    assert_same_table(
        job(spark, messy_shop, batches=batches), run_batch_sql(job, messy_shop)
    )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_recovers_from_crash_after_every_write(spark, messy_shop, monkeypatch, job):
    original_switch, write_counter, crashes = Table._switch, count(), []

    def commit_once_then_crash(*args, **kwargs):
        if next(write_counter) == 0:
            original_switch(*args, **kwargs)
        raise RuntimeError("power cut")

    def restart_until_caught_up(*args):
        nonlocal write_counter
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_switch", commit_once_then_crash)
            while True:
                write_counter = count()
                try:
                    return catch_up(*args)
                except StreamingQueryException as exc:
                    assert "power cut" in str(exc)
                    crashes.append(exc)

    monkeypatch.setattr(f"{job.__module__}.catch_up", restart_until_caught_up)
    assert_same_table(job(spark, messy_shop, batches=2), run_batch_sql(job, messy_shop))
    assert len(crashes) >= 2


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_live_stream_matches_batch_sql_after_incremental_loads(
    spark, warehouse, messy_shop, job
):
    shop = ShopData(spark, messy_shop)
    stream = LIVE_STREAMS[job.__name__.removeprefix("stream_")]
    for entity in STAR_ENTITIES:
        shop.copy_silver(entity, warehouse)
    is_first_load = col("_ingested_at") < lit(at("2026-03-08"))
    result = stream.catch_up(warehouse)
    for load_filter in (is_first_load, ~is_first_load):
        for entity in stream.bronze:
            warehouse.table(entity.bronze_table).append(
                shop.bronze(entity).filter(load_filter)
            )
        # Rows merged by the nightly run in the meantime are not part of the initial snapshot.
        for entity in stream.known_at_start:
            silver, bronze = map(
                warehouse.table, (entity.silver_table, entity.bronze_table)
            )
            merge_new_loads(silver, bronze, entity)
        result = stream.catch_up(warehouse)
    assert_same_table(result, run_batch_sql(job, messy_shop))


def test_every_complete_order_is_either_admitted_or_held(spark, warehouse, messy_shop):
    shop = ShopData(spark, messy_shop)
    replay(
        [shop.bronze(ORDERS), shop.bronze(CUSTOMERS)],
        lambda *streams: follow_orphan_hold(
            *streams, shop.silver(CUSTOMERS), warehouse
        ),
    )
    orders = shop.bronze(ORDERS).dropna(subset=["order_id", "customer_id"])
    customers = shop.silver(CUSTOMERS).union(shop.bronze(CUSTOMERS))
    for table, join_type in (
        ("admitted_orders", "left_semi"),
        ("held_orders", "left_anti"),
    ):
        expected = orders.join(customers, "customer_id", join_type).select(
            *orders.columns
        )
        assert not expected.isEmpty()
        assert_same_rows(warehouse.read(table).select(*orders.columns), expected)


def test_late_clicks_are_written_unchanged_to_side_table(spark, warehouse, messy_shop):
    bronze = ShopData(spark, messy_shop).bronze(CLICKSTREAM)
    replay([bronze], lambda stream: follow_hourly_traffic(stream, warehouse))
    late_filter = "event_id IS NOT NULL AND _ingested_at > event_ts + INTERVAL 72 HOURS"
    expected = run_sql(
        messy_shop, f"SELECT * FROM bronze_clickstream WHERE {late_filter}"
    )
    assert_same_rows(warehouse.read("late_clicks"), expected)


def test_hourly_state_is_evicted_once_window_is_final(spark, warehouse):
    bronze = warehouse.table("clicks")
    schema = (
        "event_id long, visitor_id string, event_ts timestamp, _ingested_at timestamp"
    )
    state_sizes = []
    for event_id, ingested_at in enumerate(
        ["01T11:00", "04T10:59", "04T10:59:59", "04T11:01"]
    ):
        click = (event_id, "v", at("2026-01-01T10:59:59"), at(f"2026-01-{ingested_at}"))
        bronze.append(
            create_local_dataframe(spark, [click], schema).withColumn(
                "event_type", lit("view")
            )
        )
        traffic = follow_hourly_traffic(read_table_stream(bronze, "traffic"), warehouse)
        state_sizes.append(warehouse.read("hourly_traffic_events").count())
    assert state_sizes == [1, 2, 3, 0]
    assert_same_rows(traffic, [(at("2026-01-01T10:00"), "view", 3, 1, 1)])


@pytest.mark.parametrize(
    ("bridge", "abandoned"), [("10:30:00", 0), ("10:30:00.000001", 1)]
)
def test_late_click_can_merge_cart_and_purchase_sessions(
    spark, tmp_path, bridge, abandoned
):
    def make_click(event_type, event_time, ingested_at):
        return {
            "visitor_id": "v",
            "product_id": "kite",
            "event_type": event_type,
            "event_ts": at(f"2026-01-01T{event_time}"),
            "_ingested_at": at(ingested_at),
        }

    clicks = [
        make_click("add_to_cart", "10:00:00", "2026-01-02"),
        make_click("purchase", "11:00:00", "2026-01-02"),
        make_click("page_view", bridge, "2026-03-01"),
    ]
    data_dir = write_input_tables(tmp_path, bronze_clickstream=clicks)
    assert stream_abandoned_carts(spark, data_dir).count() == abandoned


@pytest.mark.parametrize(
    ("amended", "revenue"), [([], math.inf), ([2], 1e29), ([2, 3], 7.0)]
)
def test_revenue_includes_extreme_amounts_until_amended(
    spark, tmp_path, amended, revenue
):
    # Synthetic values that simulate corrupted prices.
    line = {"order_id": "1", "quantity": 1}
    prices = {1: 5, 2: math.inf, 3: 1e29}
    lines = [
        line | {"line_number": number, "unit_price": prices[number]}
        for number in prices
    ]
    amendment = line | {"unit_price": 1.0, "_ingested_at": at("2026-02-01")}
    data_dir = write_input_tables(
        tmp_path,
        bronze_orders=[{"order_id": "1", "customer_id": "kim"}],
        bronze_order_lines=[
            *lines,
            *(amendment | {"line_number": number} for number in amended),
        ],
    )
    assert_same_rows(
        stream_daily_sales(spark, data_dir, batches=2), [(None, 1, 3, revenue)]
    )


def test_value_ranges_puts_outlier_in_separate_range(spark):
    batch = spark.range(10**6, 10**6 + 50).union(spark.range(7, 8))
    assert value_ranges(batch, col("id")) == [(7, 7), (10**6, 10**6 + 49)]
    assert value_ranges(batch.filter("id < 0"), col("id")) == []


@pytest.mark.parametrize("first", [None, -(2**63), 0, 2**62 + 1, 2**63 - 1])
def test_value_ranges_covers_all_values_regardless_of_first_row(spark, first):
    scattered = [sign * 3**power for sign in (1, -1) for power in range(40)]
    values = [
        first,
        None,
        *scattered,
        *scattered,
        2**62,
        2**62 + 2,
        -(2**63),
        2**63 - 1,
    ]
    ranges = value_ranges(
        create_local_dataframe(spark, zip(values), "id long"), col("id")
    )
    assert 1 < len(ranges) <= 16
    for value in set(values) - {None}:
        assert sum(low <= value <= high for low, high in ranges) == 1


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_dedupe_handles_edge_cases_with_and_without_broadcast(
    spark, tmp_path, settings, broadcast_limit
):
    def make_click(event_id, day, visitor_id=None, event_ts=at("2026-01-01")):
        row = {"event_id": event_id, "visitor_id": visitor_id, "event_ts": event_ts}
        return row | {"_ingested_at": at(f"2026-01-0{day}")}

    incomplete = [
        make_click(None, 1),
        make_click(1, 1, "untimed", None),
        make_click(None, 3),
    ]
    initial = [
        make_click(1, 2, "kim"),
        make_click(1, 2, "kim"),
        make_click(2, 2, ""),
        make_click(2, 2),
    ]
    late = [
        make_click(1, 4, "copy"),
        make_click(-3, 4, "sam"),
        make_click(-3, 4, "sam"),
    ]
    data_dir = write_input_tables(
        tmp_path, bronze_clickstream=[*incomplete, *initial, *late]
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        events = stream_click_dedupe(spark, data_dir, batches=4)
    assert_same_rows(
        events.select("event_id", "visitor_id"), [(1, "kim"), (2, None), (-3, "sam")]
    )


def measure_deduplication(warehouse, ids):
    """Append one click per ID, run the deduplication stream and return its stage metrics."""
    clicks = ids.select(
        col("id").alias("event_id"), lit(at("2026-01-01")).alias("event_ts")
    )
    warehouse.table(CLICKSTREAM.bronze_table).append(
        clicks.to(CLICKSTREAM.bronze_schema)
    )
    return collect_stage_metrics(
        warehouse.spark, lambda: LIVE_STREAMS["click_dedupe"].catch_up(warehouse)
    )


def test_dedupe_scans_first_batch_once_and_next_large_batch_twice(
    spark, warehouse, settings
):
    batch_size = 100_000
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        first_metrics = measure_deduplication(warehouse, spark.range(batch_size))
        second_metrics = measure_deduplication(
            warehouse, spark.range(batch_size, 2 * batch_size)
        )
    assert warehouse.read("silver_clickstream").count() == 2 * batch_size
    assert (
        first_metrics.rows_read == batch_size
        and second_metrics.rows_read < 2.1 * batch_size
    )


def test_small_batch_of_scattered_ids_does_not_shuffle_existing_rows(
    spark, warehouse, settings
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        measure_deduplication(warehouse, spark.range(100_000))
        metrics = measure_deduplication(warehouse, spark.range(0, 101_000, 500, 1))
    assert warehouse.read("silver_clickstream").count() == 100_002
    assert metrics.rows_shuffled < 1000


def rows_shuffled(spark):
    """Return shuffle write record counts by stage ID for recent stages that Spark still retains."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_count = context.dagScheduler().numTotalJobs()
    jobs = filter(
        None, map(tracker.getJobInfo, range(max(job_count - 100, 0), job_count))
    )
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return {
        n: context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
    }


@pytest.mark.parametrize(
    ("name", "state"),
    [
        ("click_dedupe", "silver_clickstream"),
        ("trending_products", "trending_products"),
        ("abandoned_carts", "carts"),
        ("daily_sales", "daily_sales_lines"),
        ("orphan_hold", "admitted_orders"),
        ("purchase_confirmation", "purchase_confirmations"),
    ],
)
def test_small_batch_with_old_row_avoids_full_rewrite_and_shuffle(
    spark, warehouse, name, state
):
    def ingest_batch(hours, load_id):
        """Ingest a new customer, product view, purchase and order for each hour."""
        key = concat_ws("-", lit(load_id), "id")
        timestamp = timestamp_seconds(col("id") * 3600 + at("2025-01-01").timestamp())
        batch = hours.select(
            *(
                key.alias(column)
                for column in ("visitor_id", "customer_id", "order_id")
            ),
            *(timestamp.alias(column) for column in ("event_ts", "_ingested_at")),
            *(
                lit(1).alias(column)
                for column in ("line_number", "quantity", "unit_price")
            ),
            lit("kite").alias("product_id"),
            (col("id") * 2 + load_id).alias("event_id"),
            explode(lit(["product_view", "purchase"])).alias("event_type"),
        )
        for entity in stream.bronze:
            warehouse.table(entity.bronze_table).append(batch.to(entity.bronze_schema))
        stream.catch_up(warehouse)
        return set(warehouse.read(state).inputFiles()), rows_shuffled(spark)

    stream = LIVE_STREAMS[name]
    history = spark.range(365 * 24)
    products = create_local_dataframe(spark, [("kite",)], "product_id string")
    warehouse.publish("silver_products", products.to(PRODUCTS.silver_schema))
    old_files, old_stages = ingest_batch(history, load_id=0)
    new_files, new_stages = ingest_batch(history.filter("id IN (100, 8700)"), load_id=1)
    assert (
        len(old_files - new_files) <= 2 * len(old_files) // 12 and new_files - old_files
    )
    assert (
        sum(rows for stage, rows in new_stages.items() if stage > max(old_stages))
        < 2500
    )

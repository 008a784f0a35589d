"""Buffer streamed orders until their customer record arrives, instead of failing the run."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit

from tillhouse.entities import CUSTOMERS, INGESTED_AT, ORDERS
from tillhouse.functions.dates import utc_date
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint, run_concurrently, union_by_name
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import WriteProgress, Warehouse
from tillhouse.streaming.batches import catch_up, union_streams, part
from tillhouse.streaming.replay import DEFAULT_BATCHES, replay

_MIN_LOAD_DATE = date(1900, 1, 1)


def compute_wait_times(admitted_orders: DataFrame, held_orders: DataFrame) -> DataFrame:
    """Return the wait time for each order and customer pair held past its ingestion date."""
    ingestion_date = utc_date(INGESTED_AT)
    return (
        union_by_name(
            [admitted_orders.filter(col("known_on") > ingestion_date), held_orders]
        )
        .groupBy("order_id", "customer_id")
        .agg(
            F.min(ingestion_date).alias("held_on"),
            F.min("known_on").alias("released_on"),
        )
        .withColumn("days_held", datediff("released_on", "held_on"))
    )


def follow_orphan_hold(
    orders: DataFrame,
    customers: DataFrame,
    known_customers: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Append orders to `admitted_orders` once their customer exists, and return the wait times.

    Unmatched orders are buffered in `held_orders`. `known_customers` contains the customers that
    exist before the streams start. Only the customers of new and held orders are shuffled.
    See `compute_wait_times` for the result.
    """
    arrivals_table = warehouse.table(
        "customer_arrivals", "customer_id string, known_on date"
    )
    held_table = warehouse.table("held_orders", orders.schema)
    admitted_table = warehouse.table(
        "admitted_orders", f"{orders.schema.toDDL()}, known_on date"
    )
    initial_customers = known_customers.select(
        "customer_id", lit(_MIN_LOAD_DATE).alias("known_on")
    )

    def process_batch(batch: DataFrame, progress: WriteProgress) -> None:
        new_orders = part(batch, "orders")
        new_customers = part(batch, "customers")
        pending_orders = held_table.read().union(new_orders)
        all_customers = union_by_name(
            [initial_customers, arrivals_table.read(), new_customers]
        )
        matched_customers = (
            lookup(
                all_customers,
                pending_orders.select("customer_id").distinct(),
                "customer_id",
                "left_semi",
            )
            .groupBy("customer_id")
            .agg(F.min("known_on").alias("known_on"))
        )
        joined_orders = checkpoint(
            lookup(pending_orders, matched_customers, "customer_id")
        )
        run_concurrently(
            warehouse.spark,
            {
                "customers": partial(
                    arrivals_table.append, new_customers.distinct(), progress
                ),
                "orders": partial(
                    admitted_table.append,
                    drop_rows_with_nulls(joined_orders, "known_on"),
                    progress,
                ),
            },
        )
        # Remove released orders from `held_orders` only after `admitted_orders` is committed.
        held_table.replace(
            joined_orders.filter(isnull("known_on")).drop("known_on"), progress
        )

    combined_stream = union_streams(
        orders=drop_rows_with_nulls(orders, *ORDERS.required),
        customers=drop_rows_with_nulls(customers, "customer_id").select(
            "customer_id", utc_date(INGESTED_AT).alias("known_on")
        ),
    )
    catch_up(combined_stream, warehouse, "orphan_hold", process_batch)
    return compute_wait_times(admitted_table.read(), held_table.read())


def stream_orphan_hold(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Report the streamed orders that arrived before their customer, and their wait in days.

    The customers in silver are known from the start. If a customer never arrives, the order
    remains held and its release date is null.
    """
    shop = ShopData(spark, data_dir)
    run_job = partial(
        follow_orphan_hold,
        known_customers=shop.silver(CUSTOMERS),
        warehouse=Warehouse(spark),
    )
    return replay([shop.bronze(ORDERS), shop.bronze(CUSTOMERS)], run_job, batches)

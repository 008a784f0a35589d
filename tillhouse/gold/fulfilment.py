"""An accumulating snapshot fact table that tracks each order from placement to delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from tillhouse.entities import INGESTED_AT, ORDERS
from tillhouse.functions.dates import utc_date
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import union_by_name
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse

MILESTONES = ("placed", "shipped", "delivered", "cancelled", "returned")


def build_order_milestones(order_versions: DataFrame) -> DataFrame:
    """Return each order's first UTC ingestion date per status and the days between milestones.

    A duration is null if either milestone is missing or its end date precedes its start date.
    """

    def first_seen_date(status: str) -> Column:
        first_ingested_at = F.min(when(col("order_status") == status, col(INGESTED_AT)))
        return utc_date(first_ingested_at).alias(f"{status}_on")

    def days_between(start_status: str, end_status: str) -> Column:
        days = datediff(f"{end_status}_on", f"{start_status}_on")
        return when(days >= 0, days)

    return (
        drop_rows_with_nulls(order_versions, *ORDERS.required)
        .groupBy("order_id")
        .agg(*map(first_seen_date, MILESTONES))
        .withColumn("days_to_ship", days_between("placed", "shipped"))
        .withColumn("days_in_transit", days_between("shipped", "delivered"))
    )


def order_fulfilment_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite `fact_order_fulfilment` with shipping and delivery lead times, and return it.

    Silver holds only an order's latest status, so it is unioned with all versions in bronze.
    Each order in either layer gets one row, and re-ingesting a status does not change its date.
    """
    shop = ShopData(spark, data_dir)
    milestones = build_order_milestones(
        union_by_name([shop.silver(ORDERS), shop.bronze(ORDERS)])
    )
    return Warehouse(spark, warehouse_dir).publish("fact_order_fulfilment", milestones)

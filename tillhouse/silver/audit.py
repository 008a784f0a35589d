"""Audit reports for the bronze-to-silver orders merge, late arrivals and order status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    median,
    sequence,
    struct,
    when,
)

from tillhouse.entities import INGESTED_AT, ORDERS, SOURCE_FILE, Entity
from tillhouse.functions.dates import leading_date, utc_date
from tillhouse.operators.rows import has_values, latest_per_key, drop_rows_with_nulls
from tillhouse.runtime import union_by_name
from tillhouse.silver.merge import get_latest_records
from tillhouse.sources.shop import ShopData

# Each run loads the previous day's data, so a one-day lag is expected.
EXPECTED_LAG_DAYS = 1


def build_change_feed(
    bronze: DataFrame, silver: DataFrame, entity: Entity
) -> DataFrame:
    """Return the records that a merge would insert or update, with their old and new values.

    Records that were resent with identical values are excluded.
    """
    value_columns = [name for name in entity.fields.names if name not in entity.keys]
    incoming = get_latest_records(bronze, entity).select(
        *entity.keys, struct(*value_columns).alias("new")
    )
    existing = silver.select(*entity.keys, struct(*value_columns).alias("old"))
    return (
        incoming.join(existing, list(entity.keys), "left")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(
            *entity.keys,
            when(isnull("old"), "insert").otherwise("update").alias("change_type"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for name in value_columns
                for side in ("old", "new")
            ),
        )
    )


def reconcile_loads(bronze: DataFrame, silver: DataFrame, entity: Entity) -> DataFrame:
    """Count the bronze rows a merge rejects, supersedes, inserts and updates per ingestion date."""
    keys = list(entity.keys)
    load_counts = bronze.groupBy(INGESTED_AT).agg(
        count("*").alias("received"),
        count_if(has_values(*entity.required)).alias("complete"),
    )
    upserts = (
        drop_rows_with_nulls(bronze, *entity.required)
        .groupBy(*keys)
        .agg(F.max(INGESTED_AT).alias(INGESTED_AT))
        .join(silver.select(*keys, lit(True).alias("stored")).distinct(), keys, "left")
        .select(INGESTED_AT, isnotnull("stored").alias("is_update"))
    )
    received = F.sum("received")
    complete = F.sum("complete")
    inserted = count_if(~col("is_update"))
    updated = count_if("is_update")
    per_day = union_by_name([load_counts, upserts]).groupBy(
        utc_date(INGESTED_AT).alias("run_date")
    )
    return per_day.agg(
        received.alias("received"),
        (received - complete).alias("rejected"),
        (complete - inserted - updated).alias("superseded"),
        inserted.alias("inserted"),
        updated.alias("updated"),
    )


def compute_arrival_lags(
    bronze_orders: DataFrame, silver_orders: DataFrame
) -> DataFrame:
    """Summarize ingestion lag in days, per order date, for orders not yet in silver."""
    first_seen = (
        drop_rows_with_nulls(bronze_orders, "order_id")
        .groupBy("order_id")
        .agg(
            utc_date(F.min(INGESTED_AT)).alias("arrival"),
            F.min(leading_date("order_timestamp")).alias("order_date"),
        )
    )
    new_orders = drop_rows_with_nulls(first_seen, "order_date").join(
        silver_orders, "order_id", "left_anti"
    )
    lag_days = datediff("arrival", "order_date")
    # The exact median stores one counter per distinct lag instead of buffering every row.
    return new_orders.groupBy("order_date").agg(
        count("*").alias("order_count"),
        count_if(lag_days > EXPECTED_LAG_DAYS).alias("late_count"),
        median(lag_days).alias("median_lag"),
        F.max(lag_days).alias("max_lag"),
    )


def daily_status_counts(bronze_orders: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of every day.

    To avoid generating a row per order and day, each transition adds one to the new status and
    subtracts one from the old. Only the running totals of these deltas are forward-filled across
    dates. Both windows process at most one row per day in each partition.
    """
    versions = drop_rows_with_nulls(bronze_orders, *ORDERS.required).withColumn(
        "day", utc_date(INGESTED_AT)
    )
    end_of_day = latest_per_key(
        versions, ["order_id", "day"], [INGESTED_AT, SOURCE_FILE]
    )
    next_day = lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    status_deltas = (
        end_of_day.select(
            "order_status", col("day").alias("enters"), next_day.alias("leaves")
        )
        .unpivot("order_status", ["enters", "leaves"], "movement", "day")
        .filter(isnotnull("day"))
        .groupBy("order_status", "day")
        .agg(F.sum(when(col("movement") == "enters", 1).otherwise(-1)).alias("change"))
    )
    by_day = Window.partitionBy("order_status").orderBy("day")
    last_day = versions.agg(F.max("day")).scalar()
    running_totals = status_deltas.withColumns(
        {
            "order_count": F.sum("change").over(by_day),
            "next_change": lead("day").over(by_day),
        }
    )
    date_range = sequence("day", coalesce(date_sub("next_change", 1), last_day))
    return running_totals.filter(col("order_count") > 0).select(
        explode(date_range).alias("snapshot_date"), "order_status", "order_count"
    )


def orders_merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of the orders merge, for audits and downstream refreshes.

    Each inserted or updated order has one row with its old and new customer, timestamp and status.
    """
    shop = ShopData(spark, data_dir)
    return build_change_feed(shop.bronze(ORDERS), shop.silver(ORDERS), ORDERS)


def orders_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze order counts with merge outcomes, so every row is accounted for.

    For each ingestion date, received rows are split into those rejected for a missing ID, those
    superseded by another version, and those that insert or update an order.
    """
    shop = ShopData(spark, data_dir)
    return reconcile_loads(shop.bronze(ORDERS), shop.silver(ORDERS), ORDERS)


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving new orders to show how long a day's sales keep changing.

    For each order date, returns the number of orders that missed the next day's run, along with
    the median and maximum lag in days.
    """
    shop = ShopData(spark, data_dir)
    return compute_arrival_lags(shop.bronze(ORDERS), shop.silver(ORDERS))


def order_status_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze to count the orders in each status at the end of every day.

    This reveals backlog growth, which silver cannot show because it stores only the current status.
    As in a merge, the most recently ingested version takes precedence, even if it is stale.
    """
    return daily_status_counts(ShopData(spark, data_dir).bronze(ORDERS))

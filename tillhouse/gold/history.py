"""Customer history: an SCD Type 2 dimension and point-in-time attribute lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, date_sub, isnull, lag, lead, row_number, struct

from tillhouse.entities import CUSTOMERS, INGESTED_AT, ORDERS, SOURCE_FILE
from tillhouse.functions.dates import utc_date
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import latest_per_key, drop_rows_with_nulls
from tillhouse.operators.upsert import upsert
from tillhouse.silver.merge import get_latest_records
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("customer_name", "country", "customer_segment")


def _select_tracked_columns(records: DataFrame) -> DataFrame:
    return drop_rows_with_nulls(records, "customer_id").select(
        "customer_id", INGESTED_AT, SOURCE_FILE, *TRACKED_COLUMNS
    )


def build_customer_scd2(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per version of a customer's tracked attributes.

    Records are first deduplicated per customer and load, so each window partition has at most one
    row per load, regardless of how many duplicates the source sent.
    """
    latest_per_load = latest_per_key(
        _select_tracked_columns(records), ["customer_id", INGESTED_AT], [SOURCE_FILE]
    )
    customer_window = Window.partitionBy("customer_id").orderBy(INGESTED_AT)
    attributes = struct(*TRACKED_COLUMNS)
    is_unchanged = lag(attributes).over(customer_window).eqNullSafe(attributes)
    return (
        latest_per_load.withColumn("unchanged", is_unchanged)
        .filter(~col("unchanged"))
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version_number"),
            *TRACKED_COLUMNS,
            col(INGESTED_AT).alias("valid_from"),
            lead(INGESTED_AT).over(customer_window).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def with_customer_at_order_date(
    orders: DataFrame, customer_records: DataFrame
) -> DataFrame:
    """Join each order to its customer's country and segment as of the order date.

    Each run loads the previous day's data, so a record is effective one day before ingestion.
    Records are deduplicated per customer and day, and validity periods do not overlap. An order
    therefore matches at most one record, and a skewed customer's orders can be split across tasks.
    """
    dated_records = _select_tracked_columns(customer_records).withColumn(
        "effective_from", date_sub(utc_date(INGESTED_AT), 1)
    )
    latest_per_day = latest_per_key(
        dated_records, ["customer_id", "effective_from"], [INGESTED_AT, SOURCE_FILE]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("effective_from")
    validity_periods = latest_per_day.select(
        "customer_id",
        "country",
        "customer_segment",
        col(INGESTED_AT).alias("known_at"),
        "effective_from",
        lead("effective_from").over(customer_window).alias("replaced_on"),
    )
    order_date = col("order_date")
    is_effective = (order_date >= col("effective_from")) & (
        isnull("replaced_on") | (order_date < col("replaced_on"))
    )
    order_keys = orders.select("order_id", "customer_id", "order_date")
    enriched_orders = lookup(
        order_keys, validity_periods, "customer_id", where=is_effective
    )
    return enriched_orders.drop("effective_from", "replaced_on")


def _read_customer_records(shop: ShopData) -> DataFrame:
    return shop.silver(CUSTOMERS).unionByName(shop.bronze(CUSTOMERS))


def customer_history_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild `dim_customer_history` from silver and bronze, and return the published table.

    A change of name, country or segment creates a new version; an unchanged record does not. Each
    version is valid from its ingestion time until the next one's (exclusive), so there are no gaps.
    """
    versions = build_customer_scd2(_read_customer_records(ShopData(spark, data_dir)))
    return Warehouse(spark, warehouse_dir).publish("dim_customer_history", versions)


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver and bronze orders with the customer's country and segment as of the order date.

    Historical sales keep their original country when a customer moves. `known_at` is the ingestion
    time of the matched record. All three columns are null if the order date is null or no customer
    record was effective by that date.
    """
    shop = ShopData(spark, data_dir)
    pending_orders = get_latest_records(shop.bronze(ORDERS), ORDERS)
    orders = upsert(
        shop.silver(ORDERS), pending_orders, ORDERS.keys, unique_target=True
    )
    return with_customer_at_order_date(orders, _read_customer_records(shop))

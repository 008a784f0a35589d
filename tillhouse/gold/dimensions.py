"""The customer, product and date dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_format, lit, month, quarter, year

from tillhouse.entities import CUSTOMERS, PRODUCTS
from tillhouse.runtime import union_by_name
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse

# Output columns of the two dimensions sourced from silver, with the key column first.
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "country", "customer_segment")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "subcategory")


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range of the date dimension."""

    first_day: date = date(2024, 1, 1)
    last_day: date = date(2027, 12, 31)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before {self.first_day}"
            )

    def covers(self, column: str) -> Column:
        return col(column).between(self.first_day, self.last_day)


DEFAULT_CALENDAR = Calendar()


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension's column expressions for a date, keyed by column name."""
    return {
        "date_key": year(day) * 10_000 + month(day) * 100 + F.day(day),
        "calendar_date": day,
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "day_of_month": F.day(day),
        "day_name": date_format(day, "EEEE"),
    }


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Generate one row per calendar day, regardless of which dates appear in the data."""
    num_days = (calendar.last_day - calendar.first_day).days + 1
    day = date_add(lit(calendar.first_day), col("id").cast("int"))
    return (
        spark.range(num_days, numPartitions=1)
        .withColumns(calendar_attributes(day))
        .drop("id")
    )


def build_dimension_tables(
    customers: DataFrame, products: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> dict[str, DataFrame]:
    """Build the three dimensions, keyed by table name, excluding emails and descriptions."""
    return {
        "dim_customer": customers.select(*CUSTOMER_COLUMNS),
        "dim_product": products.select(*PRODUCT_COLUMNS),
        "dim_date": build_date_dimension(customers.sparkSession, calendar),
    }


def gold_dimensions_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Overwrite `dim_customer`, `dim_product` and `dim_date`, and return the union of their rows.

    Values come from silver unchanged. In each returned row, the other dimensions' columns are null.
    """
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    tables = build_dimension_tables(
        shop.silver(CUSTOMERS), shop.silver(PRODUCTS), calendar
    )
    warehouse.publish_all(tables)

    def read_members(name: str) -> DataFrame:
        dimension = warehouse.read(name)
        key = col(dimension.columns[0]).cast("string")
        return dimension.select(
            lit(name).alias("table_name"), key.alias("member_id"), "*"
        )

    return union_by_name(read_members(name) for name in tables).drop(
        "customer_id", "product_id"
    )

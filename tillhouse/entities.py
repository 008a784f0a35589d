"""The shop's data model: the schema, keys and constraints of each entity."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.functions.dates import leading_date

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"

_STRING = StringType()


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from the source columns in the silver layer."""

    name: str
    data_type: DataType
    expression: Callable[[], Column]


@dataclass(frozen=True)
class Entity:
    """Metadata for one record type, used by the generic bronze and silver jobs.

    Attributes:
        fields: the source schema.
        keys: the business key columns, which identify a record across its versions.
        required: the columns that must be non-null for a row to be loaded into silver.
        unique_in_silver: whether the key is known to be unique in silver.
        former_names: maps a column to the legacy name that older producers use for it.
        derived: the columns computed in silver.
    """

    name: str
    fields: StructType
    keys: tuple[str, ...]
    required: tuple[str, ...]
    unique_in_silver: bool = True
    former_names: Mapping[str, str] = field(default_factory=dict)
    derived: tuple[DerivedColumn, ...] = ()

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def bronze_schema(self) -> StructType:
        metadata_fields = _struct(
            **{INGESTED_AT: TimestampType(), SOURCE_FILE: _STRING}
        )
        return StructType([*self.fields, *metadata_fields])

    @property
    def silver_schema(self) -> StructType:
        derived_fields = [
            StructField(column.name, column.data_type) for column in self.derived
        ]
        return StructType([*self.bronze_schema, *derived_fields])


ORDERS = Entity(
    "orders",
    _struct(
        order_id=_STRING,
        customer_id=_STRING,
        order_timestamp=_STRING,
        order_status=_STRING,
    ),
    keys=("order_id",),
    required=("order_id", "customer_id"),
    derived=(
        DerivedColumn(
            "order_date", DateType(), lambda: leading_date("order_timestamp")
        ),
    ),
)

ORDER_LINES = Entity(
    "order_lines",
    _struct(
        order_id=_STRING,
        line_number=LongType(),
        product_id=_STRING,
        quantity=LongType(),
        unit_price=DoubleType(),
    ),
    keys=("order_id", "line_number"),
    required=("order_id", "line_number"),
    unique_in_silver=False,
    former_names={"quantity": "qty", "unit_price": "price"},
)

CUSTOMERS = Entity(
    "customers",
    _struct(
        customer_id=_STRING,
        customer_name=_STRING,
        country=_STRING,
        customer_segment=_STRING,
        email=_STRING,
    ),
    keys=("customer_id",),
    required=("customer_id",),
)

PRODUCTS = Entity(
    "products",
    _struct(
        product_id=_STRING,
        product_name=_STRING,
        category=_STRING,
        subcategory=_STRING,
        description=_STRING,
    ),
    keys=("product_id",),
    required=("product_id",),
)

CLICKSTREAM = Entity(
    "clickstream",
    _struct(
        event_id=LongType(),
        visitor_id=_STRING,
        customer_id=_STRING,
        event_ts=TimestampType(),
        event_type=_STRING,
        product_id=_STRING,
        order_id=_STRING,
        channel=_STRING,
        search_text=_STRING,
        context=_struct(device=_STRING, page_path=_STRING),
    ),
    keys=("event_id",),
    required=("event_id", "event_ts"),
)

# Tombstones: each row identifies a record that was deleted in a source system.
DELETIONS = Entity(
    "deletions",
    _struct(deletion_id=LongType(), source_name=_STRING, record_id=_STRING),
    keys=("deletion_id",),
    required=("deletion_id",),
)

ENTITIES = {
    entity.name: entity
    for entity in (ORDERS, ORDER_LINES, CUSTOMERS, PRODUCTS, CLICKSTREAM)
}

# The sources that deliver files every night.
NIGHTLY_ENTITIES = (ORDERS, CUSTOMERS, PRODUCTS, CLICKSTREAM)

# The silver tables that the star schema is built from.
STAR_ENTITIES = (ORDERS, ORDER_LINES, CUSTOMERS, PRODUCTS)

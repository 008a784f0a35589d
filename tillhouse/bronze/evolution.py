"""JSON ingestion with schema evolution: new source fields become new bronze columns."""

from __future__ import annotations

import re
import zlib
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    get,
    inline,
    lit,
    map_values,
    posexplode,
    struct,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.entities import ENTITIES, INGESTED_AT, SOURCE_FILE
from tillhouse.functions.parsing import (
    filled_fields,
    infer_json_field_types,
    parse_json_records,
    parse_as,
)
from tillhouse.runtime import checkpoint, run_concurrently, spread, union_by_name
from tillhouse.sources.archive import split_json_texts
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Table, Warehouse

# Fail a load that adds more fields than this, as it suggests the source uses data values as keys.
MAX_NEW_FIELDS = 1000

_LOAD_METADATA_COLUMNS = (INGESTED_AT, SOURCE_FILE)
_POSITION_COLUMNS = ("landed_at", "file_path", "line_number", "record_number")

# Strings, objects and arrays are stored as strings, which tolerate later changes in content.
_COLUMN_TYPES = {"number": DoubleType(), "boolean": BooleanType()}


def parse_typed_records(archive: DataFrame) -> DataFrame:
    """Return each valid JSON record's position and non-null `fields` (name, type and raw value)."""
    text = col("text")
    is_document = col("is_document")

    def with_values(field_types: Column, record: Column) -> Column:
        return zip_with(
            field_types,
            map_values(record),
            lambda field, value: field.withField("value", value),
        )

    values = parse_json_records(text, is_document, MapType(StringType(), StringType()))
    records = zip_with(infer_json_field_types(text, is_document), values, with_values)
    return (
        spread(split_json_texts(archive))
        .select(
            "source_name",
            *_POSITION_COLUMNS[:-1],
            posexplode(records).alias(_POSITION_COLUMNS[-1], "fields"),
        )
        .withColumn("fields", filled_fields(col("fields")))
    )


def _field_name(column: StructField) -> str:
    return column.metadata.get("field_name", column.name)


def _json_type(column: StructField) -> str:
    json_types = {NumericType: "number", StructType: "object", BooleanType: "boolean"}
    matches = (
        name
        for spark_type, name in json_types.items()
        if isinstance(column.dataType, spark_type)
    )
    return column.metadata.get("json_type", next(matches, "string"))


def _source_columns(bronze: Table) -> list[StructField]:
    return [
        column for column in bronze.schema if column.name not in _LOAD_METADATA_COLUMNS
    ]


def _infer_new_columns(bronze: Table, records: DataFrame) -> StructType:
    """Infer a column for each new field, in arrival order, using the type of its first value.

    Spark column names are case-insensitive and restrict some characters. Invalid or conflicting names
    are sanitised and given a hash suffix. The original name is always kept in the column metadata.
    """
    known_fields = list(map(_field_name, _source_columns(bronze)))
    new_fields = (
        records.select(*_POSITION_COLUMNS, inline("fields"))
        .filter(~col("field_name").isin(known_fields))
        .groupBy("field_name")
        .agg(F.min(struct(*_POSITION_COLUMNS, "json_type")).alias("first"))
        .orderBy("first", "field_name")
        .select(
            "field_name", "first.json_type", col("first.file_path").alias("added_by")
        )
        .take(MAX_NEW_FIELDS + 1)
    )
    if len(new_fields) > MAX_NEW_FIELDS:
        raise ValueError(f"{bronze.path} would gain more than {MAX_NEW_FIELDS} columns")
    columns = StructType()
    used_names = {name.lower() for name in bronze.schema.names}
    for field in new_fields:
        name = re.sub(r"\W", "_", field.field_name, flags=re.ASCII)
        if not name or name != field.field_name or name.lower() in used_names:
            name = f"{name}_{zlib.crc32(field.field_name.encode()):08x}"
        used_names.add(name.lower())
        column_type = _COLUMN_TYPES.get(field.json_type, StringType())
        columns.add(name, column_type, metadata=field.asDict())
    return columns


def _get_source_field(column: StructField) -> Column:
    return get(
        F.filter("fields", lambda field: field["field_name"] == _field_name(column)), 0
    )


def _cast_if_compatible(field: Column, column: StructField) -> Column:
    is_compatible = field["json_type"] == _json_type(column)
    return when(is_compatible, parse_as(field["value"], column.dataType))


def append_with_schema_evolution(
    bronze: Table, quarantine: Table, records: DataFrame, ingested_at: datetime
) -> None:
    """Append one source's `parse_typed_records` output to an existing table, adding new columns.

    Values that have the wrong JSON type or cannot be cast are stored as null and written to
    `quarantine`. Batches must be loaded in landing order, but batch boundaries can fall anywhere.
    """
    bronze.widen(_infer_new_columns(bronze, records))
    columns = _source_columns(bronze)
    source_fields = col("sent")
    records = records.withColumn("sent", array(*map(_get_source_field, columns)))
    values = [
        _cast_if_compatible(source_fields[i], column)
        for i, column in enumerate(columns)
    ]

    rejected_fields = array(
        *(when(value.isNull(), source_fields[i]) for i, value in enumerate(values))
    )
    quarantine.append(
        records.select(
            "source_name", *_POSITION_COLUMNS, inline(array_compact(rejected_fields))
        )
    )
    bronze.append(
        records.select(
            *(
                v.alias(c.name, metadata=c.metadata)
                for v, c in zip(values, columns, strict=True)
            ),
            lit(ingested_at).alias(INGESTED_AT),
            col("file_path").alias(SOURCE_FILE),
        )
    )


def build_column_report(bronze: Table, quarantine: Table) -> DataFrame:
    """Report each source column with the file that added it and its non-null and quarantined counts."""
    column_stats = (
        struct(
            lit(_field_name(column)).alias("column_name"),
            lit(_json_type(column)).alias("json_type"),
            lit(column.metadata.get("added_by")).cast("string").alias("added_by"),
            count("*").alias("row_count"),
            count(column.name).alias("filled_rows"),
        )
        for column in _source_columns(bronze)
        if _field_name(column) not in _LOAD_METADATA_COLUMNS
    )
    quarantine_counts = (
        quarantine.read().groupBy(col("field_name").alias("column_name")).count()
    )
    return (
        bronze.read()
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .join(quarantine_counts, "column_name", "left")
        .withColumn("aside_rows", zeroifnull("count"))
        .drop("count")
    )


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the archived JSON to all five bronze tables with schema evolution.

    A new field becomes a column with the JSON type of its first value, null in earlier rows.
    Incompatible values are quarantined in `aside_SOURCE` with their file and record position. Returns
    one row per source and column, with the file that added it and its stored and quarantined counts.
    """
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    records = checkpoint(
        parse_typed_records(shop.landing_files()).sortWithinPartitions("source_name")
    )
    now = datetime.now(UTC)

    def load_source(source: str) -> DataFrame:
        bronze = shop.copy_bronze(ENTITIES[source], warehouse)
        quarantine = warehouse.table(f"aside_{source}")
        append_with_schema_evolution(
            bronze, quarantine, records.filter(col("source_name") == source), now
        )
        return build_column_report(bronze, quarantine).select(
            lit(source).alias("source_name"), "*"
        )

    return union_by_name(
        run_concurrently(
            spark, {name: partial(load_source, name) for name in ENTITIES}
        ).values()
    )

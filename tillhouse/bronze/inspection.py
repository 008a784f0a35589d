"""Data quality checks on landing JSON, to detect data that ingestion would silently skip or lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    sha2,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType

from tillhouse.functions.parsing import (
    filled_fields,
    infer_json_field_types,
    parse_json_records,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import earliest_per_key
from tillhouse.runtime import checkpoint, spread
from tillhouse.sources.archive import split_json_texts
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse


def profile_source_fields(archive: DataFrame) -> DataFrame:
    """Profile each source's top-level fields and JSON types, with counts and first-seen time.

    `conflicting` flags fields that have more than one type within a source. Counts are partially
    aggregated in the parsing task, so only one row per file, field and type is shuffled.
    """
    file_columns = ["source_name", "file_path", "landed_at"]
    record_schemas = infer_json_field_types(col("text"), col("is_document"))
    type_count = count("*").over(Window.partitionBy("source_name", "field_name"))
    return (
        spread(split_json_texts(archive), unless_balanced=True)
        .select(
            *file_columns,
            explode(transform(record_schemas, filled_fields)).alias("fields"),
        )
        .select(*file_columns, inline("fields"))
        .groupBy("source_name", "field_name", "json_type")
        .agg(
            count("*").alias("record_count"),
            count_distinct("file_path").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .withColumn("conflicting", type_count > 1)
    )


def find_malformed_json(archive: DataFrame) -> DataFrame:
    """Return malformed JSON files (as line 0) and JSONL lines with their raw text."""
    map_schema = MapType(StringType(), StringType())
    is_malformed = parse_json_records(
        col("text"), col("is_document"), map_schema
    ).isNull()
    # Avoid a filter: predicate pushdown would move parsing into the scan, before `spread` repartitions.
    raw_text = explode(when(is_malformed, array("text"))).alias("raw_text")
    return spread(split_json_texts(archive)).select(
        "source_name", "file_path", "line_number", raw_text
    )


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file from the same source, each with its original.

    Files are compared by SHA-256 digest to avoid shuffling their contents. Blank files are excluded.
    """
    content_keys = ["source_name", "digest"]
    file_digests = checkpoint(
        archive.filter(col("body").rlike(r"\S")).select(
            "source_name", "file_path", "landed_at", sha2("body", 256).alias("digest")
        )
    )
    originals = earliest_per_key(
        file_digests, content_keys, ["landed_at", "file_path"]
    ).withColumnsRenamed(
        {"file_path": "original_path", "landed_at": "original_landed_at"}
    )
    is_duplicate = col("file_path") != col("original_path")
    return lookup(
        file_digests, originals, content_keys, "inner", where=is_duplicate
    ).drop("digest")


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift (new fields and type conflicts) in landing files before it affects a load.

    Returns one row per source, top-level field and JSON type, inferred from all valid JSON without
    a declared schema. Quoted numbers count as strings, and null values are ignored.
    """
    return profile_source_fields(ShopData(spark, data_dir).landing_files())


def landing_corrupt_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write all malformed JSON to `quarantine_landing` so that it can be repaired and resent.

    These are exactly the files and lines that ingestion skips. Missing, unknown or wrongly typed
    fields do not make a record malformed.
    """
    malformed = find_malformed_json(ShopData(spark, data_dir).landing_files())
    return Warehouse(spark, warehouse_dir).publish("quarantine_landing", malformed)


def landing_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that were resent under a new name.

    Ingestion tracks files by name, so it treats these as new and their stale records overwrite
    newer ones in silver. Returns one row per duplicate, with the path of the original file.
    """
    return find_duplicate_files(ShopData(spark, data_dir).landing_files())

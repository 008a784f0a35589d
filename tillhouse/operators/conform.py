"""Conforming loosely typed records to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, inline, isnull, struct, when
from pyspark.sql.types import StructType

from tillhouse.functions.parsing import string_schema, parse_json_records, parse_as


def text_records(
    df: DataFrame,
    fields: Sequence[str],
    legacy_names: Mapping[str, str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Parse the JSON in `text` into one row per record, with `keep_cols` and string-typed `fields`.

    `text` may hold an array of records when `is_document` is true. Malformed JSON is dropped.
    A missing or null field falls back to the value under its legacy name.
    """
    record_schema = string_schema([*fields, *legacy_names.values()])
    records = parse_json_records(col("text"), col("is_document"), record_schema)
    return (
        df.select(*keep_cols, inline(records))
        .withColumns(
            {name: coalesce(name, legacy) for name, legacy in legacy_names.items()}
        )
        .drop(*legacy_names.values())
    )


def conform(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse string columns into the types declared in `schema`. Invalid values become null."""
    return records.withColumns(
        {field.name: parse_as(col(field.name), field.dataType) for field in schema}
    )


def conform_and_flag(records: DataFrame, schema: StructType) -> DataFrame:
    """Apply `conform` and add `failed_columns`, a comma-separated list of unparseable columns."""
    failures = [
        when(isnull(name) & col("_text")[name].isNotNull(), name)
        for name in schema.names
    ]
    converted = conform(records.withColumn("_text", struct(*schema.names)), schema)
    return converted.withColumn("failed_columns", concat_ws(",", *failures)).drop(
        "_text"
    )

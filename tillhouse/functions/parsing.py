"""Strict parsing of raw source text. Malformed input becomes null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    concat,
    forall,
    from_json,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.functions.money import finite_or_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}"
_ISO_TIME_PATTERN = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_CSV_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\n]*+'


def string_schema(field_names: list[str]) -> StructType:
    """Build an all-string schema, so that each field can hold any JSON value."""
    return StructType([StructField(name, StringType()) for name in field_names])


def parse_json_records(
    text: Column, allow_array: Column, record_schema: DataType
) -> Column:
    """Parse JSON text into an array of records: empty if the text is blank, null if malformed.

    The text must be exactly one object or, where `allow_array` is true, one array of objects.
    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an envelope and followed by a sentinel key derived from its hash. The parser
    only finds the sentinel in the expected position if the text was a single complete value.
    """
    is_array = allow_array & text.rlike(r"^\s*\[")
    sentinel_key = xxhash64(text).cast("string")
    envelope = concat(
        lit('{"parts":{"records":'),
        when(is_array, text).otherwise(concat(lit("["), text, lit("]"))),
        lit(',"'),
        sentinel_key,
        lit('":null}}'),
    )
    envelope_schema = string_schema(["_unparsed"]).add(
        "parts", MapType(StringType(), ArrayType(record_schema))
    )

    def unwrap(parsed: Column) -> Column:
        records = parsed["parts"]["records"]
        is_valid = (
            parsed["_unparsed"].isNull()
            & (map_keys(parsed["parts"]) == array(lit("records"), sentinel_key))
            & (is_array | (size(records) == 1))
            & forall(records, lambda record: record.isNotNull())
        )
        return when(is_valid, records)

    # Passing the result through a lambda makes Spark parse once, however often `unwrap` uses it.
    parsed_array = array(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS))
    return when(text.rlike(r"\S"), transform(parsed_array, unwrap)[0]).otherwise(
        array()
    )


def infer_json_field_types(text: Column, allow_array: Column) -> Column:
    """Return each JSON record's fields, in order, as (field_name, json_type) structs.

    The type of a null value is null. The result is null if the text is malformed.
    """
    # Parsed as strings, "1" and 1 are identical, so first prefix every string value with a space.
    # If the pattern matches a closing quote, the space lands outside the string and has no effect.
    prefixed = regexp_replace(text, r':\s*+"', "$0 ")
    map_schema = MapType(StringType(), StringType())
    # The lambda makes the replacement run once, however often `parse_json_records` uses the text.
    records = transform(
        array(prefixed), lambda x: parse_json_records(x, allow_array, map_schema)
    )[0]

    def infer_field_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            when(value.startswith(" "), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.isNotNull(), "number")
        )
        return struct(entry["key"].alias("field_name"), json_type.alias("json_type"))

    return transform(
        records, lambda record: transform(map_entries(record), infer_field_type)
    )


def filled_fields(layout: Column) -> Column:
    """Deduplicate a record layout's fields by name, keeping the last, then drop null fields."""
    reversed_fields = reverse(layout)

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return (
            array_position(reversed_fields["field_name"], field["field_name"])
            == index + 1
        )

    # Deduplication is quadratic in the number of fields, so skip it for records with unique names.
    has_duplicates = size(array_distinct(layout["field_name"])) < size(layout)
    fields = when(
        has_duplicates, F.filter(reversed_fields, is_last_occurrence)
    ).otherwise(reversed_fields)
    return F.filter(fields, lambda field: field["json_type"].isNotNull())


def split_csv_records(text: Column) -> Column:
    """Split CSV text (RFC 4180) into records, dropping the header and each trailing LF or CRLF."""
    records = regexp_extract_all(
        text, lit(rf"({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)\n?")
    )
    trimmed = transform(records, lambda record: regexp_replace(record, r"\r\z", ""))
    return F.filter(array_remove(trimmed, ""), lambda _, index: index > 0)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        value = when(field.like('"%"'), unescaped).otherwise(field)
        return when(~field.isin("", '""'), value)

    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CSV_FIELD_PATTERN})")
    )
    return transform(fields, unquote)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type` without rounding or coercion. Invalid values become null."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, LongType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    if isinstance(data_type, TimestampType):
        return _parse_timestamp(text)
    if isinstance(data_type, StructType | MapType):
        return when(
            text.startswith("{"), from_json(text, data_type, _STRICT_JSON_OPTIONS)
        )
    if isinstance(data_type, ArrayType):
        return when(
            text.startswith("["), from_json(text, data_type, _STRICT_JSON_OPTIONS)
        )
    return text.try_cast(data_type)


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset."""
    with_offset = (
        when(text.rlike(_ISO_DATE_PATTERN + _ISO_TIME_PATTERN + "[Z+-]"), text)
        .when(
            text.rlike(_ISO_DATE_PATTERN + _ISO_TIME_PATTERN + "$"),
            concat(text, lit("Z")),
        )
        .when(text.rlike(_ISO_DATE_PATTERN + "$"), concat(text, lit("T00:00Z")))
    )
    with_seconds = regexp_replace(with_offset, r"^(.{16})(?=[Z+-])", "$1:00")
    return with_seconds.try_cast("timestamp")

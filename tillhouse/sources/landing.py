"""Batch and streaming readers for a source's landing folder."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    url_decode,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tillhouse.entities import SOURCE_FILE, Entity
from tillhouse.functions.parsing import string_schema, csv_fields, split_csv_records
from tillhouse.operators.conform import conform, text_records
from tillhouse.runtime import create_local_dataframe, union_by_name
from tillhouse.sources.folders import HadoopFolder

JSON_FORMATS = ("json", "jsonl")
TEXT_FORMATS = (*JSON_FORMATS, "csv")
COMPRESSIONS = ("gz", "bz2")

# Loads a source's files, given an extension, a Spark format, a schema and reader options.
_Load = Callable[..., DataFrame]

# Spark ignores names that start with _ or a dot, which is useful for in-progress uploads. Complete
# files and folders with such names are written with this prefix and reported without it.
UNHIDDEN = "unhidden~"

_STREAM_OPTIONS = {
    # By default, Spark ignores files modified more than a week before the latest one. That would
    # skip files that are moved or restored into the landing folder.
    "maxFileAge": "36500d",
    # Split a large backlog into several micro-batches, so a restart does not reprocess all of it.
    "maxBytesPerTrigger": 2**40,
}


@dataclass(frozen=True)
class LandingSource:
    """Configuration for a source that delivers files to the landing folder.

    Attributes:
        entity: the entity delivered. If it has no fields, the first load infers the schema.
        folder: the source's folder, relative to the landing folder.
        table: the target bronze table.
        formats: the file extensions to read. json is one object or array per file, jsonl one
            object per line, csv has a header. Any other, such as parquet or orc, is passed to the
            Spark reader of that name. Text files may also end in .gz or .bz2.
    """

    entity: Entity
    folder: str
    table: str
    formats: tuple[str, ...] = JSON_FORMATS

    @classmethod
    def of(
        cls, entity: Entity, formats: tuple[str, ...] = JSON_FORMATS
    ) -> LandingSource:
        """Create a source with the entity's default folder and bronze table."""
        return cls(entity, entity.name, entity.bronze_table, formats)


def read_landing(
    spark: SparkSession, landing_dir: str, source: LandingSource
) -> DataFrame:
    """Read all of the source's files, cast the records to its schema and add `_source_file`.

    Malformed files, lines and CSV records are dropped, and a missing folder gives an empty result.
    Values of the wrong type become null. Large jsonl files are split across tasks.
    """
    if not HadoopFolder(spark, f"{landing_dir}/{source.folder}").exists():
        schema = StructType([*source.entity.fields, *string_schema([SOURCE_FILE])])
        return create_local_dataframe(spark, [], schema)
    return _load_records(spark, landing_dir, source, streaming=False)


def stream_landing(
    spark: SparkSession, landing_dir: str, source: LandingSource
) -> DataFrame:
    """Read the same records as `read_landing` as a file stream that processes each file once."""
    HadoopFolder(spark, f"{landing_dir}/{source.folder}").create()
    return _load_records(spark, landing_dir, source, streaming=True)


def infer_fields(
    spark: SparkSession, landing_dir: str, source: LandingSource
) -> StructType:
    """Infer the schema from all of a source's files, which requires a pass over them.

    Fields whose types conflict across formats fall back to string, which can hold any value.
    """
    folder = f"{landing_dir}/{source.folder}"
    if not HadoopFolder(spark, folder).exists():
        return StructType()

    field_types: dict[str, DataType] = {}
    for extension in source.formats:
        reader = spark.read.options(**file_reader_options(extension))
        if not reader.text(folder).inputFiles():
            continue
        if extension in JSON_FORMATS:
            df = reader.json(folder, multiLine=extension == "json").drop(
                "_corrupt_record"
            )
        elif extension == "csv":
            df = reader.csv(folder, header=True, multiLine=True, escape='"')
        else:
            df = reader.load(folder, extension, mergeSchema=True)
        for field in df.schema:
            if field_types.setdefault(field.name, field.dataType) != field.dataType:
                field_types[field.name] = StringType()
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _load_records(
    spark: SparkSession, landing_dir: str, source: LandingSource, streaming: bool
) -> DataFrame:
    source_file = relative_file_path(HadoopFolder(spark, landing_dir)).alias(
        SOURCE_FILE
    )

    def load(
        extension: str, file_format: str, schema: StructType, **options: object
    ) -> DataFrame:
        reader = (
            spark.readStream.options(**_STREAM_OPTIONS) if streaming else spark.read
        )
        file_reader = reader.options(**file_reader_options(extension))
        df = file_reader.load(
            f"{landing_dir}/{source.folder}", file_format, schema, **options
        )
        return df.select("*", source_file)

    # A streaming checkpoint identifies its sources by position, so the format order must be stable.
    entity = source.entity
    formats = sorted(source.formats)
    dfs = [
        load(name, name, entity.fields) for name in formats if name not in TEXT_FORMATS
    ]
    if json_formats := [name for name in formats if name in JSON_FORMATS]:
        dfs.append(_load_json_records(load, json_formats, entity))
    if "csv" in formats:
        dfs.append(_load_csv_records(load, entity))
    return union_by_name(dfs).select(*entity.fields.names, SOURCE_FILE)


def _load_json_records(
    load: _Load, extensions: Sequence[str], entity: Entity
) -> DataFrame:
    """Parse JSON from raw text, because Spark's JSON reader accepts some malformed input."""

    def read_text(extension: str) -> DataFrame:
        is_document = extension == "json"
        df = load(
            extension,
            "text",
            string_schema(["text"]),
            wholetext=is_document,
            lineSep="\n",
        )
        return df.withColumn("is_document", lit(is_document))

    text_df = union_by_name(map(read_text, extensions))
    records = text_records(
        text_df, entity.fields.names, entity.former_names, [SOURCE_FILE]
    )
    return conform(records, entity.fields)


def _load_csv_records(load: _Load, entity: Entity) -> DataFrame:
    """Parse CSV from raw text, dropping records with the wrong number of fields.

    Spark's CSV reader cannot tell a CR that ends a quoted field from one that ends the record.
    """
    names = entity.fields.names
    records = (
        load("csv", "text", string_schema(["text"]), wholetext=True)
        .select(
            SOURCE_FILE, explode(transform(split_csv_records(col("text")), csv_fields))
        )
        .filter(size("col") == len(names))
        .select(
            *(col("col")[i].alias(name) for i, name in enumerate(names)), SOURCE_FILE
        )
    )
    return conform(records, entity.fields)


def file_reader_options(*formats: str) -> dict[str, str | bool]:
    """Return reader options that recursively match files of these formats, compressed or not."""
    compressed = [
        f"{name}.{compression}" for name in formats for compression in COMPRESSIONS
    ]
    extensions = ",".join([*formats, *compressed])
    return {"pathGlobFilter": f"*.{{{extensions}}}", "recursiveFileLookup": True}


def relative_file_path(folder: HadoopFolder) -> Column:
    """Return each row's source file path, relative to `folder`."""
    prefix = (
        r"^[^:/]+:(//[^/]*)?" + re.escape(urlsplit(folder.uri()).path.rstrip("/")) + "/"
    )
    encoded = regexp_replace("_metadata.file_path", prefix, "")
    # Escape literal plus signs, which url_decode would otherwise decode as spaces.
    path = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return regexp_replace(path, f"(^|/){UNHIDDEN}", "$1")

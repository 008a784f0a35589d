"""The landing archive: a table with one row per landed file, containing the file's text."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

from tillhouse.sources.folders import HadoopFolder
from tillhouse.sources.landing import (
    COMPRESSIONS,
    TEXT_FORMATS,
    UNHIDDEN,
    file_reader_options,
    relative_file_path,
)

ARCHIVE_SCHEMA = "file_path string, source_name string, file_format string, landed_at timestamp, body string"


def split_json_texts(archive: DataFrame) -> DataFrame:
    """Explode archived file bodies into one row per JSON string to parse.

    A json file yields one row with `line_number` 0. A jsonl file yields one row per line, numbered
    from 1, with any leading byte order mark stripped to match the ingestion reader.
    """
    is_document = col("file_format") == "json"
    body_without_bom = substr(
        "body", when(col("body").startswith("\ufeff"), 2).otherwise(1)
    )
    lines = split(replace(body_without_bom, lit("\r\n"), lit("\n")), "\n")
    json_strings = when(is_document, array("body")).otherwise(lines)
    return (
        archive.filter(col("file_format").isin("json", "jsonl"))
        .select(
            "source_name",
            "file_path",
            "landed_at",
            is_document.alias("is_document"),
            posexplode(json_strings).alias("position", "text"),
        )
        .withColumn(
            "line_number",
            when(col("is_document"), 0).otherwise(col("position") + 1).cast("long"),
        )
        .drop("position")
    )


def archive_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing folder's non-empty JSON and CSV files into an archive DataFrame.

    Compressed files are decompressed, so the compression suffix is stripped from their paths.
    """
    reader = spark.read.options(**file_reader_options(*TEXT_FORMATS))
    suffix_pattern = rf"\.({'|'.join(COMPRESSIONS)})$"
    file_path = regexp_replace(
        relative_file_path(HadoopFolder(spark, landing_dir)), suffix_pattern, ""
    )
    return reader.text(landing_dir, wholetext=True).select(
        file_path.alias("file_path"),
        substring_index(file_path, "/", 1).alias("source_name"),
        substring_index(file_path, ".", -1).alias("file_format"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("body"),
    )


def restore_files(archive: DataFrame, landing_dir: str) -> None:
    """Write each archived file to its path under `landing_dir`. Writes run on the executors.

    Each file is written under a hidden temporary name and then renamed, so a failed or retried task
    never exposes a partial file. Names that Spark treats as hidden are prefixed to be visible.
    """
    folder = HadoopFolder(archive.sparkSession, landing_dir)
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    uri = folder.uri().replace("s3a://", "s3://", 1)
    hidden_name_pattern = re.compile(f"/(?=[_.]|{UNHIDDEN})")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_path, body in zip(
                batch["file_path"].to_pylist(), batch["body"], strict=True
            ):
                if file_path.startswith("/") or ".." in file_path.split("/"):
                    raise ValueError(f"{file_path!r} lies outside the landing folder")
                target_path = root + hidden_name_pattern.sub(
                    f"/{UNHIDDEN}", f"/{file_path}"
                )
                parent_dir = posixpath.dirname(target_path)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, target_path)
            yield batch.select(["file_path"])

    written_paths = archive.select("file_path", "body").mapInArrow(
        write_files, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()

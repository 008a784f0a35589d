"""Helpers for passing rows to Python workers as size-limited Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.llm.arrays import portions, run_offsets
from tillhouse.llm.texts import Texts
from tillhouse.runtime import (
    checkpoint_and_measure,
    new_scratch_folder,
    get_shuffle_partitions,
)
from tillhouse.sources.folders import HadoopFolder

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

# Join key for matching results back to their document. `variant` is a hash of the text that
# distinguishes rows with the same id.
DOC_KEY = ["doc_id", "variant"]
DOC_KEY_SCHEMA = "doc_id long, variant int"

# This text chunk size keeps intermediate arrays within tens of megabytes.
PORTION_BYTES = 2**20

BATCH_BYTES = 2 * PORTION_BYTES
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A broadcast hash table with this many narrow rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_ARCHIVE = f"tillhouse-{tillhouse.__version__}.zip"


def doc_key_columns() -> list[Column]:
    return [col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` and `text` columns for documents with a non-null id."""
    return docs.where(isnotnull("doc_id")).select(*doc_key_columns(), "text")


def materialize_join_keys(keys: DataFrame) -> DataFrame:
    """Checkpoint document keys for a join with the corpus.

    If the row count is small enough, broadcast the keys to avoid shuffling the texts.
    """
    keys, metrics = checkpoint_and_measure(keys, rows=count("*"))
    return broadcast(keys) if metrics["rows"] <= MAX_BROADCAST_ROWS else keys


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield the columns of `schema`, keyed by name."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        # Workers are reused and would otherwise retain memory freed by earlier tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(run, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[Texts], Columns],
    schema: str,
    chunk_bytes: int = PORTION_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a text-to-struct Arrow UDF whose fields are computed by `func` on chunks of texts."""
    _configure_session(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def run(column: pa.Array) -> pa.Array:
        results = map(func, Texts.of(column).portions(chunk_bytes))
        batches = [_to_record_batch(columns, arrow_schema) for columns in results]
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(run, return_type)


def split_text_batches(
    batches: Batches, chunk_bytes: int = PORTION_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into chunks of about `chunk_bytes` of `text`, yielding each with its texts."""
    for batch in batches:
        for start, end in pairwise(
            portions(Texts.of(batch["text"]).bounds, chunk_bytes)
        ):
            chunk = batch.slice(start, end - start)
            yield chunk, Texts.of(chunk["text"])


def get_doc_keys(
    batch: pa.RecordBatch, rows: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Return the `DOC_KEY` columns of a batch, optionally only at the given row indices."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows)
        for name in DOC_KEY
    }


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    batch_rows: int = 1,
) -> DataFrame:
    """Apply `func` to batches of complete groups, with about `batch_rows` rows per batch.

    The keys must be integer columns, and the caller must limit the group size. Unlike
    `applyInArrow`, this avoids a round trip per group.
    """

    def run(batches: Batches) -> Iterator[Columns]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            group_offsets = run_offsets(*(buffer[key].to_numpy() for key in keys))
            # The last group may continue in the next batch, so keep the last chunk buffered.
            chunk_offsets = group_offsets[portions(group_offsets, batch_rows)[:-1]]
            for start, end in pairwise(chunk_offsets):
                yield from func(buffer.slice(start, end - start))
            buffer = buffer.slice(chunk_offsets[-1])
        if buffer is not None:
            yield from func(buffer)

    # An explicit partition count stops AQE from coalescing small but expensive partitions.
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return map_batches(partitioned.sortWithinPartitions(*keys), run, schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship the package to executors.

    By default a batch holds up to 64 MB of text, in off-heap buffers in the JVM and each Python
    worker. The setting cannot be restored afterwards because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip file so executors can import it without installing it."""
    if any(file.endswith(_ARCHIVE) for file in spark.sparkContext.listFiles):
        return
    package_dir = Path(tillhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = HadoopFolder(spark, new_scratch_folder(spark, "code"))
    folder.add_file(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{_ARCHIVE}")

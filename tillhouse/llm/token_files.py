"""Read and write a corpus as one stream of token ids, stored in range-coded blocks.

The files are Parquet, with one row per block, so Spark's commit protocol makes task retries safe
and any file system is supported. Each block holds whole documents and is decoded independently.

    part      the block's range partition; partitions are ordered by `doc_id`
    offset    the block's token offset within its partition
    n_tokens  the number of tokens in the block
    doc_ids   the ids of the block's documents, in ascending order
    lengths   the number of tokens in each document
    block     the encoded token ids, as described in `range_coder`
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillhouse.llm.tasks import (
    DOC_KEY,
    PORTION_BYTES,
    Batches,
    Columns,
    select_keyed_texts,
    map_batches,
    split_text_batches,
)
from tillhouse.llm.tokenizer import Encoder, TokenIds, broadcast_encoder

_BLOCK_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, lengths array<int>, block binary"
)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 2**20,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new directory in `doc_id` order.

    A null or empty text produces only `end_id`. Rows with a duplicate `doc_id` are all written, in
    an order determined by their text. An empty corpus produces a directory with no blocks.

    Args:
        block_tokens: the token count at which a block is flushed. Smaller blocks give faster
            random access, and larger ones compress better.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, cache_slots=2**21)
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    blocks = map_batches(
        sorted_docs,
        partial(_encode_blocks, encoder, end_id, block_tokens),
        _BLOCK_SCHEMA,
    )
    (
        blocks.withColumn("part", spark_partition_id())
        # Parquet is read a row group at a time, and by default checks sizes at most every 100 rows.
        .write.option("parquet.block.size", 16 * 2**20)
        .option("parquet.page.size.row.check.min", 1)
        .parquet(output_dir)
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, and `ids` including the end id.

    The ids are little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(f"part int, {_BLOCK_SCHEMA}").parquet(input_dir)
    # There is only one row per writer task, so the unpartitioned window and broadcast stay small.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        blocks.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .select(
            "part", zeroifnull(F.sum("size").over(preceding_window)).alias("part_start")
        )
    )
    blocks_with_start = blocks.join(broadcast(partition_offsets), "part").select(
        (col("part_start") + col("offset")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )
    return map_batches(
        blocks_with_start, _decode_documents, "doc_id long, start long, ids binary"
    )


def _encode_blocks(
    encoder: Callable[[], Encoder], end_id: int, block_tokens: int, batches: Batches
) -> Iterator[Columns]:
    def tokenize_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch, texts in split_text_batches(
            batches, min(block_tokens, PORTION_BYTES)
        ):
            ids, bounds = encoder().encode(texts).terminated(end_id)
            yield batch["doc_id"].to_numpy(), np.diff(bounds), ids

    token_batches, offset = tokenize_batches(), 0
    while True:
        buffer, n_tokens = [], 0
        while n_tokens < block_tokens and (token_batch := next(token_batches, None)):
            buffer.append(token_batch)
            n_tokens += len(token_batch[-1])
        if not buffer:
            return
        doc_ids, lengths, ids = map(np.concatenate, zip(*buffer, strict=True))
        yield {
            "offset": [offset],
            "n_tokens": [n_tokens],
            "doc_ids": pa.array([doc_ids]),
            "lengths": pa.array([lengths]),
            "block": [encode_block(ids)],
        }
        offset += n_tokens


def _decode_documents(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
            ids = decode_block(block.as_py())
            bounds = lengths_to_offsets(lengths.values.to_numpy())
            if len(ids) != bounds[-1]:
                raise CorruptBlockError(
                    "the lengths of the documents do not add up to the block's"
                )
            yield {
                "doc_id": doc_ids.values,
                "start": start.as_py() + bounds[:-1],
                "ids": TokenIds(ids, bounds).to_binary(),
            }

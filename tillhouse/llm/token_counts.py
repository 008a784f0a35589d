"""Exact token counts, with large documents encoded in parallel as overlapping chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    equal_null,
    every,
    explode,
    isnotnull,
    lead,
    octet_length,
    when,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.tasks import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Batches,
    Columns,
    select_keyed_texts,
    get_doc_keys,
    map_batches,
    make_text_udf,
    split_text_batches,
)
from tillhouse.llm.tokenizer import Encoder, broadcast_encoder, find_stable_boundaries
from tillhouse.runtime import (
    checkpoint_and_measure,
    get_shuffle_partitions,
    union_by_name,
)

_OVERLAP_GROWTH_FACTOR = 8

_CHUNK_SCHEMA = f"{DOC_KEY_SCHEMA}, n_bytes long, start long, end long"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 2**14,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Count the tokens in each document, without adding special tokens.

    A text longer than `chunk_bytes` is split into chunks, each extended by `overlap_bytes` on both
    sides and encoded with offsets. Adjacent chunks are spliced at a shared, provably stable token
    boundary within their overlap, so the count is exact. If any overlap has no such boundary, the
    document is retried with wider overlaps, and ultimately as a single chunk.

    Null and empty texts have zero tokens. Duplicate rows are preserved, each with its count.

    Returns:
        One row per document with `doc_id`, `n_bytes` (UTF-8 length) and `n_tokens`.
    """
    if not 4 <= overlap_bytes <= chunk_bytes // 4:
        raise ValueError("the overlap must be from 4 bytes to a quarter of a chunk")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    texts = select_keyed_texts(docs).withColumn("n_bytes", n_bytes)

    count_udf = make_text_udf(
        docs.sparkSession,
        lambda batch: {"n_tokens": np.diff(encoder().encode(batch).bounds)},
        "n_tokens long",
    )
    short_texts = texts.filter(n_bytes <= chunk_bytes)
    results = [
        short_texts.select(
            "doc_id", "n_bytes", count_udf("text")["n_tokens"].alias("n_tokens")
        )
    ]

    pending = long_texts = texts.filter(n_bytes > chunk_bytes)
    while True:
        attempt, metrics = checkpoint_and_measure(
            _count_chunked_tokens(
                pending, encoder, max(chunk_bytes, 4 * overlap_bytes), overlap_bytes
            ),
            failed=count_if(~col("aligned")),
        )
        exploded_counts = explode(array_repeat("n_tokens", "copies")).alias("n_tokens")
        results.append(
            attempt.filter("aligned").select("doc_id", "n_bytes", exploded_counts)
        )
        if not metrics["failed"]:
            return union_by_name(results)
        pending = long_texts.join(attempt.filter(~col("aligned")), DOC_KEY, "left_semi")
        overlap_bytes *= _OVERLAP_GROWTH_FACTOR


def _count_chunked_tokens(
    texts: DataFrame, encoder: Callable[[], Encoder], size: int, overlap: int
) -> DataFrame:
    """Return `copies`, `aligned` and `n_tokens` (valid only if all chunks align) per distinct row."""
    chunks = map_batches(
        texts,
        partial(_split_into_chunks, size, overlap),
        f"{_CHUNK_SCHEMA}, origin long, text binary",
    )
    encoded = map_batches(
        chunks.repartition(
            get_shuffle_partitions(texts.sparkSession), "doc_id", "start"
        ),
        partial(_encode_chunks, encoder, overlap),
        f"{_CHUNK_SCHEMA}, enters long, leaves long, n_tokens long",
    )
    doc_window = Window.partitionBy(*DOC_KEY, "n_bytes").orderBy("start")
    next_splice_start = when(
        col("end") < col("n_bytes"), lead("enters").over(doc_window)
    )
    is_aligned = isnotnull("n_tokens") & equal_null(
        "leaves", next_splice_start.otherwise(col("end"))
    )
    return (
        encoded.groupBy(*encoded.columns)
        .agg(count("*").cast("int").alias("copies"))
        .withColumn("aligned", is_aligned)
        .groupBy(*DOC_KEY, "n_bytes", "copies")
        .agg(every("aligned").alias("aligned"), F.sum("n_tokens").alias("n_tokens"))
    )


def _split_into_chunks(size: int, overlap: int, batches: Batches) -> Iterator[Columns]:
    """Yield chunks covering bytes `start` to `end`. With the overlap, `text` begins at `origin`."""
    for batch, texts in split_text_batches(batches):
        lengths = np.diff(texts.bounds)
        # A remainder shorter than the overlap is merged into the last chunk.
        chunk_counts = np.maximum((lengths - overlap) // size, 0) + 1
        rows = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
        chunk_idx = concat_ranges(0, chunk_counts)
        start = chunk_idx * size
        end = np.where(chunk_idx + 1 == chunk_counts[rows], lengths[rows], start + size)
        doc_offset = texts.bounds[rows]
        slice_starts = _align_to_char_starts(
            texts.symbols, doc_offset + np.maximum(start - overlap, 0)
        )
        slice_ends = _align_to_char_starts(
            texts.symbols, doc_offset + np.minimum(end + overlap, lengths[rows])
        )
        chunks = [
            texts.symbols[a:b].tobytes()
            for a, b in zip(slice_starts, slice_ends, strict=True)
        ]
        yield get_doc_keys(batch, rows) | {
            "n_bytes": lengths[rows],
            "start": start,
            "end": end,
            "origin": slice_starts - doc_offset,
            "text": pa.array(chunks, pa.binary()),
        }


def _align_to_char_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Move the offsets that lie inside a UTF-8 character back to its first byte."""
    for _ in range(3):
        offsets = offsets - (
            _is_continuation_byte(data.take(offsets, mode="clip"))
            & (offsets < len(data))
        )
    return offsets


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data >> 6 == 0b10


def _encode_chunks(
    encoder: Callable[[], Encoder], overlap: int, batches: Batches
) -> Iterator[Columns]:
    for batch, _ in split_text_batches(batches):
        splices = [
            _find_splice_points(encoder(), overlap, chunk)
            for chunk in batch.to_pylist()
        ]
        splice_starts, splice_ends, n_tokens = (
            pa.array(column, pa.int64()) for column in zip(*splices)
        )
        input_columns = {name: batch[name] for name in batch.schema.names}
        yield input_columns | {
            "enters": splice_starts,
            "leaves": splice_ends,
            "n_tokens": n_tokens,
        }


def _find_splice_points(
    encoder: Encoder, overlap: int, chunk: dict
) -> tuple[int | None, ...]:
    """Return a chunk's two splice points as document offsets, and the token count between them.

    Adjacent chunks are spliced at the first stable token boundary within their overlap. If there
    is none, all three values are None.
    """
    data = np.frombuffer(chunk["text"], np.uint8)
    text = chunk["text"].decode(errors="replace")
    offsets = encoder.library.encode(text, add_special_tokens=False).offsets
    char_starts = np.fromiter((start for start, _ in offsets), np.int64, len(offsets))
    token_starts = np.flatnonzero(~_is_continuation_byte(data)).take(
        char_starts, mode="clip"
    )
    stable_boundaries = (
        find_stable_boundaries(data) if encoder.can_cut else np.empty(0, np.int64)
    )

    splice_points = []
    for chunk_edge in (chunk["start"], chunk["end"]):
        if chunk_edge in (0, chunk["n_bytes"]):
            splice_points.append((chunk_edge, len(offsets) if chunk_edge else 0))
            continue
        candidates = stable_boundaries[
            np.abs(chunk["origin"] + stable_boundaries - chunk_edge) < overlap - 3
        ]
        if not len(candidates):
            return None, None, None
        token_idx = int(np.searchsorted(token_starts, candidates[0]))
        if token_idx and offsets[token_idx - 1][1] > np.count_nonzero(
            ~_is_continuation_byte(data[: candidates[0]])
        ):
            return None, None, None
        splice_points.append((chunk["origin"] + int(candidates[0]), token_idx))
    (splice_start, start_token_idx), (splice_end, end_token_idx) = splice_points
    return splice_start, splice_end, end_token_idx - start_token_idx

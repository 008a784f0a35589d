"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

The packing plan depends only on the histogram of chunk lengths, which has at most one entry per
possible length. One plan therefore covers a corpus of any size, and Spark assigns chunks to slots.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    select_keyed_texts,
    map_batches,
    split_text_batches,
)
from tillhouse.llm.tokenizer import ID_BYTES, Encoder, TokenIds, broadcast_encoder
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.runtime import checkpoint, create_local_dataframe, get_shuffle_partitions


class PackingPattern(NamedTuple):
    """A sequence layout: chunk counts by length (`pieces`) and how many `sequences` use it."""

    pieces: Mapping[int, int]
    sequences: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it only if it exceeds `capacity` tokens.

    A null or empty text yields one chunk containing the end id. Input rows are not deduplicated.

    Returns:
        One row per chunk with `doc_id`, its token offset in the document as `start`, `length`,
        the document's `doc_tokens`, and `ids` as little-endian unsigned 32-bit integers.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    return map_batches(
        select_keyed_texts(docs).drop("variant"),
        partial(_chunk_batches, encoder, end_id, capacity),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_chunks_to_sequences(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within it, leaving no gaps.

    Chunks require `doc_id`, `start` and a `length` from 1 to `capacity`. Other columns are kept,
    but any existing `sequence_id` or `offset` is replaced. Chunks of equal length are ordered based
    on their values, so packing is deterministic. Empty input produces no sequences.
    """
    spark = chunks_df.sparkSession
    chunks_df = checkpoint(chunks_df.drop("sequence_id", "offset"))
    histogram = dict(chunks_df.groupBy("length").count().limit(capacity + 1).collect())
    slots_df = create_local_dataframe(
        spark,
        _iter_pattern_slots(plan_packing_patterns(histogram, capacity)),
        "length long, first long, end long, per_sequence long, sequence_id long, offset long",
    )
    # Lengths can be heavily skewed, so number the chunks of each length in hash buckets.
    num_buckets = get_shuffle_partitions(spark)
    numbered_df = with_running_aggregates(
        chunks_df.select("length", struct("*").alias("piece"), lit(1).alias("number")),
        ["length"],
        ["piece"],
        pmod(xxhash64("piece.doc_id", "piece.start"), lit(num_buckets)).cast("int"),
        {"number": F.sum},
        num_buckets,
    )
    position = col("number") - 1 - col("first")
    return (
        numbered_df.join(broadcast(slots_df), "length")
        .filter((position >= 0) & (col("number") <= col("end")))
        .select(
            "piece.*",
            (col("sequence_id") + floor(position / col("per_sequence"))).alias(
                "sequence_id"
            ),
            (col("offset") + position % col("per_sequence") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(assigned_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per `sequence_id` with its ordered chunk `lengths` and padded `ids`."""
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_ids = rpad(
        ids, ID_BYTES * capacity, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.length").alias("lengths"),
            padded_ids.alias("ids"),
        )
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that combine the longest remaining chunk with those that minimise slack.

    A pattern repeats until too few chunks of one of its lengths remain. That at least halves this
    length's count and brings it below `capacity`, so the plan size depends only on `capacity`.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have lengths from 1 to {capacity}")
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        max_length = next(iter(remaining))
        seed = Counter({max_length: 1})
        chunk_counts = seed + _solve_subset_sum(remaining - seed, capacity - max_length)
        num_sequences = min(
            remaining[length] // count for length, count in chunk_counts.items()
        )
        remaining -= Counter(
            {length: count * num_sequences for length, count in chunk_counts.items()}
        )
        yield PackingPattern(chunk_counts, num_sequences)


def _solve_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding `max_sum`.

    `available` must be ordered longest first. Bit s of `sums` is set if the lengths seen so far can
    sum to s. Backtracking uses as few short chunks as possible, because they are needed to fill
    gaps in later sequences.
    """
    sums = 1
    mask = 2 ** (max_sum + 1) - 1
    history = []
    for length, count in available.items():
        if sums >> max_sum:
            break
        history.append((length, sums))
        # Binary splitting: groups of 1, 2, 4, ... chunks can represent every count.
        count = min(count, max_sum // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            sums |= sums << group_size * length & mask
            count = count - group_size
            group_size = 2 * group_size

    selected = Counter()
    remaining_sum = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> remaining_sum & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def _iter_pattern_slots(
    patterns: Iterator[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunks and their sequence placement for each length in each pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces.items():
            start = assigned_counts[length]
            assigned_counts[length] += count * pattern.sequences
            yield length, start, assigned_counts[length], count, sequence_id, offset
            offset += length * count
        sequence_id += pattern.sequences


def _chunk_batches(
    encoder: Callable[[], Encoder], end_id: int, capacity: int, batches: Batches
) -> Iterator[Columns]:
    for batch, texts in split_text_batches(batches):
        ids, doc_offsets = encoder().encode(texts).terminated(end_id)
        doc_tokens = np.diff(doc_offsets)
        chunk_counts = -(-doc_tokens // capacity)
        rows = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
        starts = capacity * concat_ranges(0, chunk_counts)
        chunk_offsets = np.append(doc_offsets[rows] + starts, len(ids))
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_tokens[rows],
            "ids": TokenIds(ids, chunk_offsets).to_binary(),
        }

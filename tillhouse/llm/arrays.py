"""Vectorised NumPy helpers that process all rows of a batch at once.

Ragged arrays are stored as flat values plus offsets. Row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The 64-bit golden ratio constant and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each given position in the flat array."""
    return np.searchsorted(offsets, positions, "right") - 1


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first entry and each entry that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal entries."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def portions(offsets: np.ndarray, chunk_size: int) -> np.ndarray:
    """Return row boundaries for chunks of up to `chunk_size` values plus at most one extra row."""
    return run_offsets(offsets[:-1] // chunk_size)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans per row. Positions must be below 2**32."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    max_ends = np.maximum.accumulate((rows << 32) + ends[order])
    is_start = np.ones(len(rows), bool)
    is_start[1:] = (rows[1:] << 32) + starts[1:] > max_ends[:-1]
    return (
        rows[is_start],
        starts[is_start],
        max_ends[np.roll(is_start, -1)] - (rows[is_start] << 32),
    )


def outside(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true outside the given sorted, disjoint spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each window of `width` symbols. High bits are best mixed.

    Doubles the window width instead of sliding the window, taking O(log(width)) array passes.
    """
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    symbol_hashes = symbols.astype(np.uint64)
    symbol_hashes *= GOLDEN_RATIO_64
    hashes, current_width = symbol_hashes, 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-current_width] * pow(GOLDEN_RATIO_64, current_width, 2**64)
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64
            hashes += symbol_hashes[current_width:]
            current_width += 1
    return hashes


def flatten_list_array(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list column, treating null lists as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(
    row_indices: np.ndarray, row_count: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list-of-structs column from field arrays, which must be sorted by `row_indices`."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())

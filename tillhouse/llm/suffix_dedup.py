"""Byte-level substring deduplication using suffix arrays built by prefix-free parsing.

The construction follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    concat_ranges,
    rolling_hashes,
    row_indices_at,
    run_start_mask,
)
from tillhouse.llm.repeats import SHARD_EXCERPTS, remove_repeated_spans
from tillhouse.llm.texts import Texts

# A trigger is a _TRIGGER_BYTES window whose rolling hash is in the top 1 / _PHRASE_BYTES of the range.
_TRIGGER_BYTES = 6
_PHRASE_BYTES = 32

_COMPARED_BYTES = 2**20


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_excerpts: int = SHARD_EXCERPTS
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once.

    Matches never cross document boundaries. All occurrences are removed, including overlapping ones
    and those within a single document, so no tie-breaking is needed. Duplicate rows count as
    separate occurrences. Null text is treated as empty.

    The suffix array of a full corpus would not fit on one machine, so suffixes are sharded: those
    with a common `min_bytes` prefix are co-located, and provably unique ones are skipped. Each
    shard then holds highly repetitive text, which prefix-free parsing sorts at a cost that depends
    on its distinct phrases. Duplicates end up adjacent in the suffix array.

    Args:
        shard_excerpts: approximate number of occurrences of one anchor sorted per shard.
            Does not affect the result.

    Returns:
        One row per document: `doc_id`, `n_bytes`, `n_removed`, the maximal `removed` spans (byte
        offsets, end exclusive) and the `kept` bytes (binary, as a removal may split a character).
    """
    matcher = _SuffixArrayMatcher(window=min_bytes, gram=(min_bytes + 3) // 4)
    return remove_repeated_spans(docs, matcher, shard_excerpts).withColumnRenamed(
        "n_units", "n_bytes"
    )


@dataclass(frozen=True)
class _SuffixArrayMatcher:
    """Classifies windows by comparing each suffix with its predecessor in the suffix array."""

    window: int
    gram: int

    def units(self, texts: Texts) -> Texts:
        return texts

    def classify(self, excerpts: Texts) -> tuple[np.ndarray, np.ndarray]:
        suffixes = build_suffix_array(excerpts, self.window)
        windows = sliding_window_view(excerpts.symbols, self.window)
        is_new_class = np.zeros(len(suffixes), bool)
        chunk_size = _COMPARED_BYTES // self.window + 1
        for start in range(1, len(suffixes), chunk_size):
            prefixes = windows[suffixes[start - 1 : start + chunk_size]]
            is_new_class[start : start + chunk_size] = (
                prefixes[1:] != prefixes[:-1]
            ).any(axis=1)
        return suffixes, np.cumsum(is_new_class)


class _PhraseParse(NamedTuple):
    """Dictionary-encoded phrases. Every field except `dictionary` has one entry per occurrence."""

    dictionary: Texts
    phrase: np.ndarray
    start: np.ndarray
    row: np.ndarray


def build_suffix_array(texts: Texts, min_length: int = 1) -> np.ndarray:
    """Return the offsets of all suffixes of at least `min_length` bytes, in lexicographic order.

    A suffix stops at the end of its text and consists of a phrase suffix plus the following phrases.
    A phrase suffix ends in its only complete trigger, so phrase suffixes are prefix-free and distinct
    ones determine the order on their own. Ties are broken by the suffixes of the parse.
    """
    parse = _parse_phrases(texts)
    phrase_suffix_ranks = _suffix_ranks(
        parse.dictionary.symbols, parse.dictionary.bounds
    )
    dict_offsets = parse.dictionary.bounds[parse.phrase]
    parse_offsets = np.searchsorted(parse.start, texts.bounds)
    parse_ranks = _suffix_ranks(phrase_suffix_ranks[dict_offsets], parse_offsets)
    next_ranks = np.roll(np.where(run_start_mask(parse.row), 0, parse_ranks + 1), -1)

    next_start = np.append(parse.start, texts.bounds[-1])[1:]
    end = np.minimum(next_start, texts.bounds[parse.row + 1] - min_length + 1)
    counts = np.maximum(end - parse.start, 0)
    sort_keys = phrase_suffix_ranks[
        concat_ranges(dict_offsets, counts)
    ] << 32 | np.repeat(next_ranks, counts)
    return concat_ranges(parse.start, counts)[np.argsort(sort_keys)]


def _parse_phrases(texts: Texts) -> _PhraseParse:
    """Split texts into phrases that span from the start of one trigger to the end of the next."""
    hashes = rolling_hashes(texts.symbols, _TRIGGER_BYTES)
    triggers = np.flatnonzero(hashes >= 2**64 - 2**64 // _PHRASE_BYTES)
    in_bounds = (
        triggers + _TRIGGER_BYTES
        <= texts.bounds[row_indices_at(texts.bounds, triggers) + 1]
    )
    is_boundary = np.zeros(len(texts.symbols) + 1, bool)
    is_boundary[triggers[in_bounds]] = is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    row = row_indices_at(texts.bounds, boundaries[:-1])
    ends = np.minimum(boundaries[1:] + _TRIGGER_BYTES, texts.bounds[row + 1])
    phrases = texts.slices(boundaries[:-1], ends).to_arrow().dictionary_encode()
    return _PhraseParse(
        Texts.of(phrases.dictionary), phrases.indices.to_numpy(), boundaries[:-1], row
    )


def _suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array of the strings: for each suffix, the count of smaller ones.

    Uses prefix doubling: sort by as many symbols as fit in one integer key, then double the prefix
    length for tied suffixes until only identical suffixes remain tied.
    """
    size = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    sort_keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        sort_keys <<= symbol_bits
        sort_keys |= padded[offset : offset + size]
    excess_bits = symbol_bits * np.maximum(prefix_length - suffix_lengths, 0)
    sort_keys = sort_keys >> excess_bits << excess_bits

    ranks = np.empty(size, np.int64)
    tied = positions = np.arange(size)
    while len(tied):
        order = np.argsort(sort_keys)
        tied = tied[order]
        is_run_start = run_start_mask(sort_keys[order])
        ranks[tied] = np.maximum.accumulate(np.where(is_run_start, positions, 0))
        is_unresolved = ~(is_run_start & np.roll(is_run_start, -1)) & (
            suffix_lengths[tied] >= prefix_length
        )
        tied = tied[is_unresolved]
        positions = positions[is_unresolved]
        next_ranks = np.where(
            suffix_lengths[tied] > prefix_length,
            ranks.take(tied + prefix_length, mode="clip") + 1,
            0,
        )
        sort_keys = ranks[tied] << 32 | next_ranks
        prefix_length *= 2
    return ranks

"""Array-backed batches of texts, represented as bytes or as words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    outside,
    portions,
    concat_ranges,
)

SPACE = ord(" ")

# Translation tables that map each byte to its normalized form, or to a space if it is a delimiter.
_BYTES = [bytes([value]) for value in range(256)]
PRESERVE_CASE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWER_CASE = PRESERVE_CASE.lower()
NO_PUNCTUATION = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)
LETTERS = NO_PUNCTUATION.translate(bytes.maketrans(b"0123456789", b" " * 10))

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in one contiguous buffer (`symbols`) with offsets (`bounds`)."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.symbols.tobytes()
        return (data[start:end] for start, end in pairwise(self.bounds.tolist()))

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.symbols)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def portions(self, target_bytes: int) -> Iterator[Texts]:
        """Split the batch into consecutive sub-batches of about `target_bytes` bytes."""
        for start, end in pairwise(portions(self.bounds, target_bytes)):
            bounds = self.bounds[start : end + 1]
            yield Texts(self.symbols[bounds[0] : bounds[-1]], bounds - bounds[0])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each byte range as a separate text."""
        return Texts(
            self.symbols[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove the given byte ranges, which must be sorted, disjoint and each within one text."""
        removed = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(
            self.symbols[outside(starts, ends, len(self.symbols))],
            self.bounds - removed,
        )

    def terminated(self, terminator: int) -> Texts:
        """Append the `terminator` byte to each text."""
        symbols = np.insert(self.symbols, self.bounds[1:], terminator)
        return Texts(symbols, self.bounds + np.arange(len(self.bounds)))

    def numbers(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first 8 bytes of each range as a little-endian integer."""
        return self._numbers[starts] & _LOW_BYTES.take(lengths, mode="clip")

    @cached_property
    def _numbers(self) -> np.ndarray:
        padded = np.concatenate([self.symbols, np.zeros(16, np.uint8)])
        return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words. Mirrors `Texts`, with words in place of bytes."""

    letters: Texts
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, translation_table: bytes) -> Words:
        texts = texts.terminated(SPACE)
        letters = np.frombuffer(
            texts.symbols.tobytes().translate(translation_table), np.uint8
        )
        edges = np.flatnonzero(np.diff(letters != SPACE, prepend=False))
        starts = edges[::2].copy()
        bounds = np.searchsorted(starts, texts.bounds)
        return cls(Texts(letters, texts.bounds), starts, edges[1::2] - starts, bounds)

    @cached_property
    def symbols(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self.letters.numbers(self.starts, self.lengths))
        long_word_idx = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offset = 8 * concat_ranges(1, tail_counts)
        tail_chunks = self.letters.numbers(
            self.starts[word_idx] + offset, self.lengths[word_idx] - offset
        )
        tail_chunks += offset.view(np.uint64) * GOLDEN_RATIO_64
        np.add.at(hashes, word_idx, mix64(tail_chunks))
        return mix64(hashes + self.lengths.view(np.uint64))

    def distinct(self) -> tuple[Texts, np.ndarray]:
        """Dictionary-encode the words, returning the space-prefixed unique words and the indices."""
        encoded = self._spaced.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each non-empty word range as a space-separated text."""
        return self._spaced.slices(
            self._spaced.bounds[starts] + 1, self._spaced.bounds[ends]
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove sorted, disjoint word ranges and join each text's remaining words with spaces."""
        offsets = self._spaced.bounds
        remaining = Texts(self._spaced.symbols, offsets[self.bounds]).without(
            offsets[starts], offsets[ends]
        )
        leading_spaces = remaining.bounds[:-1][np.diff(remaining.bounds) > 0]
        return remaining.without(leading_spaces, leading_spaces + 1)

    @cached_property
    def _spaced(self) -> Texts:
        """Each word as a separate text, prefixed with one space."""
        letters = np.insert(self.letters.symbols, 0, SPACE)
        keep_mask = letters != SPACE
        keep_mask[self.starts] = True
        return Texts(letters[keep_mask], lengths_to_offsets(self.lengths + 1))

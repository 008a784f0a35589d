"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): sparse fingerprints covering all long matches."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import rolling_hashes, row_indices_at, run_start_mask
from tillhouse.llm.texts import Texts, Words

# Number of windows hashed per block, sized to fit the CPU cache regardless of text length.
_BLOCK_SIZE = 2**15


class Anchors(NamedTuple):
    """Selected n-grams. Each was selected by exactly the windows between its `start` and `end`."""

    row: np.ndarray
    fingerprint: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


def winnow(batch: Texts | Words, gram: int, window: int) -> Anchors:
    """Select the minimum-hash n-gram of length `gram` in each window of `window` bytes or words.

    The selection depends only on the window's content, so identical windows select the same n-gram
    at the same offset. Adjacent windows usually share an n-gram, which leaves about
    2 / (window - gram + 2) anchors per byte or word. Positions are relative to the batch start.
    """
    if not 0 < gram <= window:
        raise ValueError(f"a gram of {gram} does not fit a window of {window}")
    n_windows = len(batch.symbols) - window + 1
    blocks = [
        _select_block_anchors(
            batch.symbols[offset : offset + _BLOCK_SIZE + window - 1],
            offset,
            gram,
            window,
        )
        for offset in range(0, n_windows, _BLOCK_SIZE)
    ]
    candidates = np.concatenate([np.empty((3, 0), np.int64), *blocks], axis=1)
    first_window, position, fingerprint = candidates[:, run_start_mask(candidates[1])]

    # The windows slide over the whole batch, so drop those that cross a text boundary.
    row = row_indices_at(batch.bounds, position)
    start = np.maximum(first_window, batch.bounds[row])
    end = np.minimum(
        np.append(first_window, n_windows)[1:] + window - 1, batch.bounds[row + 1]
    )
    is_valid = end - start >= window
    return Anchors(
        row[is_valid],
        fingerprint[is_valid],
        position[is_valid],
        start[is_valid],
        end[is_valid],
    )


def _select_block_anchors(
    symbols: np.ndarray, offset: int, gram: int, window: int
) -> np.ndarray:
    """Return the first window, position and hash of each n-gram selected within one block."""
    hashes = rolling_hashes(symbols, gram).view(np.int64)
    # Pack the position into the low bits, so the minimum also gives the argmin (leftmost on ties).
    position_mask = 2 ** len(hashes).bit_length() - 1
    minima = hashes & ~position_mask | np.arange(len(hashes))
    covered, grams_per_window = 1, window - gram + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    first_window = np.flatnonzero(run_start_mask(minima))
    position = minima[first_window] & position_mask
    return np.stack([first_window + offset, position + offset, hashes[position]])

"""Forward-backward algorithm over all segmentations of words into vocabulary tokens."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.texts import Texts


class Vocabulary:
    """A trie of byte-level tokens. All 256 bytes must be tokens so any text can be segmented."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        transitions, terminal_nodes = {}, []
        for token in tokens:
            node = -1
            for byte in token:
                node = transitions.setdefault(256 * node + byte, len(transitions))
            terminal_nodes.append(node)
        self.size = len(tokens)
        self._branches = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions), -1)
        self._piece_at[terminal_nodes] = np.arange(len(tokens))

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Read a tiktoken file, which has a base64-encoded token and its rank on each line."""
        lines = Path(path).read_bytes().splitlines()
        return cls([token for line in lines if (token := b64decode(line.split()[0]))])

    def occurrences(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, indices into `starts`, token ids) for matches within `max_lengths`."""
        active = np.arange(len(starts))
        nodes = -1
        length = 0
        while len(active):
            keys = 256 * nodes + data[starts[active] + length].astype(np.int64)
            nodes = self._branches.get_indexer(keys)
            length = length + 1
            token_ids = np.where(nodes < 0, -1, self._piece_at[nodes])
            matches = np.flatnonzero(token_ids >= 0)
            yield length, active[matches], token_ids[matches]
            extendable = np.flatnonzero((nodes >= 0) & (max_lengths[active] > length))
            active = active[extendable]
            nodes = nodes[extendable]


class Lattice:
    """A segmentation lattice for a batch of non-empty words, with one edge per token match.

    A node is a (word, depth in bytes) pair. Nodes are ordered by depth, longest word first, so one
    step of the forward algorithm advances all words using contiguous nodes and edges.
    """

    def __init__(self, vocabulary: Vocabulary, words: Texts) -> None:
        lengths = np.diff(words.bounds)
        order = np.argsort(-lengths)
        level_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._levels = lengths_to_offsets(level_sizes)
        self._ends = np.empty_like(order)
        self._ends[order] = self._levels[lengths[order]] + np.arange(len(order))

        depths = offsets_to_row_indices(lengths_to_offsets(level_sizes[1:]))
        ranks = concat_ranges(0, level_sizes[1:])
        word_indices = order[ranks]
        nodes = self._levels[depths] + ranks
        matches = vocabulary.occurrences(
            words.symbols,
            words.bounds[word_indices] + depths,
            lengths[word_indices] - depths,
        )
        edges = [
            (
                nodes[indices],
                self._levels[depths[indices] + length] + ranks[indices],
                token_ids,
            )
            for length, indices, token_ids in matches
        ]
        sources, targets, edge_tokens = map(np.concatenate, zip(*edges, strict=True))
        edge_order = np.argsort(targets, kind="stable")
        self._source = sources[edge_order]
        self._target = targets[edge_order]
        self._piece = edge_tokens[edge_order]
        self._incoming = lengths_to_offsets(np.bincount(targets))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return self._forward(log_probabilities)[self._ends]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each token's expected count over all segmentations, given per-word `weights`."""
        forward = self._forward(log_probabilities)
        edge_scores = forward[self._source] + log_probabilities[self._piece]
        edge_counts = np.exp(edge_scores - forward[self._target])
        node_counts = np.zeros_like(forward)
        node_counts[self._ends] = weights
        for _, edges in reversed(self._steps()):
            edge_counts[edges] *= node_counts[self._target[edges]]
            np.add.at(node_counts, self._source[edges], edge_counts[edges])
        return np.bincount(self._piece, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full(self._levels[-1], -np.inf)
        forward[: self._levels[1]] = 0
        for nodes, edges in self._steps():
            edge_scores = (
                forward[self._source[edges]] + log_probabilities[self._piece[edges]]
            )
            # Log-sum-exp trick: factor out each node's maximum score to avoid underflow.
            np.maximum.at(forward, self._target[edges], edge_scores)
            scaled_probs = np.exp(edge_scores - forward[self._target[edges]])
            forward[nodes] += np.log(
                np.bincount(self._target[edges] - nodes.start, scaled_probs)
            )
        return forward

    def _steps(self) -> list[tuple[slice, slice]]:
        """Return slices of the nodes and their incoming edges at each depth, starting from 1."""
        return [
            (slice(start, end), slice(self._incoming[start], self._incoming[end]))
            for start, end in pairwise(self._levels[1:])
        ]

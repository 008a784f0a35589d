"""Compile regular expressions into a minimal deterministic finite automaton (DFA) over bytes.

Patterns may use characters, escapes, classes, `.`, groups, `|`, `?`, `*`, `+`, `{m}`, `{m,}` and
`{m,n}`. Within `(?i:...)`, ASCII letters match case-insensitively. Anchors, lookarounds,
backreferences and lazy quantifiers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR = 0xFF

_SINGLE_BYTE_PATTERN = (
    r"\[\^?(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\[dDsSwWtnrfv\W]|[^\\()\[|?*+{^$]"
)
_QUANTIFIER_PATTERN = r"[?*+]|\{\d+(?:,\d*)?\}"
_TOKEN_PATTERN = re.compile(
    rf"{_SINGLE_BYTE_PATTERN}|{_QUANTIFIER_PATTERN}|\((?:\?i?:)?|[|)]"
)
_QUANTIFIER_SHORTHANDS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}

_LANE_BYTES = 128


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. State 0 is the start state.

    Attributes:
        byte_classes: each byte's equivalence class, used as a column index into `transitions`.
        transitions: the next state, indexed by state and byte class.
        accepts: whether a state accepts a pattern, indexed by state and pattern.
    """

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def matching(cls, pattern: str) -> Automaton:
        """Build an anchored forward DFA that accepts at the end of each match."""
        return _minimise(_determinise(_NFA([pattern], backward=False), restart=False))

    @classmethod
    def finding_starts(cls, patterns: Sequence[str]) -> Automaton:
        """Build an unanchored reverse DFA that accepts at every byte where a match starts."""
        return _minimise(_determinise(_NFA(patterns, backward=True), restart=True))

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively in lockstep from the start state. Each
        lane's leading states are then recomputed until they converge, typically within a few bytes.
        """
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        classes = self.byte_classes[np.pad(data, (0, -len(data) % _LANE_BYTES))]
        lanes = classes.reshape(-1, _LANE_BYTES).T.copy()
        states = np.empty(lanes.shape, table.dtype)
        state = 0
        for step_states, step_classes in zip(states, lanes, strict=True):
            step_states[:] = state = table.take(state * num_classes + step_classes)
        states = states.T.ravel()[: len(data)]

        pending = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(pending):
            corrected = table.take(states[pending - 1] * num_classes + classes[pending])
            changed = (corrected != states[pending]) & (pending + 1 < len(data))
            states[pending] = corrected
            pending = pending[changed] + 1
        return states

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches that begin at `start`, shortest first."""
        transitions, accepting, dead_state = self._as_lists
        ends, state = [], 0
        for pos in range(start, len(data) + 1):
            if accepting[state]:
                ends.append(pos)
            if (
                pos == len(data)
                or (state := transitions[state][data[pos]]) == dead_state
            ):
                break
        return ends

    @cached_property
    def _as_lists(self) -> tuple[list[list[int]], list[bool], int]:
        transitions = self.transitions[:, self.byte_classes].tolist()
        return transitions, self.accepts.any(axis=1).tolist(), transitions[0][SEPARATOR]


class _NFA:
    """An NFA built from patterns using Thompson's construction. Node 0 is the start state.

    Each subexpression compiles to a fragment, represented by its entry and exit nodes.
    """

    def __init__(self, patterns: Sequence[str], backward: bool) -> None:
        self._backward = backward
        self._free_moves: list[list[int]] = [[]]
        self.byte_moves: dict[int, tuple[np.ndarray, int]] = {}
        self.finals: list[int] = []
        for pattern in patterns:
            self._tokens = [*_TOKEN_PATTERN.findall(pattern), ""]
            self._at = 0
            entry_node, final_node = self._choice(re.NOFLAG)
            if "".join(self._tokens[: self._at]) != pattern or not pattern.isascii():
                raise ValueError(f"unsupported syntax in the pattern {pattern!r}")
            self._free_moves[0].append(entry_node)
            self.finals.append(final_node)

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure, keeping only final nodes and nodes with byte transitions."""
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self._free_moves[node]
        return frozenset(
            node for node in visited if node in self.byte_moves or node in self.finals
        )

    def _node(self) -> int:
        self._free_moves.append([])
        return len(self._free_moves) - 1

    def _take(self, pattern: str) -> str:
        """Consume and return the next token if it matches `pattern`, or return an empty string."""
        token = self._tokens[self._at]
        if not re.fullmatch(pattern, token):
            return ""
        self._at += 1
        return token

    def _choice(self, flags: re.RegexFlag) -> tuple[int, int]:
        entry_node, exit_node = self._node(), self._node()
        while True:
            fragments = []
            while fragment := self._repeat(flags):
                fragments.append(fragment)
            branch_entry, branch_exit = self._chain(
                fragments[::-1] if self._backward else fragments
            )
            self._free_moves[entry_node].append(branch_entry)
            self._free_moves[branch_exit].append(exit_node)
            if not self._take(r"\|"):
                return entry_node, exit_node

    def _chain(self, fragments: Sequence[tuple[int, int]]) -> tuple[int, int]:
        entry_node = exit_node = self._node()
        for fragment_entry, fragment_exit in fragments:
            self._free_moves[exit_node].append(fragment_entry)
            exit_node = fragment_exit
        return entry_node, exit_node

    def _repeat(self, flags: re.RegexFlag) -> tuple[int, int] | None:
        atom_pos = self._at
        atom = self._atom(flags)
        if not atom or not (quantifier := self._take(_QUANTIFIER_PATTERN)):
            return atom
        counts = _QUANTIFIER_SHORTHANDS.get(quantifier, quantifier)[1:-1].split(",")
        min_count = int(counts[0])
        is_unbounded = not counts[-1]
        resume_pos = self._at

        copies, exit_node = [], self._node()
        for i in range(min_count + 1 if is_unbounded else int(counts[-1])):
            self._at = atom_pos
            copies.append(self._chain([self._atom(flags)]))
            if i >= min_count:
                self._free_moves[copies[-1][0]].append(exit_node)
        if is_unbounded:
            self._free_moves[copies[-1][1]].append(copies[-1][0])
        self._at = resume_pos
        return self._chain([*copies, (exit_node, exit_node)])

    def _atom(self, flags: re.RegexFlag) -> tuple[int, int] | None:
        if group_prefix := self._take(r"\(.*"):
            group = self._choice(re.IGNORECASE if "i" in group_prefix else flags)
            if not self._take(r"\)"):
                raise ValueError(
                    f"unsupported syntax in the pattern {''.join(self._tokens)!r}"
                )
            return group
        if token := self._take(_SINGLE_BYTE_PATTERN):
            entry_node, exit_node = self._node(), self._node()
            self.byte_moves[entry_node] = (_bytes_matching(token, flags), exit_node)
            return entry_node, exit_node
        return None


@lru_cache
def _bytes_matching(token: str, flags: re.RegexFlag) -> np.ndarray:
    matched_bytes = b"".join(re.findall(token.encode(), bytes(range(SEPARATOR)), flags))
    return np.isin(np.arange(256), list(matched_bytes))


def _group_equal_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group identical rows and return each group's first row index and each row's group id."""
    return np.unique(matrix, axis=0, return_index=True, return_inverse=True)[1:]


def _determinise(nfa: _NFA, restart: bool) -> Automaton:
    """Build a DFA by subset construction. With `restart`, a match may begin at any byte."""
    signatures = np.column_stack(
        [byte_mask for byte_mask, _ in nfa.byte_moves.values()]
    )
    representatives, byte_classes = _group_equal_rows(signatures)
    nfa_transitions = {
        node: (
            np.flatnonzero(byte_mask[representatives]).tolist(),
            nfa.closure([target]),
        )
        for node, (byte_mask, target) in nfa.byte_moves.items()
    }
    start = nfa.closure([0])
    subsets = [start]
    state_ids = {start: 0}
    transitions = []
    for subset in subsets:
        targets = [set(start) if restart else set() for _ in representatives]
        for node in subset & nfa_transitions.keys():
            classes, reachable = nfa_transitions[node]
            for byte_class in classes:
                targets[byte_class] |= reachable
        row = []
        for target in map(frozenset, targets):
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            row.append(state_ids[target])
        transitions.append(row)
    accepts = [
        [final_node in subset for final_node in nfa.finals] for subset in subsets
    ]
    return Automaton(
        byte_classes.astype(np.uint8), np.array(transitions), np.array(accepts)
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm, refining blocks until their states are equivalent."""
    signatures, num_blocks = automaton.accepts, 0
    while True:
        first_states, blocks = _group_equal_rows(signatures)
        if len(first_states) == num_blocks:
            break
        signatures = np.column_stack([blocks, blocks[automaton.transitions]])
        num_blocks = len(first_states)
    # Use each block's first state as its representative so the start state remains 0.
    representatives, state_ids = np.unique(first_states[blocks], return_inverse=True)
    transitions = state_ids[automaton.transitions[representatives]].astype(np.int32)
    return Automaton(
        automaton.byte_classes, transitions, automaton.accepts[representatives]
    )

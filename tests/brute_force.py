"""Brute-force reference implementations used to verify the Spark algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping

import numpy as np


def components(edges: Iterable[tuple]) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node: dict[Hashable, set] = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def page_rank(nodes: list, weights: Mapping[tuple, int]) -> dict:
    num_nodes = len(nodes)
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15) / num_nodes
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def absorption_probability(
    transition_counts: Mapping[tuple, int], start_state, absorbing_state, without=()
) -> float:
    """Return the probability that a Markov chain reaches `absorbing_state`.

    Iterates until the remaining probability mass is negligible. Paths that enter the state
    `without` are discarded.
    """
    outgoing_totals = defaultdict(int)
    for (source, _), count in transition_counts.items():
        outgoing_totals[source] += count
    absorbed_prob = 0.0
    state_probs = {start_state: 1.0}
    while sum(state_probs.values()) > 1e-15:
        next_probs = defaultdict(float)
        for (source, target), count in transition_counts.items():
            if target != without:
                next_probs[target] += (
                    state_probs.get(source, 0) * count / outgoing_totals[source]
                )
        absorbed_prob = absorbed_prob + next_probs[absorbing_state]
        state_probs = next_probs
    return absorbed_prob


def at_most_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def roc_auc(scores, labels) -> float:
    """Return the probability that a positive example outscores a negative one. Ties count as 0.5."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2

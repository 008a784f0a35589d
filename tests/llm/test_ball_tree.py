"""Test that ball tree search matches brute force and prunes candidates where possible."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import assert_same_rows
from tillhouse.llm.ball_tree import (
    BallTreeNode,
    BallTreeSearch,
    quantize,
    top_inner_products,
)
from tillhouse.runtime import create_local_dataframe


def vectors(spark, rows):
    """Create a vector DataFrame with an extra column named like one of the operator's columns."""
    schema = "vec_id long, vector array<long>, shard string"
    return create_local_dataframe(spark, [(*row, "extra") for row in rows], schema)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("shard_rows", "spread"), [(40, 2), (700, 2), (700, 10**8)])
def test_search_matches_brute_force(spark, shard_rows, spread):
    points = np.random.default_rng(6).integers(-spread, spread + 1, (1500, 4))
    points[::3] = points[0]
    rows = [
        *enumerate(points.tolist(), -20),
        (2000, []),
        (2020, [1, 1]),
        (2040, [0, 0, 0, 0]),
    ]
    invalid_rows = [
        (3000, None),
        (3020, [1, None, 1, 1]),
        (None, [9, 9, 9, 9]),
        (3040, [2**40] * 4),
    ]
    vectors_df = vectors(spark, [*rows, *invalid_rows, rows[1], (2020, [0, 5])])
    result = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, shard_rows
    )
    assert_same_rows(
        result, brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 5)
    )


def test_fewer_candidates_than_k(spark):
    vectors_df = vectors(spark, [(1, [1, 2]), (2, [-3, 1])])
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5), [(1, 1, 2, -1), (2, 1, 1, -1)]
    )
    assert top_inner_products(vectors_df, vectors(spark, []), 5).count() == 0


def test_quantize_floors_and_returns_null_for_invalid_values(spark):
    values = [0.5, -0.001, None, float("nan"), float("-inf"), 1e30]
    embeddings_df = create_local_dataframe(spark, [(values,)], "embedding array<float>")
    assert embeddings_df.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        *[None] * 4,
    ]


def test_search_prunes_using_clusters_and_score_lower_bounds():
    rng = np.random.default_rng(7)
    centroids = rng.integers(-200, 200, (32, 8))
    points = (
        centroids[rng.integers(32, size=16_000)] + rng.integers(-9, 9, (16_000, 8))
    ) * 1.0
    ids = np.arange(len(points))
    tree = BallTreeNode.around(ids, points)

    def count_inner_products(min_score):
        search = BallTreeSearch(ids[:100], points[:100], np.full(100, min_score), k=5)
        search.run(tree)
        return search.products

    assert 0 < count_inner_products(-(2**60)) < 0.4 * 100 * len(points)
    assert count_inner_products(10**7) == 0

"""Exact top-k maximum inner product search with a ball tree per shard (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    ifnull,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import flatten_list_array
from tillhouse.llm.tasks import Columns, map_groups
from tillhouse.operators.rows import top_per_group
from tillhouse.runtime import checkpoint, checkpoint_and_measure, union_by_name

_LEAF_ROWS = 256

_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max

# Relative tolerance added to upper bounds so they remain valid despite floating-point rounding.
_BOUND_TOLERANCE = 1e-9


def quantize(vector: Column | str, scale: int) -> Column:
    """Convert each component x to floor(scale * x) as a long, or null if non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, shard_rows: int = 2**14
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, excluding self-matches.

    Both inputs have an integer `vec_id` and an integer `vector`. Ties go to the smaller `vec_id`.
    Rows with a null id, vector or component are dropped, as are vectors whose squared norm does not
    fit in 62 bits. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically largest vector. If either input is empty, the result is empty.

    Candidates are hash-partitioned into shards and queries into blocks, so a task holds one of each
    at a time. Each query searches one shard first. Its kth score there becomes the initial pruning
    threshold for the other shards, which return only candidates that could still reach the top k.

    Args:
        shard_rows: approximate number of vectors per shard or block. Does not affect the result.

    Returns:
        Up to `k` rows per query: `query_id`, `rank` (1-based), `vec_id` and `score`.
    """
    candidates, num_shards = _partition_vectors(candidates, "shard", shard_rows)
    queries, num_blocks = _partition_vectors(queries, "block", shard_rows)
    initial_shard = col("block") % num_shards
    candidates = candidates.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )

    def search(query_df: DataFrame, shard_filter: Column) -> DataFrame:
        query_df = query_df.withColumn(
            "shard", explode(sequence(lit(0), lit(num_shards - 1)))
        )
        return map_groups(
            union_by_name([candidates, query_df]).filter(shard_filter),
            ["shard", "block"],
            partial(_search_shard, k),
            "query_id long, vec_id long, score long",
        )

    is_initial_shard = col("shard") == initial_shard
    initial_hits = checkpoint(
        search(queries.withColumn("floor", lit(_NO_SCORE)), is_initial_shard)
    )
    kth_scores = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    queries_with_threshold = queries.join(kth_scores, "vec_id", "left")
    remaining_hits = search(
        queries_with_threshold.withColumn("floor", ifnull("floor", lit(_NO_SCORE))),
        ~is_initial_shard,
    )
    top_k = top_per_group(
        union_by_name([initial_hits, remaining_hits]),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
        "rank",
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    vectors: DataFrame, partition_column: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with a hash partition id, and the partition count."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors, metrics = checkpoint_and_measure(
        vectors.filter(isnotnull("vec_id") & (squared_norm < 2.0**62))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(col("vector").cast("array<long>")).alias("vector")),
        rows=F.count("*"),
    )
    num_partitions = max(ceil(metrics["rows"] / partition_rows), 1)
    return (
        valid_vectors.withColumn(
            partition_column, pmod(xxhash64("vec_id"), lit(num_partitions))
        ),
        num_partitions,
    )


def _search_shard(k: int, cell: pa.RecordBatch) -> Iterator[Columns]:
    """Search one shard for one block of queries. Rows with a non-null `floor` are the queries."""
    is_query = cell["floor"].is_valid().to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return
    components, offsets = flatten_list_array(cell["vector"])
    lengths = np.diff(offsets)
    vectors = np.zeros((len(cell), lengths.max()), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = components.to_numpy()
    # Matrix multiplication is much faster in float64, and exact as long as no sum exceeds 2**53.
    if np.square(vectors, dtype=float).sum(axis=1).max() < 2**52:
        vectors = vectors.astype(float)

    ids = cell["vec_id"].to_numpy()
    search = BallTreeSearch(
        ids[is_query], vectors[is_query], cell["floor"].drop_null().to_numpy(), k
    )
    search.run(BallTreeNode.around(ids[~is_query], vectors[~is_query]))
    rows, ranks = np.nonzero(search.found)
    yield {
        "query_id": ids[is_query][rows],
        "vec_id": search.best_ids[rows, ranks],
        "score": search.best_scores[rows, ranks],
    }


@dataclass(frozen=True)
class BallTreeNode:
    """A ball tree node. Only leaf nodes store vectors."""

    centre: np.ndarray
    radius: float
    smallest_id: int
    children: tuple[BallTreeNode, ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def around(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTreeNode:
        """Build a tree by recursive median splits along the axis between two distant pivots."""
        centre = vectors.mean(axis=0)
        centred = vectors - centre
        distances = np.linalg.norm(centred, axis=1)
        if len(ids) <= _LEAF_ROWS:
            order = np.argsort(ids)
            return cls(
                centre,
                distances.max(),
                ids.min(),
                ids=ids[order],
                vectors=vectors[order],
            )
        pivot_a = centred[distances.argmax()]
        pivot_b = centred[np.linalg.norm(centred - pivot_a, axis=1).argmax()]
        halves = np.array_split(np.lexsort((ids, centred @ (pivot_a - pivot_b))), 2)
        children = tuple(cls.around(ids[half], vectors[half]) for half in halves)
        return cls(centre, distances.max(), ids.min(), children)


class BallTreeSearch:
    """Batched branch-and-bound search of a ball tree for a block of queries.

    Scores within a node are bounded above by q . centre + |q| * radius. Nodes are visited highest
    bound first, and pruned for each query whose current kth result they cannot beat.

    Attributes:
        best_ids, best_scores: each query's current top k, valid only where `found` is true.
        products: the number of inner products computed against stored vectors.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, thresholds: np.ndarray, k: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._norms = np.linalg.norm(vectors, axis=1)
        self.best_scores = np.repeat(thresholds[:, None], k, axis=1)
        self.best_ids = np.full((len(ids), k), _NO_ID)
        self.found = np.zeros((len(ids), k), bool)
        self.products = 0

    def run(self, root: BallTreeNode) -> None:
        frontier, tie_breaker = [], count()

        def enqueue(node: BallTreeNode, queries: np.ndarray) -> None:
            padded_radius = node.radius + _BOUND_TOLERANCE * (
                node.radius + np.linalg.norm(node.centre)
            )
            upper_bounds = (
                self._vectors[queries] @ node.centre
                + self._norms[queries] * padded_radius
            )
            upper_bounds = np.floor(np.minimum(upper_bounds, 2.0**62 * 1.5)).astype(
                np.int64
            )
            heapq.heappush(
                frontier,
                (-upper_bounds.max(), next(tie_breaker), node, queries, upper_bounds),
            )

        enqueue(root, np.arange(len(self._ids)))
        while frontier:
            _, _, node, queries, upper_bounds = heapq.heappop(frontier)
            queries = queries[
                self._would_enter(queries, upper_bounds[:, None], node.smallest_id)[
                    :, 0
                ]
            ]
            if not len(queries):
                continue
            for child in node.children:
                enqueue(child, queries)
            if not node.children:
                self._scan(node, queries)

    def _would_enter(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        kth_score = self.best_scores[queries, -1:]
        kth_id = self.best_ids[queries, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids <= kth_id))

    def _scan(self, leaf: BallTreeNode, queries: np.ndarray) -> None:
        scores = (self._vectors[queries] @ leaf.vectors.T).astype(np.int64)
        self.products += scores.size
        is_not_self = self._ids[queries, None] != leaf.ids
        qualifies = is_not_self & self._would_enter(queries, scores, leaf.ids)
        rows, columns = np.nonzero(qualifies)
        updated_queries = queries[qualifies.any(axis=1)]

        merged_queries = np.append(np.repeat(updated_queries, self._k), queries[rows])
        merged_scores = np.append(
            self.best_scores[updated_queries], scores[rows, columns]
        )
        merged_ids = np.append(self.best_ids[updated_queries], leaf.ids[columns])
        merged_found = np.append(self.found[updated_queries], np.ones(len(rows), bool))
        order = np.lexsort((~merged_found, merged_ids, -merged_scores, merged_queries))
        top_k = order[
            np.searchsorted(merged_queries[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        self.best_scores[updated_queries], self.best_ids[updated_queries] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
        self.found[updated_queries] = merged_found[top_k]

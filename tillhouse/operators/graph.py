"""Graph algorithms implemented as iterative joins, with a checkpoint after every pass."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    ifnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import lookup
from tillhouse.runtime import (
    RollingCheckpoint,
    checkpoint,
    checkpoint_and_measure,
    get_shuffle_partitions,
    union_by_name,
)

# PageRank broadcasts its (node ID, score) pairs if their total size across all iterations is within
# this limit. Every broadcast is first collected on the driver.
BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_SCORE = 16

_STEPS_PER_CHECKPOINT = 5

# Each iteration launches one task per partition, which is not worth the overhead for fewer links.
_LINKS_PER_TASK = 25_000

# An iteration that shuffles uses more tasks than cores only if each gets about this many links.
_LINKS_PER_SHUFFLE_TASK = 1_000_000

# Joins each node's score to its outgoing links.
_JoinToLinks = Callable[[DataFrame], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node that it is connected to.

    `edges` has two columns, the endpoints of an undirected edge. Self-loops are ignored.

    Alternates large-star and small-star steps until every component is a star around its smallest
    node (Kiveris et al., 2014). A path graph needs about log(length) iterations, and the neighbours
    of a high-degree node are never collected in a single task.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    node = col("node")
    neighbour = col("neighbour")
    smallest = col("smallest")
    checkpoint_edges = RollingCheckpoint()
    checkpoint_nodes = RollingCheckpoint()
    while True:
        oriented_edges = checkpoint_edges(
            oriented_edges.filter(node != neighbour).distinct()
        )
        reversed_edges = oriented_edges.select(
            neighbour.alias("node"), node.alias("neighbour")
        )
        nodes, stats = checkpoint_and_measure(
            union_by_name([oriented_edges, reversed_edges])
            .groupBy("node")
            .agg(
                least(node, F.min(neighbour)).alias("smallest"),
                F.count("*").alias("degree"),
            ),
            checkpoint_nodes,
            unsettled=count_if((smallest < node) & (col("degree") > 1)),
        )
        if not stats["unsettled"]:
            return nodes.select("node", smallest.alias("component"))

        # Connect each node's larger neighbours to its neighbourhood minimum (large-star), then do
        # the same for its smaller neighbours (small-star).
        large_star_edges = lookup(reversed_edges, nodes, "node", "inner").select(
            neighbour.alias("node"), smallest.alias("neighbour")
        )
        min_neighbours = large_star_edges.groupBy("node").agg(
            F.min(neighbour).alias("smallest")
        )
        small_star_edges = lookup(
            large_star_edges, min_neighbours, "node", "inner"
        ).select(neighbour.alias("node"), smallest)
        oriented_edges = union_by_name(
            [min_neighbours, small_star_edges]
        ).withColumnRenamed("smallest", "neighbour")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from (source, target, weight) edges.

    Scores sum to 1, and each has a relative error of at most `tolerance`. Restarts are uniform, as
    are transitions from dangling nodes (those without outgoing edges).

    Nodes get numeric IDs first, because every iteration joins and groups by them. The ID joins use
    sort-merge hints: Spark would otherwise broadcast nodes or edges based on their stored size,
    which is a fraction of their in-memory size.
    """
    node_ids = checkpoint(
        nodes.select("node", monotonically_increasing_id().alias("number"))
    )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    sources = out_weights.join(node_ids.toDF("source", "from").hint("merge"), "source")
    transitions = (
        lookup(edges, sources.hint("merge"), "source", "inner")
        .transform(
            lookup, node_ids.toDF("target", "to").hint("merge"), "target", "inner"
        )
        .select("from", "to", damping * col("weight") / col("total"))
        .toDF("node", "target", "share")
    )
    # A self-loop with a null share preserves each node and its previous score across iterations.
    self_loops = node_ids.select("number", "number").toDF("node", "target")
    scores = _compute_page_rank(
        union_by_name([transitions, self_loops]), damping, tolerance
    ).toDF("number", "score")
    return node_ids.join(scores.hint("merge"), "number").drop("number")


def _compute_page_rank(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute scores from links that each propagate a `share` of a `node`'s score to a `target`.

    Links are partitioned once and cached. If the scores of all iterations fit the broadcast limit,
    each iteration broadcasts them. Otherwise they are shuffled and stay on the executors.
    """
    is_node = isnull("share")
    links, stats = checkpoint_and_measure(
        links,
        links=F.count("*"),
        nodes=count_if(is_node),
        passed_on=zeroifnull(F.sum("share")),
    )
    initial_scores = links.filter(is_node).select("node", lit(1.0).alias("score"))
    if not stats["nodes"]:
        return initial_scores

    base_score = 1 - stats["passed_on"] / stats["nodes"]
    max_broadcasts = BROADCAST_BYTES // (stats["nodes"] * _BYTES_PER_SCORE)
    # The first iteration's L1 change is below 2 per node, and each later iteration damps it.
    if not _has_converged(
        2 * stats["nodes"] * damping**max_broadcasts, base_score, tolerance
    ):
        links, join_to_links = _partition_by_source(links, stats["links"])
    else:
        links, join_to_links = _partition_by_target(links, stats["links"])
    try:
        # Spark only knows the partitioning of a cached DataFrame once it is materialised.
        links.persist().count()
        return _iterate_until_converged(
            initial_scores, join_to_links, base_score, tolerance
        )
    finally:
        links.unpersist()


def _partition_by_target(
    links: DataFrame, count: int
) -> tuple[DataFrame, _JoinToLinks]:
    """Return links partitioned for shuffle-free aggregation, and a broadcast join function."""
    num_partitions = min(
        count // _LINKS_PER_TASK + 1, get_shuffle_partitions(links.sparkSession)
    )
    partitioned = links.repartition(num_partitions, "target")
    return partitioned, lambda scores: partitioned.join(broadcast(scores), "node")


def _partition_by_source(
    links: DataFrame, count: int
) -> tuple[DataFrame, _JoinToLinks]:
    """Return links partitioned and sorted by source, and a sort-merge join function for scores.

    The links of a high-degree node are salted, and its score is replicated to every salt bucket.
    """
    bucket_counts = links.groupBy("node").agg(
        ceil(F.count("*") / _LINKS_PER_TASK).alias("tiles")
    )
    skewed_nodes = checkpoint(bucket_counts.filter(col("tiles") > 1))
    num_buckets = ifnull("tiles", lit(1))
    num_cores = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(count // _LINKS_PER_TASK + 1, num_cores), count // _LINKS_PER_SHUFFLE_TASK
    )

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = lookup(df, skewed_nodes, "node").withColumn("tile", salt).drop("tiles")
        return salted.repartition(num_partitions, "node", "tile")

    partitioned = repartition_with_salt(
        links, pmod(xxhash64("target"), num_buckets)
    ).sortWithinPartitions("node", "tile")
    all_salts = explode(sequence(lit(0), num_buckets - 1))

    def join_to_links(scores: DataFrame) -> DataFrame:
        # Without the hint, Spark would broadcast the scores whenever it estimates them to be small.
        return partitioned.join(
            repartition_with_salt(scores, all_salts).hint("merge"), ["node", "tile"]
        )

    return partitioned, join_to_links


def _iterate_until_converged(
    scores: DataFrame, join_to_links: _JoinToLinks, base_score: float, tolerance: float
) -> DataFrame:
    """Propagate scores along the links until convergence, then normalise them to sum to 1.

    Up to a scale factor, the scores solve x = base_score + damping * P'x for any uniform base
    score. If an iteration changes no score by more than e * base_score, every score has a relative
    error of at most e. Iteration stops once this guarantees `tolerance` for even the smallest score.
    """
    score = col("score")
    delta = col("score") - col("before")
    checkpoint_scores = RollingCheckpoint()
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = (
                join_to_links(scores.select("node", "score"))
                .groupBy(col("target").alias("node"))
                .agg(
                    (base_score + zeroifnull(F.sum(score * col("share")))).alias(
                        "score"
                    ),
                    F.max(when(isnull("share"), score)).alias("before"),
                )
            )
        scores, stats = checkpoint_and_measure(
            scores,
            checkpoint_scores,
            total=F.sum(score),
            gain=avg(delta),
            largest_move=F.max(F.abs(delta)),
        )
        if _has_converged(stats["largest_move"], base_score, tolerance):
            return scores.select("node", (score / stats["total"]).alias("score"))
        # Adjust the base score to keep the total constant, which speeds up convergence.
        base_score -= stats["gain"]


def _has_converged(largest_move: float, base_score: float, tolerance: float) -> bool:
    # Normalising by the total can double the error, hence the margin.
    return largest_move <= base_score * tolerance / (2 + tolerance)

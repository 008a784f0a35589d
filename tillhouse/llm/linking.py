"""Build edges that connect similar members of each group without materialising all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.tasks import Columns, map_groups
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint_and_measure, union_by_name

# A member with more features than this counts as multiple rows when sizing tiles.
_FEATURES_PER_ROW = 512


class Similarity(Protocol):
    """A symmetric similarity predicate on two arrays of longs."""

    def holds(self, left: Column, right: Column) -> Column:
        """Evaluate the predicate for a single pair."""

    def matrix(self, left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        """Evaluate the predicate for every pair of left and right rows."""


def find_spanning_edges(
    members_df: DataFrame,
    features_df: DataFrame,
    similarity: Similarity,
    tile_rows: int,
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connectivity as all similar pairs in a group.

    Every member is first compared with its group's hub, which resolves a group of near duplicates
    in linear time regardless of its size. Only members that do not match the hub need comparing
    with the other members. These comparisons run in bounded-size tiles distributed across all
    tasks, and each tile pair emits a spanning forest instead of every matching pair.

    Args:
        members_df: one row per `group` and `node`, with the group's representative node as `hub`.
        features_df: each `node` with its `features`.
    """
    is_spoke = col("node") != col("hub")
    spokes_df = (
        members_df.filter(is_spoke)
        .select("node", "hub")
        .distinct()
        .join(features_df, "node")
    )
    compared_df, metrics = checkpoint_and_measure(
        lookup(
            spokes_df, features_df.toDF("hub", "hub_features"), "hub", "inner"
        ).select(
            "node",
            "hub",
            similarity.holds(col("features"), col("hub_features")).alias("linked"),
            ceil(size("features") / _FEATURES_PER_ROW).alias("room"),
        ),
        strays=count_if(~col("linked")),
    )
    hub_edges_df = compared_df.filter("linked").select(
        "node", col("hub").alias("other")
    )
    if not metrics["strays"]:
        return hub_edges_df
    tile_pairs_df = _assign_tile_pairs(
        members_df.join(compared_df, ["node", "hub"]), tile_rows
    )
    tile_edges_df = map_groups(
        tile_pairs_df.join(features_df, "node")
        .select("*", inline("meetings"))
        .drop("meetings"),
        ["group", "left", "right"],
        partial(_build_spanning_forest, similarity),
        "node long, other long",
    )
    return union_by_name([hub_edges_df, tile_edges_df])


def _assign_tile_pairs(spokes_df: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each non-hub member a `tile` and list the tile pairs it must be compared in.

    A group's first tiles hold the members that did not match the hub and are paired with every
    tile. The remaining tiles are already connected through the hub, so are never paired together.
    """
    is_linked, tile = col("linked"), col("tile")
    unlinked_tiles = col("stray_tiles")
    linked_tiles = col("linked_tiles")

    def count_tiles(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("room")).otherwise(0)) / tile_rows)

    unresolved_groups_df = (
        spokes_df.groupBy("group")
        .agg(
            count_tiles(~is_linked).alias("stray_tiles"),
            count_tiles(is_linked).alias("linked_tiles"),
            count("*").alias("spokes"),
        )
        .filter((unlinked_tiles > 0) & (col("spokes") > 1))
    )
    node_hash = xxhash64("node")
    tile_if_linked = when(is_linked, unlinked_tiles + pmod(node_hash, linked_tiles))
    paired_tiles = sequence(
        lit(0), unlinked_tiles + when(is_linked, 0).otherwise(linked_tiles) - 1
    )

    def make_tile_pair(other: Column) -> Column:
        return struct(
            least(tile, other).alias("left"), greatest(tile, other).alias("right")
        )

    return (
        lookup(spokes_df, unresolved_groups_df, "group", "inner")
        .withColumn("tile", tile_if_linked.otherwise(pmod(node_hash, unlinked_tiles)))
        .select(
            "group",
            "node",
            "tile",
            transform(paired_tiles, make_tile_pair).alias("meetings"),
        )
    )


def _build_spanning_forest(
    similarity: Similarity, meeting: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield edges from each non-root node in a tile pair to its connected component's root."""
    tiles = meeting["tile"].to_numpy()
    left, right = (
        np.flatnonzero(tiles == meeting[side][0].as_py()) for side in ("left", "right")
    )
    if len(tiles) < 2 or not len(left) or not len(right):
        return
    features = meeting["features"]
    rows, columns = np.nonzero(
        similarity.matrix(features.take(left), features.take(right))
    )
    roots = _find_component_roots(len(tiles), left[rows], right[columns])
    if len(non_roots := np.flatnonzero(roots != np.arange(len(roots)))):
        yield {
            "node": meeting["node"].take(non_roots),
            "other": meeting["node"].take(roots[non_roots]),
        }


def _find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while (is_unmerged := sources != targets).any():
        sources = sources[is_unmerged]
        targets = targets[is_unmerged]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        sources, targets = roots[sources], roots[targets]
    return roots

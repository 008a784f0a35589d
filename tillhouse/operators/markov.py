"""Removal effects for the states of a Markov chain."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_running_totals
from tillhouse.runtime import RollingCheckpoint, checkpoint_and_measure, union_by_name

# The matrix is stored in square blocks with this many states per side, half a megabyte each.
TILE_STATES = 256

_TILE_SCHEMA = "down long, across long, cells array<double>"


def compute_removal_effects(
    transitions: DataFrame,
    start_state: str,
    goal_state: str,
    max_block_size: int = TILE_STATES,
) -> DataFrame:
    """Compute the fraction of walks from `start_state` to `goal_state` that visit each `state`.

    `transitions` holds (source, target, count) from finite paths that begin at `start_state`, and
    should already be materialised. The removal effect is null if the goal is unreachable.

    All effects are derived from the fundamental matrix of expected visits, the inverse of I - P.
    Block Gauss-Jordan elimination computes it in one pass per `max_block_size` states, regardless
    of how long walks spend in cycles.
    """
    state_names = transitions.select(
        explode(array("source", "target")).alias("state")
    ).distinct()
    indexed_states = with_running_totals(state_names, [], ["state"], number=lit(1))
    states, stats = checkpoint_and_measure(
        indexed_states.withColumn("number", col("number") - 1),
        size=count("*"),
        start=F.max(when(col("state") == start_state, col("number"))),
        goal=F.max(when(col("state") == goal_state, col("number"))),
    )
    block_size = max(min(stats["size"], max_block_size), 1)
    num_blocks = ceil(stats["size"] / block_size)
    blocks = _subtract_from_identity(
        _compute_transition_probabilities(transitions, states), block_size, num_blocks
    )
    checkpoint_blocks = RollingCheckpoint()
    for pivot in range(num_blocks):
        blocks = checkpoint_blocks(
            _eliminate_pivot(blocks, pivot, block_size, num_blocks)
        )

    row = col("row")
    column = col("column")
    visits = col("col")
    from_start = row == lit(stats["start"])
    to_goal = column == lit(stats["goal"])
    entries = (
        blocks.select("down", "across", posexplode("cells"))
        .withColumn("row", col("down") * block_size + floor(col("pos") / block_size))
        .withColumn("column", col("across") * block_size + col("pos") % block_size)
        .filter(from_start | to_goal | (row == column))
    )
    state_index = col("number")
    start_to_state = F.max(when(from_start & (column == state_index), visits))
    state_to_goal = F.max(when(to_goal & (row == state_index), visits))
    self_visits = F.max(when(row == column, visits))
    start_to_goal = entries.filter(from_start & to_goal).select(visits).scalar()
    return (
        entries.withColumn("number", explode(array(row, column)))
        .groupBy("number")
        .agg((start_to_state / self_visits * state_to_goal).alias("through"))
        .join(states, "number")
        .select("state", try_divide("through", start_to_goal).alias("removal_effect"))
    )


def _compute_transition_probabilities(
    transitions: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute the probability (`chance`) of each transition from state index `row` to `column`."""
    totals = transitions.groupBy("source").agg(F.sum("count").alias("total"))
    sources = totals.join(states.toDF("source", "row"), "source")
    return (
        lookup(transitions, sources, "source", "inner")
        .transform(lookup, states.toDF("target", "column"), "target", "inner")
        .select("row", "column", (col("count") / col("total")).alias("chance"))
    )


def _subtract_from_identity(
    probabilities: DataFrame, block_size: int, num_blocks: int
) -> DataFrame:
    """Build I - P as `num_blocks` by `num_blocks` blocks, including those with no transitions."""

    def build_block(key: tuple, entries: pa.Table) -> pa.Table:
        block_row, block_col = (part.as_py() for part in key)
        row, column, probability = (
            entries[name].to_numpy() for name in ("row", "column", "chance")
        )
        cells = np.eye(block_size) * (block_row == block_col)
        np.subtract.at(cells, (row % block_size, column % block_size), probability)
        return pa.table(
            {"down": [block_row], "across": [block_col], "cells": [cells.ravel()]}
        )

    def to_block_index(index_col: str) -> Column:
        return floor(col(index_col) / block_size)

    placeholders = probabilities.sparkSession.range(num_blocks * num_blocks).select(
        (floor(col("id") / num_blocks) * block_size).alias("row"),
        (col("id") % num_blocks * block_size).alias("column"),
        lit(0.0).alias("chance"),
    )
    entries = union_by_name([probabilities, placeholders]).withColumns(
        {"down": to_block_index("row"), "across": to_block_index("column")}
    )
    return entries.groupBy("down", "across").applyInArrow(build_block, _TILE_SCHEMA)


def _eliminate_pivot(
    blocks: DataFrame, pivot: int, block_size: int, num_blocks: int
) -> DataFrame:
    """Run one step of in-place block Gauss-Jordan inversion. I - P needs no row swaps.

    Each block (i, j) is grouped with blocks (pivot, pivot), (i, pivot) and (pivot, j).
    """

    def update_block(key: tuple, group: pa.Table) -> pa.Table:
        block_row, block_col = (part.as_py() for part in key)
        indices = zip(
            group["down"].to_pylist(), group["across"].to_pylist(), strict=True
        )
        matrices = (
            cells.values.to_numpy().reshape(block_size, block_size)
            for cells in group["cells"]
        )
        block_map = dict(zip(indices, matrices, strict=True))
        rhs = np.eye(block_size) if block_col == pivot else block_map[pivot, block_col]
        cells = np.linalg.solve(block_map[pivot, pivot], rhs)
        if block_row != pivot:
            cells = (
                block_map[block_row, block_col] * (block_col != pivot)
                - block_map[block_row, pivot] @ cells
            )
        return pa.table(
            {"down": [block_row], "across": [block_col], "cells": [cells.ravel()]}
        )

    for axis in ("down", "across"):
        all_indices = sequence(lit(0).cast("long"), lit(num_blocks - 1))
        target_indices = when(col(axis) == pivot, all_indices).otherwise(array(axis))
        blocks = blocks.withColumn(f"to_{axis}", explode(target_indices))
    return blocks.groupBy("to_down", "to_across").applyInArrow(
        update_block, _TILE_SCHEMA
    )

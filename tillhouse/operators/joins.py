"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.runtime import checkpoint, get_shuffle_partitions

# Salt bucket size for many-to-many joins: roughly the maximum matches per row within one task.
TILE_ROWS = 500


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a lookup `table` with few rows per key.

    Spark broadcasts `table` if it is small enough. Otherwise both sides are shuffled, and adaptive
    query execution (AQE) splits the skewed partitions. AQE only does so when both sides come
    directly from a shuffle and no later step relies on the join's partitioning, so an aggregation
    on the same key before or after the join would prevent it. Adding a hash of the keys to the join
    condition leaves the result unchanged but gives the join its own partitioning, which AQE can
    split. The hash comes first because it also sorts faster than IDs with a common prefix.

    Args:
        how: inner, left, left_semi or left_anti.
        where: an additional join condition.
        nulls_match: compare join keys with null-safe equality.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_table_{key}" for key in keys}
    equal = equal_null if nulls_match else operator.eq
    # Equal values of different types, such as an int and a long, do not have equal hashes.
    hash_keys = [
        key for key in keys if rows.schema[key].dataType == table.schema[key].dataType
    ]
    conditions = (
        [F.hash(*hash_keys) == F.hash(*map(key_aliases.get, hash_keys))]
        if hash_keys
        else []
    )
    conditions += [equal(col(key), col(alias)) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def find_orphans(
    children: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None
) -> DataFrame:
    """Return child rows with no matching parent key. Rows with a null key count as orphans."""
    parent_keys = parents.select(col(parent_key or key).alias(key)).distinct()
    return lookup(children, parent_keys, key, "left_anti")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, size: str | None = None
) -> DataFrame:
    """Run a salted many-to-many inner join that spreads skewed keys across tasks.

    AQE cannot help here, because it sees a task's input size but not its output size. Instead, the
    right rows of a skewed key are hashed into salt buckets, and each left row is replicated to
    every bucket of its key.

    Args:
        size: a column on both sides giving an upper bound on right rows per key, to avoid a count.
    """
    if size is None:
        key_counts = right.groupBy(key).agg(count("*").alias("_size"))
        skewed_keys = checkpoint(key_counts.filter(col("_size") > TILE_ROWS))
        inputs_with_size = (
            lookup(df, skewed_keys, key).fillna({"_size": 1}) for df in (left, right)
        )
        return tiled_join(*inputs_with_size, key, "_size")

    num_buckets = ceil(col(size) / TILE_ROWS)
    # An explicit count stops AQE from coalescing partitions that are only small before the join.
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def repartition_with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.withColumn("_tile", salt)
            .drop(size)
            .repartition(num_partitions, key, "_tile")
        )

    replicated_left = repartition_with_salt(
        left, explode(sequence(lit(0), num_buckets - 1))
    )
    salted_right = repartition_with_salt(
        right, pmod(xxhash64(*right.columns), num_buckets)
    )
    return replicated_left.join(salted_right, [key, "_tile"]).drop("_tile")

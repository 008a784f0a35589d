"""Keyed upsert of changed rows into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, struct

from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    where: Column | None = None,
    unique_target: bool = False,
) -> DataFrame:
    """Return `target` with matched rows replaced by `changes` and unmatched changes inserted.

    Keys must be unique in `changes`. Duplicate keys in the target are preserved, and null keys
    never match. This avoids a full outer join, which Spark cannot broadcast, so when `changes` is
    small the target is scanned but not shuffled.

    Args:
        where: an additional match condition on columns named `target.NAME` and `source.NAME`.
        unique_target: assume that the target has no duplicate keys, which saves two joins.
    """
    if sorted(changes.dtypes) != sorted(target.dtypes):
        raise ValueError(
            f"changes have columns {changes.dtypes}, the target has {target.dtypes}"
        )
    keyed_target_df = target.select(*keys, struct(*target.columns).alias("target"))
    keyed_source_df = changes.select(*keys, struct(*target.columns).alias("source"))
    if unique_target:
        return (
            lookup(keyed_target_df, keyed_source_df, keys, "left_anti", where)
            .select("target.*")
            .unionByName(changes)
        )

    merged_row = coalesce("source", "target").alias("row")
    updated_df = (
        lookup(keyed_target_df, keyed_source_df, keys, "left", where)
        .select(merged_row)
        .select("row.*")
    )
    matched_keys_df = (
        lookup(keyed_target_df, keyed_source_df, keys, "left_semi", where)
        .select(*keys)
        .distinct()
    )
    return updated_df.unionByName(
        changes.join(matched_keys_df, list(keys), "left_anti")
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise on duplicate non-null keys, which would make an upsert ambiguous."""
    key_counts_df = (
        drop_rows_with_nulls(df, *keys).groupBy(*keys).agg(count("*").alias("_copies"))
    )
    duplicate_key = key_counts_df.filter(col("_copies") > 1).select(*keys).first()
    if duplicate_key is not None:
        raise ValueError(f"more than one change has the key {duplicate_key.asDict()}")

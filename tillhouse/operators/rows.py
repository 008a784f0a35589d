"""Row selection: null filtering, deduplication by key, and top-k per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct


def has_values(*columns: str) -> Column:
    """Check that all given columns are non-null. NaN and empty strings count as values."""
    return reduce(and_, map(isnotnull, columns))


def drop_rows_with_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(has_values(*columns)) if columns else df


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by`. Nulls sort lowest.

    Ties are broken by the greatest remaining values in column order, so the result is deterministic
    across reruns and task retries. Partial aggregation reduces hot keys before the shuffle.
    """
    return _one_per_key(df, keys, order_by, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_per_key`, but keep the row that sorts lowest for each key."""
    return _one_per_key(df, keys, order_by, F.min)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *tie_breakers)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so large groups are not fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

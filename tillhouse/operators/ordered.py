"""Window operations for skewed keys that may have too many rows for one task.

A standard window sends all rows of a key to the same task. These operators split each key's ordered
rows into slices, process the slices in parallel, and exchange only a row or two between them. The
slices are Spark range partitions, so they stay balanced even when a burst or a stuck clock gives
all rows of a key the same timestamp. Duplicates always share a slice, so callers deduplicate first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.functions.dates import is_within_duration
from tillhouse.runtime import checkpoint, union_by_name

Aggregate = Callable[[str], Column]


def with_lead_within(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add `next_VALUE` from the key's next row if that row is within `max_gap`, otherwise null.

    The first `order_by` column must be the timestamp.
    """

    def build_lead(window: WindowSpec) -> dict[str, Column]:
        is_within_gap = is_within_duration(
            order_by[0], lead(order_by[0]).over(window), max_gap
        )
        return {f"next_{value_col}": when(is_within_gap, lead(value_col).over(window))}

    return _with_adjacent_values(rows, key, order_by, build_lead)


def with_lag_and_lead(
    rows: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `previous_VALUE` and `next_VALUE` from the key's adjacent rows, regardless of the gap."""

    def build_lag_and_lead(window: WindowSpec) -> dict[str, Column]:
        return {
            f"previous_{value_col}": lag(value_col).over(window),
            f"next_{value_col}": lead(value_col).over(window),
        }

    return _with_adjacent_values(rows, key, order_by, build_lag_and_lead)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_by: Column,
    aggregates: Mapping[str, Aggregate],
    num_slices: int | None = None,
) -> DataFrame:
    """Replace each named column with its running aggregate per key, including the current row.

    Args:
        slice_by: a number that is non-decreasing along `order_by`. One task processes a summary row
            for every slice of a key, so there should be thousands of slices rather than billions.
        aggregates: functions that can merge their own partial results, such as sum, min and max.
        num_slices: if set, `slice_by` must be an int in [0, num_slices). Each slice then gets its
            own partition, avoiding the uneven distribution of hash partitioning.
    """
    agg_exprs = {name: aggregate(name) for name, aggregate in aggregates.items()}
    sliced = rows.withColumn("_slice", slice_by)
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(prefix_window) for name, expr in agg_exprs.items()}
        )
        .withColumn("_carried", lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = union_by_name([sliced, prefix_aggregates])
    if num_slices is not None:
        combined = combined.repartitionById(num_slices, "_slice")
    return (
        combined.withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(isnull("_carried"))
        .drop("_carried", "_slice")
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **exprs: Column,
) -> DataFrame:
    """Add a running sum of each expression, for any sort order and any number of rows per key.

    Summing a literal 1 produces row numbers.
    """
    partitioned = _assign_range_partitions(rows.withColumns(exprs), *keys, *order_by)
    aggregates = dict.fromkeys(exprs, F.sum)
    return with_running_aggregates(
        partitioned, keys, order_by, col("_range"), aggregates
    ).drop("_range")


def as_of_join(
    rows: DataFrame,
    records: DataFrame,
    key: str,
    row_time_col: str,
    record_time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Left-join each row to the latest record with the same key at or before the row's timestamp.

    Timestamp ties resolve to the record with the smallest values. Rows and records are unioned into
    one timeline instead of being joined, which avoids a many-to-many row explosion.

    Args:
        forward: match the earliest record at or after the row's timestamp instead.
    """

    def to_sort_key(time_col: str) -> Column:
        return unix_micros(time_col) * (-1 if forward else 1)

    value_cols = [name for name in records.columns if name != key]
    sortable_record = struct(
        (-to_sort_key(record_time_col)).alias("_distance"), *value_cols
    )
    timeline = union_by_name(
        [
            records.select(
                key,
                to_sort_key(record_time_col).alias("_at"),
                sortable_record.alias("_record"),
            ),
            rows.withColumns({"_at": to_sort_key(row_time_col), "_is_row": lit(True)}),
        ]
    )
    # Records sort before rows with the same timestamp. The hash lets ties span range partitions.
    order_by = ["_at", "_is_row"]
    partitioned = _assign_range_partitions(
        timeline, key, *order_by, xxhash64(*timeline.columns)
    )
    filled = with_running_aggregates(
        partitioned, [key], order_by, col("_range"), {"_record": F.min}
    )
    return filled.filter("_is_row").select(
        *rows.columns, *(f"_record.{name}" for name in value_cols)
    )


def _assign_range_partitions(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows and add the partition ID as `_range`.

    Spark resamples the range boundaries for every query, so the IDs are checkpointed before use.
    """
    partitioned = rows.repartitionByRange(*order_by)
    return checkpoint(partitioned.withColumn("_range", spark_partition_id()))


def _with_adjacent_values(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add the window columns from `build_columns`, which may lag or lead by at most one row.

    When a key spans range partitions, its boundary rows are temporarily copied to adjacent ones.
    """
    partitioned = _assign_range_partitions(rows, key, *order_by)
    row = struct(*rows.columns)
    sort_key = struct(key, *order_by)
    boundary_window = Window.partitionBy(key).orderBy("_range", *order_by)
    adjacent_ranges = array(
        lag("_range").over(boundary_window), lead("_range").over(boundary_window)
    )
    boundary_rows = (
        partitioned.groupBy("_range")
        .agg(array(min_by(row, sort_key), max_by(row, sort_key)).alias("_edges"))
        .select("_range", inline("_edges"))
        .withColumn("_beside", adjacent_ranges)
        .withColumn("_host", explode("_beside"))
        .filter(col("_host") != col("_range"))
        .select(
            *rows.columns, col("_host").alias("_range"), lit(True).alias("_is_guest")
        )
    )
    return (
        union_by_name([partitioned, boundary_rows])
        .withColumns(
            build_columns(Window.partitionBy(key, "_range").orderBy(*order_by))
        )
        .filter(isnull("_is_guest"))
        .drop("_range", "_is_guest")
    )

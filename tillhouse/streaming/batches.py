"""Helpers for processing a stream's available data in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, isnotnull, lit, log2, signum, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import to_micros
from tillhouse.runtime import union_by_name
from tillhouse.sources.warehouse import WriteProgress, Warehouse

ApplyBatch = Callable[[DataFrame, WriteProgress], object]

# Limits on the size of a batch's range filter. Fewer ranges are wider, so no values are missed.
_BUCKETS_PER_DOUBLING = 128
_MAX_RANGES = 16


def start_catch_up_query(
    stream: DataFrame, warehouse: Warehouse, name: str, apply_batch: ApplyBatch
) -> StreamingQuery:
    """Start a query that processes all data that has arrived since the named stream last ran.

    Spark checkpoints the offsets in the warehouse and replays the last batch if it was interrupted.
    `apply_batch` passes the `WriteProgress` to its writes to make them idempotent.
    """
    return (
        stream.writeStream.foreachBatch(
            lambda batch, number: apply_batch(batch, WriteProgress(name, number))
        )
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
    )


def await_query(query: StreamingQuery) -> None:
    """Wait for the query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def catch_up(
    stream: DataFrame, warehouse: Warehouse, name: str, apply_batch: ApplyBatch
) -> None:
    await_query(start_catch_up_query(stream, warehouse, name, apply_batch))


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, one struct column each, so they share a checkpoint and advance together."""
    return union_by_name(
        df.select(struct("*").alias(name)) for name, df in streams.items()
    )


def part(batch: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a micro-batch of `union_streams`."""
    return batch.filter(isnotnull(name)).select(f"{name}.*")


def value_range(batch: DataFrame, number: Column | str) -> tuple[int, int]:
    """Return an integer column's min and max, or an empty range if it has no non-null values."""
    low, high = batch.agg(F.min(number), F.max(number)).first()
    return (0, -1) if low is None else (low, high)


def value_ranges(batch: DataFrame, number: Column) -> list[tuple[int, int]]:
    """Return a few ranges that cover an integer column's values, split at the largest gaps.

    As filter literals, they enable data skipping for stored rows that the batch cannot affect. A
    very late row adds its own narrow range instead of widening one to the full history.
    """
    values = batch.select(number.alias("value")).filter(isnotnull("value"))
    origin = values.first()
    if origin is None:
        return []
    # Bucket by log distance from an arbitrary value. This keeps the bucket count low however widely
    # the values are spread, without a second scan of the batch to measure the spread.
    distance = col("value").cast("double") - origin.value
    bucket = floor(signum(distance) * log2(F.abs(distance) + 1) * _BUCKETS_PER_DOUBLING)
    bucket_bounds = values.groupBy(bucket).agg(F.min("value"), F.max("value"))
    ranges = sorted(row[1:] for row in bucket_bounds.collect())
    gaps = {i: ranges[i][0] - ranges[i - 1][1] - 1 for i in range(1, len(ranges))}
    split_indices = nlargest(_MAX_RANGES - 1, filter(gaps.get, gaps), key=gaps.get)
    boundaries = sorted({0, *split_indices, len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def overlaps_time_ranges(
    start: str, end: str, ranges: list[tuple[int, int]], margin: timedelta
) -> Column:
    """Check whether an interval is within `margin` of any of the epoch-microsecond `ranges`."""
    return any_of(
        expr(
            f"{end} >= timestamp_micros({low - to_micros(margin)})"
            f" AND {start} <= timestamp_micros({high + to_micros(margin)})"
        )
        for low, high in ranges
    )

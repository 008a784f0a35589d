"""Replay stored bronze rows as streams to run a streaming job against historical loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, unix_micros

from tillhouse.entities import INGESTED_AT
from tillhouse.runtime import run_concurrently, new_scratch_folder, union_by_name
from tillhouse.sources.folders import HadoopFolder
from tillhouse.streaming.batches import value_range

DEFAULT_BATCHES = 3


def replay(
    tables: Sequence[DataFrame],
    run_job: Callable[..., DataFrame],
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the tables as file streams in ingestion order, and return `run_job`'s last result.

    The ingestion time range is split into equal intervals shared by all tables, so the rows of a
    load always arrive together. `run_job` is called with the streams after each interval, so the
    job stops and restarts from its checkpoint between batches.
    """
    if batches < 1:
        raise ValueError("a replay needs at least one batch")
    spark = tables[0].sparkSession
    root = new_scratch_folder(spark, "replay")
    ingested_micros = unix_micros(INGESTED_AT)
    min_micros, max_micros = value_range(
        union_by_name(df.select(INGESTED_AT) for df in tables), ingested_micros
    )
    interval_micros = max(max_micros - min_micros, 0) // batches + 1

    def stage_stream(name: str, df: DataFrame) -> DataFrame:
        batched_df = df.withColumn(
            "delivery", floor((ingested_micros - min_micros) / interval_micros)
        )
        batched_df.write.partitionBy("delivery").parquet(f"{root}/waiting/{name}")
        HadoopFolder(spark, f"{root}/arrived/{name}").create()
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        return reader.parquet(f"{root}/arrived/{name}")

    sources = {f"table-{index}": df for index, df in enumerate(tables)}
    streams = run_concurrently(
        spark, {name: partial(stage_stream, name, sources[name]) for name in sources}
    )
    folder = HadoopFolder(spark, root)
    for batch_index in range(batches):
        for name in streams:
            staged_path = f"waiting/{name}/delivery={batch_index}"
            if folder.holds(staged_path):
                folder.rename(staged_path, f"arrived/{name}/{batch_index}")
        result = run_job(*streams.values())
    return result

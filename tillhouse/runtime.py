"""Spark session setup and helpers for checkpointing, partitioning and concurrent execution."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.folders import HadoopFolder

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Pack more small input files into each task, so loads also write fewer, larger bronze files.
    "spark.sql.files.openCostInBytes": "512k",
    # By default, listing a batch runs one task per file, which is slower than reading small files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Unlike the default INT96, this encoding has statistics that let time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column operation adds seconds of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` on shared storage so the result survives executor loss.

    Writes Parquet instead of using `DataFrame.checkpoint`, so downstream steps benefit from column
    pruning and Spark has accurate size statistics when choosing a join strategy.
    """
    return _materialize_as_parquet(
        rows, new_scratch_folder(rows.sparkSession, "checkpoint")
    )


class RollingCheckpoint:
    """A `checkpoint` for iterative jobs that retains only the most recent result.

    Each iteration may read the previous one's result. Older DataFrames are no longer readable.
    """

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        folder = new_scratch_folder(rows.sparkSession, "pass")
        checkpointed = _materialize_as_parquet(rows, folder)
        previous_folder, self._own_folder = self._own_folder, folder
        if previous_folder:
            sc = rows.sparkSession.sparkContext
            path = sc._jvm.org.apache.hadoop.fs.Path(previous_folder)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
        return checkpointed


def _materialize_as_parquet(rows: DataFrame, output_dir: str) -> DataFrame:
    rows.write.parquet(output_dir, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def checkpoint_and_measure(
    rows: DataFrame,
    checkpoint_fn: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` with `checkpoint_fn` and compute aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return checkpoint_fn(observed), observation.get


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast join threshold. Reads no data."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def spread(rows: DataFrame, unless_balanced: bool = False) -> DataFrame:
    """Repartition a scan across all cores before expensive work, if it could leave cores idle.

    A scan with more partitions than cores is returned unchanged, so only small inputs are shuffled.

    Args:
        unless_balanced: also skip the shuffle if it would not at least halve the largest task.
            This is estimated from file sizes, so it suits scans that filter out few rows.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if num_partitions > num_cores:
        return rows
    # A large file may be a single row group, which one task reads regardless of file splits.
    if (
        unless_balanced
        and 2 * num_partitions > num_cores
        and _largest_file_share(rows) < 2 / num_cores
    ):
        return rows
    return rows.repartition(num_cores)


def _largest_file_share(rows: DataFrame) -> float:
    """Return the size of the largest input file as a fraction of the total input size."""
    files = [posixpath.split(unquote(uri)) for uri in rows.inputFiles()]
    folders = {folder for folder, _ in files}
    listings = {
        folder: HadoopFolder(rows.sparkSession, folder).sizes() for folder in folders
    }
    sizes = [listings[folder][name] for folder, name in files]
    return max(sizes) / sum(sizes) if any(sizes) else 1


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

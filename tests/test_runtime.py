"""Test checkpointing, repartitioning and concurrent execution of independent actions."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tillhouse.runtime import (
    RollingCheckpoint,
    checkpoint,
    checkpoint_and_measure,
    run_concurrently,
    get_shared_folder,
    spread,
)
from tillhouse.sources.folders import HadoopFolder


def test_checkpoint_writes_to_configured_directory(spark):
    checkpointed_df, metrics = checkpoint_and_measure(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10} and checkpointed_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in checkpointed_df.inputFiles()
    )


def test_rolling_checkpoint_keeps_only_input_and_latest_iteration(spark):
    initial_df = df = checkpoint(spark.range(1))
    checkpoint_dir = HadoopFolder(spark, get_shared_folder(spark))
    rolling_checkpoint = RollingCheckpoint()
    names_before = set(checkpoint_dir.names())
    for _ in range(3):
        df = rolling_checkpoint(df.withColumn("id", col("id") + 1))
    assert (initial_df.first().id, df.first().id) == (0, 3)
    assert len(set(checkpoint_dir.names()) ^ names_before) == 1


def test_failed_iteration_preserves_previous_checkpoint(spark):
    rolling_checkpoint = RollingCheckpoint()
    df = rolling_checkpoint(spark.range(3))
    with pytest.raises(Exception, match="broken pass"):
        rolling_checkpoint(
            df.select(raise_error("broken pass").cast("long").alias("id"))
        )
    assert df.count() == 3


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_spread_repartitions_only_underpartitioned_input(spark):
    num_cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == num_cores
    partitioned_df = spark.range(0, 100, 1, num_cores + 1)
    assert spread(partitioned_df) is partitioned_df


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    finished = []

    def slow_action():
        time.sleep(0.2)
        finished.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"failing": lambda: 1 / 0, "slow": slow_action})
    assert finished == ["slow"]

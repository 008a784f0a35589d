"""Tests that table writes are atomic, safe to retry and limited to affected partitions."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, floor, lit, raise_error

from tests.support import assert_same_rows
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.folders import HadoopFolder
from tillhouse.sources.warehouse import WriteProgress, Table
from tillhouse.streaming.batches import catch_up
from tillhouse.streaming.live import read_table_stream

SCHEMA = "key long, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


def test_append_keeps_and_replace_drops_existing_rows(warehouse, rows):
    assert warehouse.table("t").append(rows((1, "a"), (1, "a"))) == 2
    assert warehouse.table("t").append(rows((2, None)).select("value", "key")) == 1
    assert_same_rows(warehouse.read("t"), [(1, "a"), (1, "a"), (2, None)])
    assert_same_rows(warehouse.table("t").read(since=1), [(2, None)])

    assert_same_rows(
        warehouse.publish("t", warehouse.read("t").filter("key = 2")), [(2, None)]
    )
    assert warehouse.table("t").version == 3


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    assert warehouse.table("t", SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")


def test_append_and_upsert_reject_extra_columns(warehouse, rows):
    table = warehouse.table("t")
    table.append(rows((1, "a")))
    extra_column_df = rows((2, "b")).withColumn("extra", lit(1))
    with pytest.raises(ValueError, match="extra"):
        table.append(extra_column_df)
    with pytest.raises(ValueError, match="extra"):
        table.upsert(extra_column_df, ["key"])


def test_failed_write_leaves_table_unchanged(spark, warehouse, rows):
    table = warehouse.table("t")
    table.replace(rows((1, "a"), (2, "b")))
    failing_df = (
        spark.range(4)
        .toDF("key")
        .withColumn("value", raise_error("lost").cast("string"))
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.upsert(failing_df, ["key"])
    assert_same_rows(warehouse.read("t"), [(1, "a"), (2, "b")])

    table.upsert(rows((2, "c")), ["key"])
    assert_same_rows(warehouse.read("t"), [(1, "a"), (2, "c")])


def test_retried_append_is_idempotent(warehouse, rows):
    for progress in (
        WriteProgress("a", 0),
        WriteProgress("b", 0),
        WriteProgress("a", 0),
        WriteProgress("a", 1),
    ):
        batch = rows((progress.position, progress.writer))
        assert warehouse.table("t").append(batch, progress) == 1
    assert_same_rows(warehouse.read("t"), [(0, "a"), (0, "b"), (1, "a")])


def test_rewrite_fails_on_concurrent_commit(warehouse, rows):
    warehouse.table("t").replace(rows((1, "a")))

    def append_concurrently(df):
        warehouse.table("t").append(rows((2, "b")))
        return df

    with pytest.raises(FileExistsError):
        warehouse.table("t").rewrite(lambda df: df, append_concurrently)
    assert_same_rows(warehouse.read("t"), [(1, "a"), (2, "b")])


def test_upsert_creates_table_merges_changes_and_keeps_unmatched_rows(warehouse, rows):
    table = warehouse.table("t")
    table.upsert(rows((1, "a"), (2, "b"), (None, "x")), ["key"])
    table.append(rows((2, "b2")))
    table.upsert(rows((2, None), (3, "c"), (None, "y")), ["key"])
    expected = [(1, "a"), (2, None), (2, None), (3, "c"), (None, "x"), (None, "y")]
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize("unique_target", [False, True])
def test_upsert_condition_restricts_matches(warehouse, rows, unique_target):
    table = warehouse.table("t")
    table.replace(rows((1, "a"), (2, "b"), (3, None)))
    match_condition = expr("upper(target.value) = source.value")
    changes = rows((1, "A"), (2, "C"), (3, "D"))
    table.upsert(changes, ["key"], where=match_condition, unique_target=unique_target)
    assert_same_rows(table.read(), [(1, "A"), (2, "b"), (2, "C"), (3, None), (3, "D")])


def test_upsert_rejects_duplicate_source_keys(warehouse, rows):
    with pytest.raises(ValueError, match="'key': 1"):
        warehouse.table("t").upsert(rows((1, "a"), (1, "b")), ["key"])


def test_upsert_rewrites_only_affected_partitions(spark, warehouse, rows):
    table = warehouse.table("with space")
    key_bucket = floor(col("key") / 10)
    initial_df = spark.range(400).selectExpr("id AS key", "'' AS value")
    table.upsert(initial_df, ["key"], partition_by=key_bucket)
    old_paths = set(table.paths)

    table.upsert(
        rows((5, "new"), (25, "new"), (-1, "new")), ["key"], partition_by=key_bucket
    )

    assert (len(old_paths), len(old_paths & set(table.paths))) == (40, 38)
    expected = [(key, "new" if key in (5, 25, -1) else "") for key in range(-1, 400)]
    assert_same_rows(table.read(), expected)


def test_upsert_and_delete_can_empty_a_partition(warehouse, rows):
    table = warehouse.table("t")
    partition_col = col("value")
    table.upsert(
        rows((1, ""), (2, None), (3, "a/b=c")), ["key"], partition_by=partition_col
    )
    table.upsert(rows((3, "")), ["key"], partition_by=partition_col)
    assert_same_rows(table.read(), [(1, ""), (2, None), (3, "")])
    table.delete(table.read().select("key"), partition_by=partition_col)
    assert table.read().count() == 0


def test_stream_reads_each_append_exactly_once_despite_compaction(warehouse, rows):
    table = warehouse.table("t")
    sink = warehouse.table("copy")
    for row in [(1, "a"), (2, "b")]:
        table.append(rows(row))
        table.replace(table.read())
        catch_up(read_table_stream(table, "copy"), warehouse, "copy", sink.append)
    assert_same_rows(sink.read(), [(1, "a"), (2, "b")])


def test_stream_reads_adopted_files_and_skips_uncommitted_append(
    warehouse, rows, monkeypatch
):
    original, table, sink = map(warehouse.table, ("original", "t", "copy"))
    original.replace(rows((1, "a")))
    table.adopt(original.paths, original.schema)
    catch_up(read_table_stream(table, "copy"), warehouse, "copy", sink.append)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "_switch")
        table.append(rows((2, "b")))
    table.append(rows((2, "b")))
    catch_up(read_table_stream(table, "copy"), warehouse, "copy", sink.append)
    assert_same_rows(sink.read(), [(1, "a"), (2, "b")])
    assert warehouse.table_names() == ["copy", "original", "t"]


def test_folder_add_does_not_overwrite_existing_file(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.add("a.json", {"é": 1})
    with pytest.raises(FileExistsError):
        folder.add("a.json", {})
    assert folder.read("a.json") == {"é": 1}

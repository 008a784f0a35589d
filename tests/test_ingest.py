"""Tests for ingesting landing files into bronze. All malformed files are synthetic test data."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import json
import os

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    at,
    make_landing_row,
    read_rows,
    to_sorted_tuples,
    write_input_tables,
)
from tillhouse.bronze.compaction import bronze_reload_compaction
from tillhouse.bronze.evolution import bronze_schema_evolution
from tillhouse.bronze.ingest import (
    bronze_batch_ingest,
    load_all_files,
    load_new_files,
    next_load_time,
    products_csv_ingest,
)
from tillhouse.bronze.inspection import landing_corrupt_quarantine
from tillhouse.entities import CLICKSTREAM, ORDER_LINES, ORDERS, PRODUCTS, Entity
from tillhouse.sources.archive import archive_files, restore_files
from tillhouse.sources.landing import LandingSource, read_landing
from tillhouse.sources.shop import ShopData

SOURCE = LandingSource.of(ORDERS)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone"


def write_landing_file(landing, path, text):
    (landing / path).parent.mkdir(parents=True, exist_ok=True)
    (landing / path).write_bytes(text.encode())


def test_batch_load_appends_all_files_with_ingestion_metadata(warehouse, landing):
    write_landing_file(
        landing, "orders/a.json", '[{"order_id": "1"}, {"order_id": "1"}]'
    )
    write_landing_file(
        landing,
        "orders/2026/b+ é.jsonl",
        '{"order_id": "2"}\r\n\r\n{"order_id": \r\n{}',
    )
    write_landing_file(landing, "orders/notes.txt", '{"order_id": "3"}')
    load_times = [at("2026-04-01"), at("2026-04-02")]
    assert [
        load_all_files(warehouse, str(landing), SOURCE, load_time)
        for load_time in load_times
    ] == [4, 4]

    bronze_df = warehouse.read("bronze_orders")
    assert bronze_df.schema == ORDERS.bronze_schema
    records = [("1", "orders/a.json")] * 2
    records += [(key, "orders/2026/b+ é.jsonl") for key in ("2", None)]
    expected = [(*record, load_time) for record in records for load_time in load_times]
    assert_same_rows(
        bronze_df.select("order_id", "_source_file", "_ingested_at"), expected
    )


def test_incremental_load_ingests_each_file_once(warehouse, landing):
    counts = [load_new_files(warehouse, str(landing), SOURCE)]
    for path in ("orders/a.jsonl", "orders/b.json", "orders/a.jsonl"):
        write_landing_file(landing, path, '{"order_id": "1"}')
        counts.append(load_new_files(warehouse, str(landing), SOURCE))
    assert counts == [0, 1, 1, 0]
    assert warehouse.read("bronze_orders").count() == 2


def test_reordering_formats_does_not_reload_files(warehouse, landing):
    write_landing_file(landing, "orders/a.json", "{}")
    sources = [SOURCE, LandingSource.of(ORDERS, SOURCE.formats[::-1])]
    assert [load_new_files(warehouse, str(landing), source) for source in sources] == [
        1,
        0,
    ]


def test_compressed_files_are_loaded_and_archived(spark, warehouse, landing):
    (landing / "orders").mkdir(parents=True)
    (landing / "orders/a.json.gz").write_bytes(gzip.compress(b'[{"order_id":\n"1"}]'))
    (landing / "orders/b.jsonl.bz2").write_bytes(bz2.compress(b'{"order_id": "2"}'))
    (landing / "orders/c.csv.gz").write_bytes(gzip.compress(b"a,b,c,d\n3,,,"))
    load_new_files(
        warehouse, str(landing), LandingSource.of(ORDERS, ("json", "jsonl", "csv"))
    )
    assert_same_rows(
        warehouse.read("bronze_orders").select("order_id"), [("1",), ("2",), ("3",)]
    )

    archived_df = archive_files(spark, str(landing)).filter("file_format = 'csv'")
    assert_same_rows(
        archived_df.select("file_path", "body"), [("orders/c.csv", "a,b,c,d\n3,,,")]
    )


def test_missing_source_directory_loads_no_rows(warehouse, landing):
    assert load_all_files(warehouse, str(landing), SOURCE) == 0
    assert warehouse.read("bronze_orders").schema == ORDERS.bronze_schema


def test_file_with_old_modification_time_is_loaded(warehouse, landing):
    write_landing_file(landing, "orders/new.json", "{}")
    assert load_new_files(warehouse, str(landing), SOURCE) == 1
    write_landing_file(landing, "orders/restored.json", "{}")
    os.utime(landing / "orders/restored.json", (at("2020-01-01").timestamp(),) * 2)
    assert [load_new_files(warehouse, str(landing), SOURCE) for _ in range(2)] == [1, 0]


@pytest.mark.parametrize("load", [load_all_files, load_new_files])
def test_undeclared_schema_is_inferred_on_first_load_and_reused(
    warehouse, landing, load
):
    source = LandingSource.of(
        Entity("notes", StructType(), (), ()), ("json", "jsonl", "orc")
    )
    assert load(warehouse, str(landing), source) == 0

    write_landing_file(
        landing, "notes/a.json", '[{"id": 1, "tags": ["x"],\n "by": {"age": 7}}]'
    )
    write_landing_file(landing, "notes/b.jsonl", '{"id": "two", "read": true}\n{"id": ')
    assert load(warehouse, str(landing), source) == 2
    expected = [("1", ["x"], 7, None), ("two", None, None, True)]
    notes_df = warehouse.read("bronze_notes")
    assert_same_rows(notes_df.select("id", "tags", "by.age", "read"), expected)

    write_landing_file(landing, "notes/d.json", '{"id": 3, "colour": "red"}')
    assert load(warehouse, str(landing), source) > 0
    assert warehouse.read("bronze_notes").schema == notes_df.schema


def test_load_times_increase_monotonically(warehouse, landing):
    write_landing_file(landing, "orders/a.json", "{}")
    load_all_files(warehouse, str(landing), SOURCE, at("2200-01-01"))
    assert next_load_time(warehouse, [SOURCE]) == at("2200-01-01T00:00:00.000001")


def test_type_mismatch_nulls_only_the_affected_field(spark, landing):
    record = {
        "event_id": "x",
        "visitor_id": 7,
        "event_ts": "soon",
        "channel": "a",
        "context": [1],
    }
    write_landing_file(
        landing,
        "clickstream/a.json",
        json.dumps([record, {"context": {"device": "tv"}}]),
    )
    events_df = read_landing(spark, str(landing), LandingSource.of(CLICKSTREAM)).select(
        *record
    )
    expected = [
        (None, "7", None, "a", None),
        (*[None] * 4, {"device": "tv", "page_path": None}),
    ]
    assert_same_rows(events_df, expected)


def test_falls_back_to_legacy_field_names(spark, landing):
    write_landing_file(
        landing, "order_lines/a.json", '{"qty": " 2 ", "unit_price": 1.5, "price": 9}'
    )
    lines_df = read_landing(spark, str(landing), LandingSource.of(ORDER_LINES))
    assert_same_rows(lines_df.select("quantity", "unit_price"), [(2, 1.5)])


def test_large_jsonl_file_is_split_across_partitions(spark, landing, settings):
    write_landing_file(
        landing,
        "orders/a.jsonl",
        "".join(f'{{"order_id": "{n}"}}\n' for n in range(500)),
    )
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        ids_df = read_landing(spark, str(landing), SOURCE).select("order_id")
        assert ids_df.rdd.getNumPartitions() > 5
        assert_same_rows(ids_df, [(str(n),) for n in range(500)])


@pytest.mark.parametrize("extension", ["parquet", "orc"])
def test_columnar_formats_round_trip(spark, warehouse, landing, messy_shop, extension):
    source_df = (
        ShopData(spark, messy_shop)
        .bronze(CLICKSTREAM)
        .select(*CLICKSTREAM.fields.names)
    )
    source_df.write.save(str(landing / "clickstream"), extension)
    load_new_files(warehouse, str(landing), LandingSource.of(CLICKSTREAM, (extension,)))
    assert_same_rows(
        warehouse.read("bronze_clickstream").select(*source_df.columns), source_df
    )


def test_csv_ingest_matches_stdlib_csv_reader(spark, any_shop):
    expected = [
        (*(field or None for field in record), file["file_path"])
        for file in read_rows(any_shop, "landing_files")
        if file["file_format"] == "csv"
        for record in list(csv.reader(io.StringIO(file["body"], newline="")))[1:]
        if len(record) == 5
    ]
    assert_same_rows(products_csv_ingest(spark, any_shop), expected)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_read_preserves_text_and_drops_malformed_records(spark, landing, ending):
    header = ",".join(PRODUCTS.fields.names)
    lines = [
        header,
        ' a ,"b,""c""\n",\\,"",',
        '#,"\r\n",,,"d\r\n"',
        "1,2,3,4,5",
        "1,2,3,4,5,6",
    ]
    lines += ["", "end,2", ',,,,"ends\r"', ',,,,"\r"', ',,,,""', ",,,,"]
    write_landing_file(landing, "products/a.csv", ending.join(lines))
    products_df = read_landing(
        spark, str(landing), LandingSource.of(PRODUCTS, ("csv",))
    )
    expected = [
        (" a ", 'b,"c"\n', "\\", None, None),
        ("#", "\r\n", None, None, "d\r\n"),
        ("1", "2", "3", "4", "5"),
        *[
            (None, None, None, None, last_field)
            for last_field in ("ends\r", "\r", None, None)
        ],
    ]
    assert_same_rows(products_df.drop("_source_file"), expected)
    assert products_df.count() == len(expected)


def test_archived_files_round_trip(spark, landing, messy_shop):
    archive_df = ShopData(spark, messy_shop).landing_files()
    restore_files(archive_df, str(landing))
    restored_files = [
        (str(path.relative_to(landing)), path.read_bytes().decode())
        for path in landing.glob("*/*")
    ]
    assert_same_rows(restored_files, archive_df.select("file_path", "body"))
    rearchived_df = archive_files(spark, str(landing))
    assert rearchived_df.dtypes == archive_df.dtypes
    non_empty_df = archive_df.filter("body != ''")
    assert_same_rows(rearchived_df.drop("landed_at"), non_empty_df.drop("landed_at"))


def test_restore_rejects_path_traversal(spark, landing, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "shop", landing_files=[make_landing_row("orders/../../x.json", "{}")]
    )
    with pytest.raises(PythonException, match="outside the landing folder"):
        restore_files(ShopData(spark, data_dir).landing_files(), str(landing))


def test_compaction_is_idempotent(spark, warehouse, messy_shop):
    first_report_df = bronze_reload_compaction(spark, messy_shop, warehouse.root)
    second_report_df = bronze_reload_compaction(spark, messy_shop, warehouse.root)
    compacted_counts = to_sorted_tuples(
        first_report_df.select("source_file", "rows_after")
    )
    assert (
        to_sorted_tuples(second_report_df.select("source_file", "rows_before"))
        == compacted_counts
    )
    assert (
        to_sorted_tuples(second_report_df.select("source_file", "rows_after"))
        == compacted_counts
    )
    assert warehouse.read("bronze_clickstream").schema == CLICKSTREAM.bronze_schema


def test_every_archived_file_is_either_loaded_or_quarantined(spark, tmp_path):
    names = ["_a.json", ".b.jsonl", "_day/.c.json", "unhidden~_a.json"]
    files = [make_landing_row(f"orders/{name}", "{}") for name in names]
    files += [
        make_landing_row(f"orders/marked.{extension}", "\ufeff{}")
        for extension in ("jsonl", "json")
    ]
    data_dir = write_input_tables(tmp_path, landing_files=files)
    paths = [(file["file_path"],) for file in files]
    assert_same_rows(
        bronze_batch_ingest(spark, data_dir).select("file_path"), paths[:-1]
    )
    assert_same_rows(
        landing_corrupt_quarantine(spark, data_dir).select("file_path"), paths[-1:]
    )


@pytest.mark.parametrize("loads", [[[0, 1]], [[0], [1]]], ids=["one load", "two loads"])
def test_schema_evolution_adds_columns_with_first_seen_type(
    spark, warehouse, tmp_path, loads
):
    first_body = '[{"gift": null, "quantity": 2.5}, {"gift": true, "a.b": [1]}]'
    files = [
        make_landing_row("order_lines/z.json", first_body),
        make_landing_row(
            "order_lines/a.jsonl",
            '{"gift": "yes", "Gift": 3, "quantity": "4"}',
            "2026-04-03",
        ),
    ]
    for load_number, file_indices in enumerate(loads):
        data_dir = write_input_tables(
            tmp_path / f"load-{load_number}",
            landing_files=[files[index] for index in file_indices],
            bronze_order_lines=[{"quantity": 1}],
        )
        report_df = bronze_schema_evolution(spark, data_dir, warehouse.root)
    assert_same_rows(
        report_df.filter("filled_rows > 0").drop("source_name"),
        [
            ("quantity", "number", None, 4, 1, 2),
            ("a.b", "array", "order_lines/z.json", 4, 1, 0),
            ("gift", "boolean", "order_lines/z.json", 4, 1, 1),
            ("Gift", "number", "order_lines/a.jsonl", 4, 1, 0),
        ],
    )
    added_columns_df = warehouse.read("bronze_order_lines").drop(
        *ORDER_LINES.bronze_schema.names
    )
    assert_same_rows(
        added_columns_df.dropna("all"), [("[1]", True, None), (None, None, 3.0)]
    )
    rescued_df = warehouse.read("aside_order_lines").select("field_name", "value")
    assert_same_rows(
        rescued_df, [("quantity", "2.5"), ("quantity", "4"), ("gift", "yes")]
    )

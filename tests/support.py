"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.entities import DELETIONS, ENTITIES, STAR_ENTITIES

SCHEMAS = {
    "landing_files": pa.schema(
        {
            "file_path": pa.string(),
            "source_name": pa.string(),
            "file_format": pa.string(),
            "landed_at": pa.timestamp("us", "UTC"),
            "body": pa.string(),
        }
    ),
    **{
        entity.bronze_table: to_arrow_schema(entity.bronze_schema)
        for entity in ENTITIES.values()
    },
    DELETIONS.bronze_table: to_arrow_schema(DELETIONS.bronze_schema),
    **{
        entity.silver_table: to_arrow_schema(entity.silver_schema)
        for entity in STAR_ENTITIES
    },
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_landing_row(file_path: str, body: str, landed_at: str = "2026-04-02") -> dict:
    """Build a row for the `landing_files` table."""
    return {
        "file_path": file_path,
        "source_name": file_path.split("/")[0],
        "file_format": file_path.rsplit(".")[-1],
        "landed_at": at(landed_at),
        "body": body,
    }


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty; omitted data fields are null."""
    default_metadata = {
        "_ingested_at": at("2026-01-01"),
        "_source_file": "earlier.json",
    }
    assert set(tables) <= set(SCHEMAS)
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [default_metadata | row for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run an action and sum the input and shuffle write record counts across its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return StageMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
    )


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples. The sort key rounds floats to reduce sensitivity to noise."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order, counting duplicates. Floats use a relative `tolerance`."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=1e-9
            )
        return left == right

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names
    assert (
        table.schema.types == expected.schema.types
    ), f"{table.schema} is not {expected.schema}"
    assert_same_rows(table, expected)

"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder. Once it succeeds, a numbered JSON manifest is committed that lists
the folders in the new table version. A failed job therefore leaves the table unchanged, readers
never see partial writes, and a query may read the table that it replaces. Files are never
overwritten or deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from tillhouse.operators.joins import lookup
from tillhouse.operators.upsert import check_unique, upsert
from tillhouse.runtime import (
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    new_scratch_folder,
    union_by_name,
)
from tillhouse.sources.folders import HadoopFolder

# Path suffix of a table exported by another system. Exports may be partitioned.
EXPORT_SUFFIX = ".parquet"

_PARTITION_PATTERN = r"[^/]+/_part=-?\d+$"


class WriteProgress(NamedTuple):
    """A writer and its position, such as a stream name and batch ID.

    Progress is committed with the write, and a write that matches the stored progress is skipped.
    This makes retrying the last write after a crash idempotent.
    """

    writer: str
    position: int | str


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    paths: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    progress: dict[str, dict] = field(default_factory=dict)


def read_paths(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read exports and data folders. Each export is read from its root to keep partition values."""
    exports = [[path] for path in paths if path.endswith(EXPORT_SUFFIX)]
    folders = [path for path in paths if not path.endswith(EXPORT_SUFFIX)]
    scans = [
        spark.read.schema(schema).parquet(*group)
        for group in (*exports, folders)
        if group
    ]
    return (
        union_by_name(scans).select(*schema.names)
        if scans
        else create_local_dataframe(spark, [], schema)
    )


class Table:
    """A versioned Parquet table. Given a `schema`, it reads as empty until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self.spark = spark
        self.path = path
        self._versions = HadoopFolder(spark, f"{path}/_versions")
        self._known = _Version(schema=schema.jsonValue() if schema else None)

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits."""
        return self._current().number

    @property
    def paths(self) -> list[str]:
        """The data folders, and any adopted export, in the current version."""
        return self._current().paths

    @property
    def appended(self) -> list[str]:
        """The data folders of all committed appends, in commit order."""
        return self._current().appended

    @property
    def schema(self) -> StructType:
        schema_json = self._current().schema
        if schema_json is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(schema_json).toNullable()

    def exists(self) -> bool:
        return self.version > 0

    def position(self, writer: str) -> int | str | None:
        """Return the writer's last committed position."""
        return self._current().progress.get(writer, {}).get("position")

    def read(self, since: int = 0) -> DataFrame:
        """Read the table, or only the files written after version `since`."""
        old_paths = set(self._load(since).paths) if since > 0 else set()
        return self._scan([path for path in self.paths if path not in old_paths])

    def adopt(self, paths: Sequence[str], schema: StructType) -> None:
        """Make the table a shallow clone of existing Parquet files, which are left untouched."""
        self._switch(self._current(), schema=schema.jsonValue(), paths=list(paths))

    def widen(self, schema: StructType) -> None:
        """Add missing columns from `schema` to an existing table. They are null in stored rows."""
        if not self.exists():
            return
        current_schema = self.schema
        if new_columns := [
            column for column in schema if column.name not in current_schema.names
        ]:
            self.adopt(self.paths, StructType([*current_schema, *new_columns]))

    def append(self, rows: DataFrame, progress: WriteProgress | None = None) -> int:
        """Append `rows` and return the number of rows written."""
        base = self._current()
        if base.number:
            expected = self.schema
            if _column_types(rows.schema) != _column_types(expected):
                raise ValueError(
                    f"{self.path} takes {expected.simpleString()}, not {rows.dtypes}"
                )
            rows = rows.select(*expected.names)
        return self._write("append", base, rows, base.paths, progress)

    def replace(self, rows: DataFrame, progress: WriteProgress | None = None) -> int:
        """Overwrite the table with `rows` and return the number of rows written."""
        return self._write("replace", self._current(), rows, [], progress)

    def rewrite(
        self,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        progress: WriteProgress | None = None,
        partition_by: Column | None = None,
    ) -> None:
        """Fully rewrite the partitions that contain affected rows, leaving the others unchanged.

        Args:
            filter_affected: filters existing rows to those that will be modified.
            transform: takes all rows of the affected partitions and returns their new contents,
                including unmodified rows.
            partition_by: a low-cardinality expression, such as a month, with one folder per
                value. Without it, unchanged rows are rewritten along with those that change.
        """
        base = self._current()
        retained_paths = self._untouched(base.paths, filter_affected)
        rows = transform(
            self._scan([path for path in base.paths if path not in retained_paths])
        )
        self._write("rewrite", base, rows, retained_paths, progress, partition_by)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        progress: WriteProgress | None = None,
        *,
        where: Column | None = None,
        partition_by: Column | None = None,
        unique_changes: bool = False,
        unique_target: bool = False,
    ) -> None:
        """Upsert `changes` on `keys`, updating matched rows and inserting the rest.

        Creates the table if it does not exist. Changes with duplicate keys are rejected.

        Args:
            where: an additional match condition, on `target.NAME` and `source.NAME`.
            partition_by: see `rewrite`.
            unique_changes: assume `changes` has unique keys and skip the duplicate check.
            unique_target: assume the table has unique keys, which allows a cheaper query plan.
        """
        if self.exists() or not unique_changes:
            changes = checkpoint(changes)
        if not unique_changes:
            check_unique(changes, keys)
        if not self.exists():
            self._write("replace", self._current(), changes, [], progress, partition_by)
            return
        self.rewrite(
            lambda target_df: lookup(
                target_df, changes.select(*keys), keys, "left_semi"
            ),
            lambda target_df: upsert(target_df, changes, keys, where, unique_target),
            progress,
            partition_by,
        )

    def delete(
        self,
        keys: DataFrame,
        instead: DataFrame | None = None,
        partition_by: Column | None = None,
    ) -> None:
        """Delete rows matching the materialized `keys`, and insert any rows in `instead`."""

        def delete_and_insert(target_df: DataFrame) -> DataFrame:
            remaining = lookup(target_df, keys, keys.columns, "left_anti")
            return remaining if instead is None else remaining.unionByName(instead)

        filter_by_keys = partial(lookup, table=keys, on=keys.columns, how="left_semi")
        self.rewrite(filter_by_keys, delete_and_insert, partition_by=partition_by)

    def _untouched(
        self, paths: list[str], filter_affected: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return partition paths with no affected rows. Unpartitioned paths are never returned."""
        partitions = {
            match[0]: path
            for path in paths
            if (match := re.search(_PARTITION_PATTERN, path))
        }
        if not partitions:
            return []
        df = self.spark.read.schema(self.schema).parquet(*partitions.values())
        folder = regexp_replace("_metadata.file_path", "/[^/]*$", "")
        folders_df = (
            filter_affected(df.withColumn("_folder", folder))
            .select("_folder")
            .distinct()
        )
        affected = {
            re.search(_PARTITION_PATTERN, row._folder)[0]
            for row in folders_df.collect()
        }
        return [path for name, path in partitions.items() if name not in affected]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return read_paths(self.spark, self.schema, paths)

    def _write(
        self,
        operation: str,
        base: _Version,
        rows: DataFrame,
        retained_paths: list[str],
        progress: WriteProgress | None,
        partition_by: Column | None = None,
    ) -> int:
        """Write `rows` to a new folder and commit it with `retained_paths` on top of `base`."""
        if progress and self.position(progress.writer) == progress.position:
            return base.progress[progress.writer]["rows"]
        folder = (
            f"{self.path}/data/{base.number + 1:08d}-{uuid.uuid4().hex[:8]}-{operation}"
        )
        count, folders = _write_folders(rows, folder, partition_by)
        progress_entry = (
            {progress.writer: {"position": progress.position, "rows": count}}
            if progress
            else {}
        )
        self._switch(
            base,
            schema=rows.schema.jsonValue(),
            paths=retained_paths + folders,
            appended=base.appended + (folders if operation == "append" else []),
            progress=base.progress | progress_entry,
        )
        return count

    def _switch(self, base: _Version, **changes: object) -> None:
        version = replace(base, number=base.number + 1, **changes)
        self._versions.add(_version_file_name(version.number), asdict(version))
        self._known = version

    def _current(self) -> _Version:
        """Find the latest version by exponential search, relying on contiguous version numbers."""
        number, step = self._known.number, 1
        while step:
            if self._versions.holds(_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._known.number:
            self._known = self._load(number)
        return self._known

    def _load(self, number: int) -> _Version:
        return _Version(**self._versions.read(_version_file_name(number)))


def _write_folders(
    rows: DataFrame, folder: str, partition_by: Column | None
) -> tuple[int, list[str]]:
    """Write `rows` as Parquet and return the row count and output folders.

    Partition folders are named by a hash, so every column keeps its exact values in the data files.
    """
    metrics = Observation()
    if partition_by is None:
        rows.observe(metrics, F.count("*").alias("rows")).write.parquet(folder)
        return metrics.get["rows"], [folder]
    rebalanced_df = rows.withColumn("_part", F.hash(partition_by)).hint(
        "rebalance", "_part"
    )
    rebalanced_df.observe(metrics, F.count("*").alias("rows")).write.partitionBy(
        "_part"
    ).parquet(folder)
    folders = (
        f"{folder}/{name}" for name in HadoopFolder(rows.sparkSession, folder).names()
    )
    return metrics.get["rows"], [
        path for path in folders if re.search(_PARTITION_PATTERN, path)
    ]


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


class Warehouse:
    """Named tables under one `root`, which defaults to a new scratch folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_folder(spark, "warehouse")

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema)

    def table_names(self) -> list[str]:
        return [
            name
            for name in HadoopFolder(self.spark, self.root).names()
            if self.table(name).exists()
        ]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite several tables concurrently and return their row counts."""
        writes = {
            name: partial(self.table(name).replace, rows)
            for name, rows in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def expose(self, name: str, catalog_schema: str) -> None:
        """Register a published table's current snapshot as the view `catalog_schema.name`.

        SQL and BI tools can then read the table without this library. The view is pinned to this
        version until the table is exposed again.
        """
        paths = self.table(name).paths
        if len(paths) != 1:
            raise ValueError(f"{name} was not published in one piece")
        location = paths[0].replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {catalog_schema}.{name} AS SELECT * FROM parquet.`{location}`"
        )

    def sql(self, query: str) -> DataFrame:
        """Register every warehouse table as a temp view and run a Spark SQL query."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

"""Column profiling and daily ingestion volume monitoring for bronze tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_sub,
    isnull,
    lead,
    length,
    posexplode,
    sequence,
    size,
    sort_array,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructType,
    TimestampType,
)

from tillhouse.entities import ENTITIES, INGESTED_AT, SOURCE_FILE
from tillhouse.quality.gates import count_rows_per_run
from tillhouse.runtime import create_local_dataframe, union_by_name
from tillhouse.sources.shop import ShopData

# Daily volume is compared with the median of the preceding BASELINE_DAYS days,
# and is flagged when it is lower or higher by more than a factor of ANOMALY_FACTOR.
BASELINE_DAYS = 7
ANOMALY_FACTOR = 2


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and data type of each leaf field, recursing into structs."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType


def _as_text(path: str, data_type: DataType) -> Column:
    """Cast a column to string, preserving equality, so all columns can be unpivoted together."""
    if isinstance(data_type, TimestampType):
        return unix_micros(path).cast("string")
    if isinstance(data_type, DoubleType):
        return (col(path) + 0.0).cast("string")  # Adding zero normalizes -0.0 to 0.0.
    return col(path).cast("string")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, blank, distinct and top-value counts and max length for every column.

    Each table is scanned once. Column statistics are derived from value counts, so partial
    aggregation reduces a heavily skewed value to one row per task before the shuffle.
    """
    columns, value_dfs = [], []
    for name, df in tables.items():
        leaf_fields = list(_iter_leaf_fields(df.schema))
        values = posexplode(array(*(_as_text(*leaf) for leaf in leaf_fields)))
        unpivoted = df.select(values.alias("column", "value"))
        value_dfs.append(unpivoted.withColumn("column", col("column") + len(columns)))
        columns += [
            (name, path, isinstance(dtype, StringType)) for path, dtype in leaf_fields
        ]

    count, is_null = col("count"), isnull("value")
    column_stats = (
        union_by_name(value_dfs)
        .groupBy("column", "value")
        .count()
        .groupBy("column")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(when(~is_null, count)).alias("top_value_rows"),
            F.sum(when(trim("value") == "", count)).alias("blank_count"),
            F.max(length("value")).alias("max_length"),
        )
    )
    column_metadata = create_local_dataframe(
        column_stats.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "column int, table_name string, column_name string, is_text boolean",
    )
    count_metrics = ["row_count", "null_count", "distinct_count", "top_value_rows"]
    string_metrics = ["blank_count", "max_length"]
    return (
        column_metadata.join(column_stats, "column", "left")
        .fillna(0, [*count_metrics, "blank_count"])
        .select(
            "table_name",
            "column_name",
            *count_metrics,
            *(when(col("is_text"), col(name)).alias(name) for name in string_metrics),
        )
    )


def build_volume_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each table's daily row count with the median of the preceding week.

    Days without a load count as zero. The windows run after aggregation, so they process at most
    one row per table and day.
    """
    runs, last_day = count_rows_per_run(tables)
    by_day = Window.partitionBy("table_name").orderBy("run_date")
    date_range = sequence("run_date", coalesce(date_sub("next_run", 1), last_day))
    row_count = col("row_count")
    baseline = col("usual_rows")
    daily_counts = (
        runs.withColumn("next_run", lead("run_date").over(by_day))
        .select(
            "table_name",
            posexplode(date_range).alias("days_after", "run_date"),
            row_count,
        )
        .withColumn("row_count", when(col("days_after") == 0, row_count).otherwise(0))
        .withColumn(
            "before",
            collect_list(row_count).over(by_day.rowsBetween(-BASELINE_DAYS, -1)),
        )
    )
    median = when(
        size("before") == BASELINE_DAYS, sort_array("before")[BASELINE_DAYS // 2]
    )
    status = (
        when(row_count == 0, "empty")
        .when(row_count * ANOMALY_FACTOR < baseline, "low")
        .when(row_count > baseline * ANOMALY_FACTOR, "high")
        .otherwise("ok")
    )
    report = daily_counts.select(
        "table_name", "run_date", row_count, median.alias("usual_rows")
    )
    return report.withColumn("status", status)


def _read_bronze_tables(shop: ShopData) -> dict[str, DataFrame]:
    return {entity.bronze_table: shop.bronze(entity) for entity in ENTITIES.values()}


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source columns of all bronze tables as a basis for data quality rules.

    Returns one row per column with its null count, distinct count and the frequency of its most
    common value. String columns also report their blank count and maximum length.
    """
    tables = _read_bronze_tables(ShopData(spark, data_dir))
    without_metadata = {
        name: df.drop(INGESTED_AT, SOURCE_FILE) for name, df in tables.items()
    }
    return profile_columns(without_metadata)


def ingest_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a source's ingestion volume was zero, or unusually low or high.

    The bronze quality gate misses these, because a table stays non-empty once it has been loaded.
    Each table and day is rated `empty`, `low`, `high` or `ok` against the preceding week's median.
    """
    return build_volume_report(_read_bronze_tables(ShopData(spark, data_dir)))

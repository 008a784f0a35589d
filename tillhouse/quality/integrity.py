"""Referential integrity checks for orphan rows that inner joins would silently drop."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    when,
    zeroifnull,
)

from tillhouse.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, Entity
from tillhouse.gold.dimensions import build_dimension_tables
from tillhouse.gold.facts import build_fact_tables
from tillhouse.operators.joins import find_orphans
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import create_local_dataframe, union_by_name
from tillhouse.sources.shop import ShopData


class ForeignKey(NamedTuple):
    """A foreign key from a fact table column to a dimension's key."""

    fact_key: str
    dimension: str
    dimension_key: str


_CUSTOMER_FK = ForeignKey("customer_id", "dim_customer", "customer_id")
_PRODUCT_FK = ForeignKey("product_id", "dim_product", "product_id")
_DATE_FK = ForeignKey("order_date", "dim_date", "calendar_date")

STAR_FOREIGN_KEYS = {
    "fact_sales": (_CUSTOMER_FK, _PRODUCT_FK, _DATE_FK),
    "fact_orders": (_CUSTOMER_FK, _DATE_FK),
}

# (child, parent) pairs of silver entities, where the child references the parent's key.
SILVER_RELATIONSHIPS = (
    (ORDERS, CUSTOMERS),
    (ORDER_LINES, ORDERS),
    (ORDER_LINES, PRODUCTS),
)


def build_foreign_key_report(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Sequence[ForeignKey]] = STAR_FOREIGN_KEYS,
) -> DataFrame:
    """Count, for each foreign key, the fact rows that an inner join to the dimension would drop.

    Each fact table is scanned once and aggregated by key before it is joined to the dimensions.
    """

    def count_rows_per_key(fact: str) -> DataFrame:
        keys = [
            col(fk.fact_key).cast("string").alias(fk.dimension)
            for fk in foreign_keys[fact]
        ]
        return (
            tables[fact]
            .select(lit(fact).alias("fact_name"), *keys)
            .unpivot("fact_name", None, "dimension_name", "key")
            .groupBy("fact_name", "dimension_name", "key")
            .agg(count("*").alias("rows"))
        )

    dimension_keys = union_by_name(
        tables[fk.dimension].select(
            lit(fk.dimension).alias("dimension_name"),
            col(fk.dimension_key).cast("string").alias("key"),
            lit(True).alias("found"),
        )
        for fk in sorted({fk for fact_fks in foreign_keys.values() for fk in fact_fks})
    ).distinct()
    key_counts = union_by_name(map(count_rows_per_key, foreign_keys)).join(
        dimension_keys, ["dimension_name", "key"], "left"
    )
    zero_counts = create_local_dataframe(
        key_counts.sparkSession,
        [(fact, fk.dimension, 0) for fact in foreign_keys for fk in foreign_keys[fact]],
        "fact_name string, dimension_name string, rows long",
    )
    is_orphan = isnull("found")
    row_count = col("rows")
    return (
        union_by_name([key_counts, zero_counts])
        .groupBy("fact_name", "dimension_name")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            F.sum(when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
            F.sum(when(isnull("key"), row_count).otherwise(0)).alias("null_key_rows"),
            count_if(is_orphan & isnotnull("key")).alias("missing_keys"),
        )
        .withColumn("passed", col("orphan_rows") == 0)
    )


def suggest_key_repairs(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """List orphan keys and suggest a parent key if exactly one matches, ignoring case and padding.

    Both sides are aggregated before the join, so a hot key contributes only one row.
    """
    normalized_key = lower(trim(key)).alias("spelling")
    key_counts = (
        drop_rows_with_nulls(child_df, key)
        .groupBy(key)
        .agg(count("*").alias("orphan_rows"))
    )
    candidates = parent_df.groupBy(normalized_key).agg(
        count("*").alias("similar_parents"), F.min(key).alias("parent_key")
    )
    return (
        find_orphans(key_counts, parent_df, key)
        .select("*", normalized_key)
        .join(candidates, "spelling", "left")
        .select(
            col(key).alias("orphan_key"),
            "orphan_rows",
            zeroifnull("similar_parents").alias("similar_parents"),
            when(col("similar_parents") == 1, col("parent_key")).alias("suggested_key"),
        )
    )


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all five foreign keys of the star schema built from silver.

    Returns one row per foreign key, counting the fact rows whose key is null or missing from the
    dimension, and the distinct missing keys. A join in a BI tool would silently drop those rows.
    """
    shop = ShopData(spark, data_dir)
    return build_foreign_key_report(
        build_dimension_tables(shop.silver(CUSTOMERS), shop.silver(PRODUCTS))
        | build_fact_tables(shop.silver(ORDERS), shop.silver(ORDER_LINES))
    )


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with no matching order, which both fact tables silently drop.

    IDs must match exactly, so a line with a null, padded or wrongly cased ID is also an orphan.
    """
    shop = ShopData(spark, data_dir)
    return find_orphans(shop.silver(ORDER_LINES), shop.silver(ORDERS), "order_id")


def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphan keys to repair in silver, with one row per relationship and orphan key.

    A parent key is suggested when exactly one matches, ignoring case and surrounding spaces. For
    the remaining keys, the parent record must be requested from the source system.
    """
    shop = ShopData(spark, data_dir)

    def build_repairs(child: Entity, parent: Entity) -> DataFrame:
        suggestions = suggest_key_repairs(
            shop.silver(child), shop.silver(parent), *parent.keys
        )
        return suggestions.select(
            lit(f"{child.name} -> {parent.name}").alias("link"), "*"
        )

    return union_by_name(
        build_repairs(child, parent) for child, parent in SILVER_RELATIONSHIPS
    )

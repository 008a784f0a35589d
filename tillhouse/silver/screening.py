"""Validate and conform records for silver, quarantining or flagging those that fail."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, isnull, lit, when

from tillhouse.entities import ORDER_LINES, ORDERS
from tillhouse.functions.dates import leading_date
from tillhouse.operators.conform import conform_and_flag, text_records
from tillhouse.runtime import spread
from tillhouse.sources.archive import split_json_texts
from tillhouse.sources.shop import ShopData
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityRule:
    """A data quality rule. Violating rows are rejected, or only flagged if `rejects` is false."""

    name: str
    broken_when: Column
    rejects: bool = True

    @property
    def broken(self) -> Column:
        """The null-safe violation condition: a null result does not count as a violation."""
        return self.broken_when.eqNullSafe(True)


def order_rules() -> list[QualityRule]:
    """Return the data quality rules for orders.

    Both IDs are required. An unparseable date is only a warning, because the order is still a sale.
    """
    return [
        *(
            QualityRule(f"missing_{column}", isnull(column))
            for column in ORDERS.required
        ),
        QualityRule(
            "bad_timestamp", leading_date("order_timestamp").isNull(), rejects=False
        ),
    ]


def validate_and_quarantine(
    warehouse: Warehouse, name: str, df: DataFrame, rules: Sequence[QualityRule]
) -> dict[str, int]:
    """Publish `accepted_NAME` and `quarantine_NAME`, and return the violation count per rule.

    The quarantine table holds every row that violates a rule, with `broken_rules` and `rejected`
    columns added. Rows with only warnings appear in both tables.
    """
    is_rejected = reduce(
        or_, (rule.broken for rule in rules if rule.rejects), lit(False)
    )
    violated_rules = concat_ws(",", *(when(rule.broken, rule.name) for rule in rules))
    violation_counts = Observation()
    quarantined = (
        df.withColumns({"broken_rules": violated_rules, "rejected": is_rejected})
        .filter(col("broken_rules") != "")
        .observe(
            violation_counts,
            *(count_if(rule.broken).alias(rule.name) for rule in rules),
        )
    )
    warehouse.publish_all(
        {f"accepted_{name}": df.filter(~is_rejected), f"quarantine_{name}": quarantined}
    )
    log.info("rules broken by %s: %s", name, violation_counts.get)
    return violation_counts.get


def orders_quality_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split bronze orders into `accepted_orders` and `quarantine_orders`, and return the latter.

    A merge silently drops incomplete rows. Here each is quarantined with the rules it violates, and
    is marked `rejected` if an ID is missing. An unparseable timestamp alone is only a warning.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    validate_and_quarantine(
        warehouse, "orders", ShopData(spark, data_dir).bronze(ORDERS), order_rules()
    )
    return warehouse.read("quarantine_orders")


def order_lines_conform(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cast raw order lines to the silver schema and publish them as `conformed_order_lines`.

    Accepts numeric strings and the legacy column names `qty` and `price`. A value that cannot be
    cast becomes null and its column is listed in `failed_columns`, but the row is kept.
    """
    archive = ShopData(spark, data_dir).landing_files()
    raw_json = spread(
        split_json_texts(archive.filter(col("source_name") == ORDER_LINES.name))
    )
    records = text_records(
        raw_json, ORDER_LINES.fields.names, ORDER_LINES.former_names, ["file_path"]
    )
    lines = conform_and_flag(records, ORDER_LINES.fields)
    return Warehouse(spark, warehouse_dir).publish("conformed_order_lines", lines)

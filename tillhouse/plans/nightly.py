"""The nightly pipeline: ingest, merge, star schema and KPIs, with quality gates in between.

Steps exchange data only through persisted tables, so a scheduler can run each as a separate task.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.ingest import load_all_files, load_new_files, next_load_time
from tillhouse.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, Entity
from tillhouse.gold.dimensions import build_dimension_tables
from tillhouse.gold.facts import build_fact_tables
from tillhouse.gold.marts import compute_headline_kpis
from tillhouse.plans.config import RunConfig
from tillhouse.quality.gates import (
    ORDERS_HAVE_CUSTOMERS,
    GateError,
    enforce_not_empty,
    build_freshness_report,
    build_row_count_report,
)
from tillhouse.runtime import run_concurrently
from tillhouse.silver.merge import get_latest_records, merge_new_loads
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.folders import HadoopFolder
from tillhouse.sources.warehouse import WriteProgress, Table, Warehouse

log = logging.getLogger(__name__)

STAR_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales", "fact_orders")

Step = Callable[[], dict[str, int]]


@dataclass(frozen=True)
class StepReport:
    """The result of a pipeline step.

    Attributes:
        outcome: done, failed, or skipped if an earlier attempt of the run completed the step.
        counts: row counts by table, or orphan counts by check.
    """

    outcome: str
    counts: dict[str, int]
    error: str | None = None

    @property
    def failed(self) -> bool:
        return self.outcome == "failed"


class NightlyRun:
    """A nightly pipeline run. Re-executing with the same `run_id` resumes where it stopped."""

    def __init__(self, spark: SparkSession, config: RunConfig, run_id: str) -> None:
        self.spark = spark
        self.config = config
        self.run_id = run_id
        self.warehouse = Warehouse(spark, config.warehouse_dir)
        self._finished = HadoopFolder(spark, f"{config.warehouse_dir}/_runs/{run_id}")

    def stages(self) -> list[dict[str, Step]]:
        """Return the stages in order. A stage's named steps are independent and run in parallel."""
        should_ingest = self.config.landing_dir and self.config.sources
        return [
            *([{"ingest": self.ingest}] if should_ingest else []),
            *(
                [{"bronze_gate": self.bronze_gate}]
                if should_ingest or self.config.catalog
                else []
            ),
            {
                f"merge_{entity.name}": partial(self.merge, entity)
                for entity in self.config.merged
            },
            {"silver_gate": self.silver_gate},
            {"dimensions": self.dimensions, "facts": self.facts},
            {"gold_gate": self.gold_gate},
            {"kpis": self.kpis},
            *([{"expose": self.expose}] if self.config.catalog_schema else []),
        ]

    def execute(self, only: Collection[str] | None = None) -> dict[str, StepReport]:
        """Run all steps, or those named in `only`, and stop if a quality gate fails."""
        stages = self.stages()
        step_names = [name for stage in stages for name in stage]
        if unknown_steps := set(only or ()) - set(step_names):
            raise ValueError(
                f"no step is named {sorted(unknown_steps)}; the steps are {step_names}"
            )
        reports: dict[str, StepReport] = {}
        for stage in stages:
            selected_steps = {
                name: step
                for name, step in stage.items()
                if only is None or name in only
            }
            reports |= run_concurrently(
                self.spark,
                {
                    name: partial(self._attempt, name, step)
                    for name, step in selected_steps.items()
                },
            )
            if any(report.failed for report in reports.values()):
                break
        return reports

    def ingest(self) -> dict[str, int]:
        """Append each source's landing files to bronze, all with the same load timestamp."""
        config = self.config
        if config.only_new_files:
            load_files = load_new_files
        else:
            load_files = partial(
                load_all_files, progress=WriteProgress("ingest", self.run_id)
            )
        loaded_at = next_load_time(self.warehouse, config.sources)
        load_tasks = {
            source.table: partial(
                load_files, self.warehouse, config.landing_dir, source, loaded_at
            )
            for source in config.sources
        }
        return run_concurrently(self.spark, load_tasks)

    def bronze_gate(self) -> dict[str, int]:
        """Fail if any source's bronze table is empty, and report stale sources."""
        tables = {
            source.table: self._bronze_rows(source.entity)
            for source in self.config.sources
        }
        return enforce_not_empty(build_freshness_report(tables))

    def merge(self, entity: Entity) -> dict[str, int]:
        """Upsert the entity's unprocessed bronze loads into silver."""
        merge_new_loads(
            self.warehouse.table(entity.silver_table), self._bronze(entity), entity
        )
        return {entity.silver_table: self._silver(entity).count()}

    def orphan_report(self) -> DataFrame:
        """Report the current number of orphaned silver orders without enforcing the gate."""
        return ORDERS_HAVE_CUSTOMERS.report(
            self._silver(ORDERS), self._silver(CUSTOMERS)
        )

    def silver_gate(self) -> dict[str, int]:
        """Fail if any order references a customer that is missing from silver."""
        return ORDERS_HAVE_CUSTOMERS.enforce(self.orphan_report())

    def dimensions(self) -> dict[str, int]:
        """Rebuild the customer, product and date dimensions."""
        customers_df = self._silver(CUSTOMERS)
        products_df = self._silver(PRODUCTS)
        tables = build_dimension_tables(customers_df, products_df, self.config.calendar)
        return self.warehouse.publish_all(tables)

    def facts(self) -> dict[str, int]:
        """Rebuild the sales and order fact tables."""
        orders_df = self._silver(ORDERS)
        order_lines_df = self._silver(ORDER_LINES)
        return self.warehouse.publish_all(build_fact_tables(orders_df, order_lines_df))

    def gold_gate(self) -> dict[str, int]:
        """Fail if any star schema table is empty."""
        tables = {name: self.warehouse.read(name) for name in STAR_TABLES}
        return enforce_not_empty(build_row_count_report(tables))

    def kpis(self) -> dict[str, int]:
        """Rebuild the single-row summary of headline KPIs."""
        summary_df = compute_headline_kpis(self.warehouse.read("fact_orders"))
        return self.warehouse.publish_all({"kpi_summary": summary_df})

    def expose(self) -> dict[str, int]:
        """Point the catalog views at this run's gold tables after all gates have passed."""
        for name in (*STAR_TABLES, "kpi_summary"):
            self.warehouse.expose(name, self.config.catalog_schema)
        return {}

    def _attempt(self, name: str, step: Step) -> StepReport:
        """Run a step unless it has a completion marker. Failed gates are retried on restart."""
        marker_file = f"{name}.json"
        if self._finished.holds(marker_file):
            report = StepReport("skipped", self._finished.read(marker_file))
        else:
            try:
                report = StepReport("done", step())
                self._finished.add(marker_file, report.counts)
            except GateError as error:
                report = StepReport("failed", error.counts, str(error))
                log.error("run %s: %s", self.run_id, error)
        log.info(
            "run %s: %s %s with %s", self.run_id, name, report.outcome, report.counts
        )
        return report

    def _bronze(self, entity: Entity) -> Table:
        return self.warehouse.table(
            self.config.bronze_table(entity), entity.bronze_schema
        )

    def _bronze_rows(self, entity: Entity) -> DataFrame:
        return self._bronze(entity).read()

    def _silver(self, entity: Entity) -> DataFrame:
        return self.warehouse.table(entity.silver_table, entity.silver_schema).read()


class CatalogRun(NightlyRun):
    """A nightly run that starts from bronze and reads and writes all tables by catalog name."""

    def __init__(self, spark: SparkSession, config: RunConfig, run_id: str) -> None:
        super().__init__(spark, config, run_id)
        self.warehouse = Catalog(spark, config.catalog, config.warehouse_dir)

    def merge(self, entity: Entity) -> dict[str, int]:
        """Upsert the latest version of each of the entity's bronze records into silver."""
        changes_df = get_latest_records(self._bronze_rows(entity), entity)
        merge_keys = {key: key for key in entity.keys}
        return {
            entity.silver_table: self.warehouse.upsert(
                entity.silver_table, changes_df, merge_keys
            )
        }

    def _bronze_rows(self, entity: Entity) -> DataFrame:
        df = self.warehouse.read(self.config.bronze_table(entity))
        # Restore the declared column order: tie-breaking depends on it and partitioning changes it.
        return df.to(entity.bronze_schema) if entity.fields else df

    def _silver(self, entity: Entity) -> DataFrame:
        return self.warehouse.read(entity.silver_table)

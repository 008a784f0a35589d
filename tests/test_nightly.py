"""End-to-end nightly run tests from an empty warehouse: quality gates, restarts, config and CLI."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, at
from tillhouse.bronze.ingest import load_new_files
from tillhouse.cli import main
from tillhouse.entities import ENTITIES, ORDERS
from tillhouse.plans.config import RunConfig
from tillhouse.plans.nightly import STAR_TABLES, NightlyRun
from tillhouse.quality.gates import LATEST_RUN_SUFFIX
from tillhouse.sources.landing import LandingSource

FIRST_NIGHT_RECORDS = {
    "orders": [
        {
            "order_id": "1",
            "customer_id": "kim",
            "order_timestamp": "2026-04-01T09:00:00Z",
        }
    ],
    "order_lines": [
        {
            "order_id": "1",
            "line_number": 1,
            "product_id": "kite",
            "qty": 2,
            "price": 4.5,
        }
    ],
    "customers": [{"customer_id": "kim"}],
    "products": [{"product_id": "kite"}],
    "clickstream": [{"event_id": 1}],
}


@pytest.fixture
def config(warehouse, tmp_path):
    sources = tuple(LandingSource.of(entity) for entity in ENTITIES.values())
    return RunConfig(warehouse.root, str(tmp_path / "landing"), sources)


def write_landing_files(config, batch_id, records_by_source):
    for source, rows in records_by_source.items():
        source_dir = Path(config.landing_dir, source)
        source_dir.mkdir(parents=True, exist_ok=True)
        (source_dir / f"{batch_id}.json").write_text(json.dumps(rows))


def get_step_outcomes(reports):
    return {step: report.outcome for step, report in reports.items()}


def test_orphan_order_fails_silver_gate_until_customer_arrives(
    spark, warehouse, config
):
    write_landing_files(config, 1, FIRST_NIGHT_RECORDS)
    reports = NightlyRun(spark, config, "1").execute()
    assert set(get_step_outcomes(reports).values()) == {"done"}
    assert reports["facts"].counts == {"fact_sales": 1, "fact_orders": 1}
    assert_same_rows(warehouse.read("kpi_summary"), [(1, 1, 9.0)])

    lines = [
        {"order_id": key, "line_number": 1, "quantity": 1, "unit_price": 3}
        for key in "12"
    ]
    write_landing_files(
        config,
        2,
        {"orders": [{"order_id": "2", "customer_id": "sam"}], "order_lines": lines},
    )
    reports = NightlyRun(spark, config, "2").execute()
    assert sum(reports["ingest"].counts.values()) == 3
    assert list(get_step_outcomes(reports).items())[-1] == ("silver_gate", "failed")
    assert_same_rows(warehouse.read("kpi_summary"), [(1, 1, 9.0)])

    write_landing_files(config, 3, {"customers": [{"customer_id": "sam"}]})
    NightlyRun(spark, config, "3").execute()
    assert_same_rows(warehouse.read("kpi_summary"), [(2, 2, 6.0)])
    assert warehouse.table("silver_products").version == 1


@pytest.mark.parametrize("only_new_files", [True, False])
def test_restart_is_idempotent(spark, warehouse, config, only_new_files):
    config = replace(config, only_new_files=only_new_files)
    write_landing_files(config, 1, FIRST_NIGHT_RECORDS)
    # Simulate two crashes: after ingesting but before the step is recorded, then after one merge.
    NightlyRun(spark, config, "1").ingest()
    NightlyRun(spark, config, "1").execute(only=["ingest", "merge_orders"])
    assert warehouse.read("bronze_orders").count() == 1
    assert not any(warehouse.table(name).exists() for name in STAR_TABLES)

    outcomes = get_step_outcomes(NightlyRun(spark, config, "1").execute())
    assert [step for step in outcomes if outcomes[step] != "done"] == [
        "ingest",
        "merge_orders",
    ]
    assert set(
        get_step_outcomes(NightlyRun(spark, config, "1").execute()).values()
    ) == {"skipped"}
    assert_same_rows(warehouse.read("kpi_summary"), [(1, 1, 9.0)])
    assert warehouse.table("kpi_summary").version == 1


def test_empty_source_stops_run_before_silver(spark, warehouse, config):
    write_landing_files(config, 1, FIRST_NIGHT_RECORDS | {"products": []})
    reports = NightlyRun(spark, config, "1").execute()
    assert get_step_outcomes(reports) == {"ingest": "done", "bronze_gate": "failed"}
    assert reports["bronze_gate"].error == "no rows in bronze_products"
    assert not warehouse.table("silver_orders").exists()


def test_stale_source_is_reported_but_passes_bronze_gate(spark, warehouse, config):
    write_landing_files(config, 1, FIRST_NIGHT_RECORDS)
    load_new_files(
        warehouse, config.landing_dir, LandingSource.of(ORDERS), at("2020-01-01")
    )
    report = NightlyRun(spark, config, "1").execute(only=["ingest", "bronze_gate"])[
        "bronze_gate"
    ]
    assert not report.failed
    assert [name for name, count in report.counts.items() if not count] == [
        f"bronze_orders{LATEST_RUN_SUFFIX}"
    ]


def test_empty_fact_table_stops_run_before_kpis(spark, warehouse, config):
    write_landing_files(
        config,
        1,
        FIRST_NIGHT_RECORDS | {"order_lines": [{"order_id": "9", "line_number": 1}]},
    )
    assert (
        NightlyRun(spark, config, "1").execute()["gold_gate"].error
        == "no rows in fact_sales"
    )
    assert not warehouse.table("kpi_summary").exists()


def test_rejects_unknown_step_and_duplicate_sources(spark, config):
    with pytest.raises(ValueError, match="no step is named"):
        NightlyRun(spark, config, "1").execute(only=["merge"])
    with pytest.raises(ValueError, match="of its own"):
        replace(config, sources=(LandingSource.of(ORDERS),) * 2)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('merged = ["order"]', "no entity is named order"),
        ('merged = ["notes"]\n[entities.notes]', "without keys"),
    ],
)
def test_rejects_invalid_config_file(tmp_path, text, complaint):
    config_path = tmp_path / "nightly.toml"
    config_path.write_text(f'warehouse_dir = "anywhere"\n{text}')
    with pytest.raises(ValueError, match=complaint):
        RunConfig.from_toml(config_path)


def test_new_entities_can_be_added_through_config(spark, warehouse, config, tmp_path):
    config_path = tmp_path / "nightly.toml"
    config_path.write_text(f"""
        warehouse_dir = "{config.warehouse_dir}"
        landing_dir = "{config.landing_dir}"
        sources = [{{ entity = "returns" }}, {{ entity = "ratings", folder = "stars" }}]
        merged = ["returns", "ratings"]
        entities.returns = {{ fields = "id long, day date", keys = ["id"], required = ["day"] }}
        entities.ratings = {{ keys = ["id"] }}
        """)
    returns = [{"id": "1", "day": "2026-04-01"}, {"id": 2}]
    for run_id, stars in enumerate([3, 5]):
        write_landing_files(
            config,
            run_id,
            {"returns": returns, "stars": [{"id": "kite", "stars": stars}]},
        )
        run = NightlyRun(spark, RunConfig.from_toml(config_path), str(run_id))
        run.execute(only=["ingest", "bronze_gate", "merge_returns", "merge_ratings"])

    assert_same_rows(
        warehouse.sql("SELECT id, day FROM silver_returns"), [(1, date(2026, 4, 1))]
    )
    assert_same_rows(
        warehouse.sql("SELECT id, stars FROM silver_ratings"), [("kite", 5)]
    )


def test_newly_declared_field_propagates_to_bronze_and_silver(spark, warehouse, config):
    evolved_entity = replace(
        ORDERS, fields=StructType.fromDDL(f"{ORDERS.fields.toDDL()}, coupon string")
    )
    for run_id, entity in (("1", ORDERS), ("2", evolved_entity)):
        order = {"order_id": run_id, "customer_id": "kim", "coupon": "SPRING"}
        write_landing_files(config, run_id, {"orders": [order]})
        run_config = replace(
            config, sources=(LandingSource.of(entity),), merged=(entity,)
        )
        NightlyRun(spark, run_config, run_id).execute(only=["ingest", "merge_orders"])

    for table in ("bronze_orders", "silver_orders"):
        coupons_df = warehouse.read(table).select("order_id", "coupon")
        assert_same_rows(coupons_df, [("1", None), ("2", "SPRING")])


def test_catalog_views_update_only_when_run_completes(spark, config, tmp_path):
    spark.sql(f"CREATE SCHEMA shop_window LOCATION '{tmp_path / 'catalog'}'")
    config = replace(config, catalog_schema="shop_window")
    write_landing_files(config, 1, FIRST_NIGHT_RECORDS)
    NightlyRun(spark, config, "1").execute()
    assert_same_rows(spark.table("shop_window.kpi_summary"), [(1, 1, 9.0)])

    write_landing_files(config, 2, {"customers": [{"customer_id": "sam"}]})
    NightlyRun(spark, config, "2").execute(
        only=["ingest", "merge_customers", "dimensions"]
    )
    assert spark.table("shop_window.dim_customer").count() == 1
    NightlyRun(spark, config, "2").execute()
    assert spark.table("shop_window.dim_customer").count() == 2


def test_cli_runs_example_config_and_jobs(spark, config, tmp_path, capsys):
    example_toml = (Path(__file__).parents[1] / "conf" / "nightly.toml").read_text()
    config_path = tmp_path / "nightly.toml"
    config_path.write_text(example_toml.replace("hdfs:///shop", str(tmp_path)))
    assert main(["nightly", str(config_path), "--run-id", "nothing-landed"]) == 1

    write_landing_files(config, 1, FIRST_NIGHT_RECORDS)
    assert main(["nightly", str(config_path)]) == 0
    output_dir = str(tmp_path / "result")
    assert (
        main(["job", "daily_sales_mart", config.warehouse_dir, "--output", output_dir])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_dir).select("units", "revenue"), [(2, 9.0)]
    )

    weekday_sql = (
        "SELECT day_name FROM silver_orders JOIN dim_date ON order_date = calendar_date"
    )
    assert main(["sql", config.warehouse_dir, weekday_sql]) == 0
    assert "Wednesday" in capsys.readouterr().out

    in_place_args = [config.warehouse_dir, "--warehouse", config.warehouse_dir]
    assert main(["job", "gold_sales_fact", *in_place_args]) == 0
    assert "kite" in capsys.readouterr().out

    assert main(["list"]) == 0
    assert "daily_sales_mart: " in capsys.readouterr().out


def test_cli_reports_corrupt_file_and_runs_streaming_query(spark, config, capsys):
    write_landing_files(config, 1, FIRST_NIGHT_RECORDS)
    # Synthetic test data: a truncated JSON file.
    Path(config.landing_dir, "orders", "cut.json").write_text('[{"order_id": "2"')
    assert main(["archive", config.landing_dir, config.warehouse_dir]) == 0
    assert main(["job", "landing_corrupt_quarantine", config.warehouse_dir]) == 0
    assert "orders/cut.json" in capsys.readouterr().out

    NightlyRun(spark, config, "1").ingest()
    assert main(["follow", "daily_sales", config.warehouse_dir]) == 0
    assert "2026-04-01" in capsys.readouterr().out

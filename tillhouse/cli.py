"""CLI for running the nightly pipeline or individual jobs and querying a warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import tillhouse
from tillhouse.plans.config import RunConfig
from tillhouse.plans.nightly import CatalogRun, NightlyRun
from tillhouse.runtime import build_session
from tillhouse.sources.archive import archive_files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.live import LIVE_STREAMS

_JOB_PACKAGES = (
    "analytics",
    "bronze",
    "gold",
    "models",
    "plans",
    "quality",
    "silver",
    "streaming",
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions whose first parameters are (spark, data_dir)."""
    packages = [import_module(f"tillhouse.{name}") for name in _JOB_PACKAGES]
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        )
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a quality gate failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=tillhouse.__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    nightly_parser = add_command("nightly", _nightly)
    nightly_parser.add_argument("config", help="a TOML file such as conf/nightly.toml")
    nightly_parser.add_argument(
        "--run-id",
        default=datetime.now(UTC).date().isoformat(),
        help="a run with this id is continued, not repeated (default: today's UTC date)",
    )
    nightly_parser.add_argument(
        "--step", action="append", help="run only this step; may be repeated"
    )

    add_command("list", _list).add_argument(
        "--long", action="store_true", help="describe them in full"
    )

    job_parser = add_command("job", _job)
    job_parser.add_argument("name", choices=find_jobs(), metavar="NAME")
    job_parser.add_argument(
        "data_dir", help="a warehouse, a folder of NAME.parquet tables, or catalog:"
    )
    job_parser.add_argument(
        "--warehouse", help="where a job that stores tables keeps them"
    )

    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("stream", choices=LIVE_STREAMS)
    follow_parser.add_argument("warehouse")

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument(
        "query", help="Spark SQL over the warehouse's tables, by their names"
    )

    for command_parser in (job_parser, follow_parser, sql_parser):
        command_parser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )

    archive_parser = add_command("archive", _archive)
    archive_parser.add_argument("landing_dir")
    archive_parser.add_argument("warehouse")
    return parser


def _nightly(options: argparse.Namespace) -> int:
    """Run the nightly pipeline, from landing files to KPIs."""
    spark = _get_or_create_session()
    config = RunConfig.from_toml(options.config)
    run = (CatalogRun if config.catalog else NightlyRun)(spark, config, options.run_id)
    return int(any(report.failed for report in run.execute(options.step).values()))


def _list(options: argparse.Namespace) -> int:
    """List the jobs."""
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        print(
            f"{name}:",
            f"{description}\n" if options.long else description.splitlines()[0],
        )
    return 0


def _job(options: argparse.Namespace) -> int:
    """Run one job and show or write its result."""
    job = find_jobs()[options.name]
    job_kwargs = {"warehouse_dir": options.warehouse} if options.warehouse else {}
    if not job_kwargs.keys() <= inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.name} takes no --warehouse")
    _write_or_show(
        job(_get_or_create_session(), options.data_dir, **job_kwargs), options.output
    )
    return 0


def _follow(options: argparse.Namespace) -> int:
    """Run a stream over a warehouse's unprocessed bronze data and show or write its result."""
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)
    _write_or_show(LIVE_STREAMS[options.stream].catch_up(warehouse), options.output)
    return 0


def _sql(options: argparse.Namespace) -> int:
    """Query a warehouse and show or write the result."""
    _write_or_show(
        Warehouse(_get_or_create_session(), options.warehouse).sql(options.query),
        options.output,
    )
    return 0


def _archive(options: argparse.Namespace) -> int:
    """Archive a landing directory's text files in the landing_files table for inspection."""
    spark = _get_or_create_session()
    archive = archive_files(spark, options.landing_dir)
    Warehouse(spark, options.warehouse).publish("landing_files", archive)
    return 0


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()

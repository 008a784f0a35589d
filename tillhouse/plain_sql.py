"""Reference SQL that defines each job's expected output. Written for DuckDB, not for scale."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def load_job_sql(job: Callable) -> str:
    """Read sql/JOB.sql from the job's package. The query references the input tables by name."""
    package = job.__module__.rpartition(".")[0]
    return (
        files(package)
        .joinpath("sql", f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )

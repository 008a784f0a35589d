"""Test that each job with a plain SQL equivalent returns the same result as that query."""

from __future__ import annotations

from pathlib import Path

import pytest

import tillhouse
from tests.support import assert_same_table, run_sql
from tillhouse.cli import find_jobs
from tillhouse.plain_sql import load_job_sql

SQL_FILES = sorted(Path(tillhouse.__file__).parent.glob("*/sql/*.sql"))
JOBS_WITH_SQL = [path.stem for path in SQL_FILES if path.stem in find_jobs()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_output_matches_reference_sql(spark, any_shop, name):
    job = find_jobs()[name]
    assert_same_table(job(spark, any_shop), run_sql(any_shop, load_job_sql(job)))

"""Verify that every job with a SQL definition matches that query's output on the sample tables."""

from importlib.resources import files

import pytest

from hexloom.cli import JOB_PACKAGES
from hexloom.definitions import load_definition
from tests.support.compare import assert_matches_sql
from tests.support.defined_jobs import DEFINED_JOBS


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(spark, data_dir, run_sql, name):
    assert_matches_sql(
        DEFINED_JOBS[name](spark, data_dir), run_sql(load_definition(name), data_dir)
    )


def test_every_sql_definition_is_tested():
    job_dirs = [files("hexloom") / package for package in JOB_PACKAGES]
    sql_files = {
        f"{job_dir.name}/{file.name}"
        for job_dir in job_dirs
        for file in job_dir.iterdir()
        if file.name.endswith(".sql")
    }
    assert sql_files == {f"{name}.sql" for name in DEFINED_JOBS}

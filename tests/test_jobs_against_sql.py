"""Test that every job with a reference SQL statement matches DuckDB's result for it."""

import importlib
import pkgutil

import pytest

import loadloom
from loadloom.jobs import JOBS
from tests.support import assert_same_table, get_dataset_dir, submit_test_jobs, run_sql

SQL_STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(loadloom.__path__, "loadloom.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir):
    def run_job_and_sql(name, tables):
        source_dir = awkward_dir if tables == "awkward" else get_dataset_dir(tables)
        return JOBS[name](spark, source_dir).toArrow(), run_sql(
            SQL_STATEMENTS[name], source_dir
        )

    yield from submit_test_jobs(request, run_job_and_sql)


@pytest.mark.parametrize("tables", ["awkward", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_job_matches_reference_sql(request, outcomes, name, tables):
    actual, expected = outcomes.pop(request.node.name).result()
    if tables == "awkward":
        assert expected.num_rows > 0
    assert_same_table(actual, expected)

"""Check that every job with a reference SQL definition matches that query's output."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from afterdeal.definitions import list_definitions
from afterdeal.jobs import JOBS
from tests.support import as_if_large, assert_same_rows, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_definitions()]

# Expected row counts for jobs that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "cohort_attrition": 6,
    "driver_correlations": 6,
    "driver_moments": 18,
    "export_reports": 9,
}


def run_selected_jobs(request, spark, data_dir: str) -> dict[str, Future]:
    """Concurrently run the jobs of all selected tests that use the requesting fixture."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    with as_if_large(spark):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(on_awkward_tables, awkward_dir, name):
    actual = on_awkward_tables[name].result()
    expected = run_reference_sql(name, awkward_dir)
    assert len(expected) > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

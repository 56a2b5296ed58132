"""Test that every job succeeds on empty sources, since new deployments start without data."""

import pytest

from loadloom.jobs import JOBS
from tests.support import submit_test_jobs

# Expected row counts for reports that return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "weather_overall_statistics": 9,
    "weather_coverage_approx": 1,
    "training_report": 78,
    "lag_ablation": 3,
    "temperature_detail_ablation": 2,
    "foresight_ablation": 2,
}


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    yield from submit_test_jobs(
        request, lambda name: JOBS[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_sources(request, results, name):
    assert len(results[request.node.name].result()) == FIXED_ROW_COUNTS.get(name, 0)

"""Every job with a reference SQL query must match that query's result exactly."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tablewright.jobs import JOBS
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.sizes import plans_for_large_tables

REFERENCE_QUERIES = {
    name: sql for name, job in JOBS.items() if (sql := get_reference_sql(job))
}

DATASET_SCENARIOS = {
    "sample": ("sample_dir", nullcontext),
    "awkward": ("awkward_dir", nullcontext),
    "hollow": ("hollow_dir", nullcontext),
    "empty": ("empty_dir", nullcontext),
    "as_if_large": ("awkward_dir", plans_for_large_tables),
}


def compare(spark, name, data_dir):
    assert_matches_sql(JOBS[name](spark, data_dir), REFERENCE_QUERIES[name], data_dir)


@pytest.fixture(scope="module", params=DATASET_SCENARIOS)
def comparisons(request, spark):
    """Run a scenario's selected comparisons concurrently, since small jobs are mostly idle."""
    dataset_fixture, plan_context = DATASET_SCENARIOS[request.param]
    data_dir = request.getfixturevalue(dataset_fixture)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    job_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]
    with plan_context(spark), ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(compare, spark, name, data_dir) for name in job_names}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()

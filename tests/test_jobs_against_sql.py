"""Check each job with an exact result against its DuckDB reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.comparison import assert_same_rows, run_sql
from tillhouse.plans.index import all_jobs

JOBS = all_jobs()
SQL = {
    name: sql
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs, run concurrently because one job on small tables leaves most cores idle."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_job_matches_reference_sql(request, results, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_sql(SQL[name], request.getfixturevalue(tables)),
    )

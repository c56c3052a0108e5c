"""Tests that running a job on the early batches and then on all batches matches a single full run."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.test_jobs_against_sql import JOBS, SQL
from tillhouse.plans.refresh import Locations
from tillhouse.sources.catalog import Database
from tillhouse.workspace import make_scratch_path, make_unique_name

TARGET_FACTORIES = {
    "output": lambda spark: make_scratch_path(spark, "rerun"),
    "database": lambda spark: Database.fresh(spark, "rerun"),
    "database_name": lambda spark: make_unique_name("rerun"),
    "locations": Locations.fresh,
}
TARGET_PARAMETER_BY_JOB = {
    name: parameter
    for name in SQL
    for parameter in inspect.signature(JOBS[name]).parameters
    if parameter in TARGET_FACTORIES
}


@pytest.fixture(scope="module")
def earlier_tables(tmp_path_factory, small_tables):
    def is_in_initial_load(record):
        return all(
            (record.get(column) or 0) <= 1
            for column in ("batch_no", "export_no", "slocation_skey")
        )

    return write_tables(
        tmp_path_factory.mktemp("earlier"), small_tables, is_in_initial_load
    )


@pytest.fixture(scope="module")
def second_runs(request, spark, earlier_tables, awkward_tables):
    def run_twice(name):
        target_kwargs = {
            TARGET_PARAMETER_BY_JOB[name]: TARGET_FACTORIES[
                TARGET_PARAMETER_BY_JOB[name]
            ](spark)
        }
        JOBS[name](spark, earlier_tables, **target_kwargs).toArrow()
        return JOBS[name](spark, awkward_tables, **target_kwargs).toArrow()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_twice, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", TARGET_PARAMETER_BY_JOB)
def test_rerun_loads_new_data_without_duplicates(second_runs, awkward_tables, name):
    assert_same_rows(second_runs[name].result(), run_sql(SQL[name], awkward_tables))

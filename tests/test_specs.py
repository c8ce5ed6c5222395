"""Tests that every job with an exact result matches its SQL specification."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from peerwatch.catalog import JOBS
from peerwatch.operators.ordered import MIN_SLICE_SETTING
from peerwatch.specs import has_spec, build_spec_sql
from tests.compare import assert_matches_sql

JOBS_WITH_SPECS = [name for name in JOBS if has_spec(name)]
# These jobs read CSV or return a fixed set of rows even for empty input, so are tested separately.
SEPARATELY_TESTED_JOBS = (
    "load_csv_tables",
    "load_inferred_tables",
    "conform_tables",
    "metric_drift",
)
PARQUET_JOBS = [name for name in JOBS if name not in SEPARATELY_TESTED_JOBS]
CASES = [
    *[("awkward_dir", name) for name in JOBS_WITH_SPECS],
    *[
        pytest.param("sample_dir", name, marks=pytest.mark.thorough)
        for name in JOBS_WITH_SPECS
    ],
    *[
        pytest.param("empty_dir", name, marks=pytest.mark.thorough)
        for name in PARQUET_JOBS
    ],
]


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases in a thread pool, since one job on tiny tables leaves cores idle."""

    def check_job(input_fixture, input_dir, job_name):
        session = spark.newSession()
        if input_fixture == "awkward_dir":
            session.conf.set(MIN_SLICE_SETTING, "2")
        result_df = JOBS[job_name](session, input_dir)
        if has_spec(job_name):
            assert_matches_sql(result_df, build_spec_sql(job_name), input_dir)
        else:
            assert result_df.isEmpty()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["inputs"], item.callspec.params["name"])
        for item in module_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (inputs, name): pool.submit(
            check_job, inputs, request.getfixturevalue(inputs), name
        )
        for inputs, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("inputs", "name"), CASES)
def test_job_matches_sql_spec(checks, inputs, name):
    checks[inputs, name].result()

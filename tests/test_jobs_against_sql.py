"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from mailscope.plans.registry import discover_jobs, has_sql
from mailscope.session import configured
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, run_reference_sql

JOBS = {name: job for name, job in discover_jobs().items() if has_sql(name)}

# The edge-case timestamps fall into this time zone's daylight-saving gap.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", NON_DEFAULT_SETTINGS),
    "hot_keys": ("scattered_dir", LARGE_DATA_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Yield the scenario's data directory and a future for each selected job's result.

    Small jobs spend most of their time planning, so they run concurrently in separate sessions.
    """
    data_dir_fixture, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_dir_fixture)

    def run_job(name):
        session = spark.newSession()
        with configured(session, settings):
            return JOBS[name](session, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    job_names = [case["name"] for case in cases if case["scenario"] == request.param]
    pool = ThreadPoolExecutor(4)
    yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(scenario, name):
    data_dir, futures = scenario
    assert_same_rows(futures[name].result(), run_reference_sql(name, data_dir))

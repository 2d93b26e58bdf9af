"""Check that each deterministic job matches its SQL spec or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cinefold.job import discover_jobs
from cinefold.specs import has_spec, load_spec
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.compare import assert_same_rows, collect_rows, query_rows

JOBS = discover_jobs()
EXACT_JOBS = [
    name for name in JOBS if has_spec(name) or name in REFERENCE_IMPLEMENTATIONS
]

# Names of the Spark session fixture and data directory fixture for each scenario.
SCENARIO_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("strained", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases in a thread pool, since one small job cannot saturate the machine."""

    def run_job(name, session, data_dir):
        return collect_rows(JOBS[name](session, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_result"
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["setting"]): pool.submit(
            run_job,
            case["name"],
            *map(request.getfixturevalue, SCENARIO_FIXTURES[case["setting"]])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("setting", SCENARIO_FIXTURES)
def test_result(name, setting, results, request):
    data_dir = request.getfixturevalue(SCENARIO_FIXTURES[setting][1])
    expected = (
        query_rows(data_dir, load_spec(name))
        if has_spec(name)
        else REFERENCE_IMPLEMENTATIONS[name](data_dir)
    )
    assert_same_rows(results.pop((name, setting)).result(), expected)
    assert expected or setting == "empty"

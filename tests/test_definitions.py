"""Tests that every job with a SQL definition returns the same rows, column names and types as that query."""

import pytest

from duebook.definitions import get_sql_definition
from duebook.jobs import JOBS
from duebook.plans import steps, weekly
from tests.support.books import write_dataset
from tests.support.compare import assert_matches_sql_definition
from tests.support.together import start_concurrently

JOBS_WITH_SQL_DEFINITION = [
    name for name, job in JOBS.items() if get_sql_definition(job)
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), payers=[], services=[])


@pytest.fixture(scope="module", params=["awkward", "sample_books"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def on_source(request, spark, source):
    yield from start_concurrently(
        request, lambda name: JOBS[name](spark, source).toArrow()
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    yield from start_concurrently(
        request, lambda name: JOBS[name](spark, empty).toArrow()
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(on_source, source, name):
    result = on_source[name].result()
    assert result.num_rows > 0
    assert_matches_sql_definition(JOBS[name], result, source)


@pytest.mark.parametrize("job", [steps.report_layout, steps.sink_report_bundle])
def test_bundle_manifest_is_identical_before_writing_and_in_every_format(
    spark, awkward, job
):
    assert_matches_sql_definition(
        weekly.report_bundle_export, job(spark, awkward), awkward
    )

"""Compare every job that has an exact expected result with its brute-force reference implementation."""

import pytest

from bugsift.jobs import discover_jobs
from tests.brute_force import bayes, corpus, pages, sheets, text
from tests.result_schemas import RESULT_SCHEMAS
from tests.support import assert_rows, assert_schema, submit_selected_jobs

JOBS = discover_jobs()
EXPECTED = {
    name: getattr(module, name)
    for module in (text, pages, sheets, corpus, bayes)
    for name in JOBS
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def results(request, spark, tables):
    return submit_selected_jobs(
        request, lambda name: JOBS[name](spark, tables.folder).toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_brute_force(results, tables, name):
    assert_schema(results[name].result(), RESULT_SCHEMAS[name])
    assert_rows(results[name].result(), EXPECTED[name](tables))


def test_every_job_has_a_result_schema():
    assert sorted(RESULT_SCHEMAS) == sorted(JOBS)

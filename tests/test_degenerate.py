"""Test jobs on degenerate training data: no rows, a single class or an empty vocabulary."""

import pytest

from tests.support import assert_rows, write_tables
from tests.test_exact_jobs import EXPECTED, JOBS

ONLY_NON_BUGS = [(f"AB-{number}", "add more docs", "NUG", None) for number in range(30)]
NO_TERMS = [
    (f"AB-{number}", "a 1", "BUG" if number % 3 else "NUG", None)
    for number in range(30)
]


@pytest.fixture(
    scope="module",
    params=[[], ONLY_NON_BUGS, NO_TERMS],
    ids=["no rows", "one class", "no terms"],
)
def meagre(request, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("meagre"), hand_labelled=request.param)


def test_naive_bayes_matches_brute_force(spark, meagre):
    assert_rows(
        JOBS["evaluate_naive_bayes"](spark, meagre.folder),
        EXPECTED["evaluate_naive_bayes"](meagre),
    )


def test_every_classifier_falls_back_to_majority_class(spark, meagre):
    expected = {row[:2]: row[3:7] for row in EXPECTED["evaluate_naive_bayes"](meagre)}
    rows = JOBS["compare_models"](spark, meagre.folder).collect()
    assert len(rows) == 12
    for row in rows:
        assert (row.tp, row.tn, row.fp, row.fn) == expected[row.corpus, row.features]

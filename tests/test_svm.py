"""Tests for the regularized SVM against a row-level reference objective and a dual lower bound on its minimum."""

import numpy as np
import pytest

from bugsift.models import converging_svm
from bugsift.models.experiments import predict
from bugsift.models.study import Fit
from bugsift.models.svm import LinearSvm
from bugsift.plans.inputs import open_study
from bugsift.plans.inspection import svm_converged_weights, svm_training_curve
from tests.brute_force import corpus

PENALTY = 0.1


@pytest.fixture(scope="module")
def problem(tables):
    """Return the training matrix (including duplicate rows), -1/+1 labels, and per-term standard deviations."""
    train_rows = corpus.sides(tables)[0]
    vocabulary = corpus.vocabulary(train_rows)
    features = np.zeros((len(train_rows), len(vocabulary)))
    for i, row in enumerate(train_rows):
        for term, value in corpus.vector(row, vocabulary, "l1").items():
            features[i, vocabulary[term][0]] = value
    return (
        features,
        np.array([2.0 * row.label - 1 for row in train_rows]),
        features.std(axis=0, ddof=1),
    )


@pytest.fixture(scope="module")
def lower_bound(problem):
    """Return the dual objective after accelerated projected gradient ascent, a lower bound on the primal objective."""
    features, labels, stddevs = problem
    signed_x = (
        labels[:, None]
        * (features - features.mean(axis=0))
        / np.where(stddevs > 0, stddevs, np.inf)
    )
    scale = PENALTY * len(labels)
    step_size = scale / np.linalg.norm(signed_x, 2) ** 2

    def project(point):
        low = -np.abs(point).max() - 1
        high = np.abs(point).max() + 1
        for _ in range(50):
            shift = (low + high) / 2
            projected = np.clip(point - shift * labels, 0, 1)
            low, high = (shift, high) if projected @ labels > 0 else (low, shift)
        return projected

    alpha = lookahead = np.zeros(len(labels))
    for iteration in range(600):
        prev_alpha = alpha
        alpha = project(
            lookahead + step_size * (1 - signed_x @ (lookahead @ signed_x) / scale)
        )
        lookahead = alpha + iteration / (iteration + 3) * (alpha - prev_alpha)
    return alpha.mean() - PENALTY / 2 * np.sum((alpha @ signed_x / scale) ** 2)


def test_converged_objective_is_within_one_percent_of_minimum(
    spark, tables, problem, lower_bound
):
    features, labels, stddevs = problem
    rows = svm_converged_weights(spark, tables.folder).orderBy("term_index").collect()
    assert [row.term for row in rows] == list(
        corpus.vocabulary(corpus.sides(tables)[0])
    )
    weights = np.array([row.weight for row in rows])
    hinge_loss = np.maximum(
        1 - labels * (features @ weights + rows[0].intercept), 0
    ).mean()
    assert rows[0].objective == pytest.approx(
        hinge_loss + PENALTY / 2 * np.sum((weights * stddevs) ** 2), abs=1e-9
    )
    assert (
        lower_bound <= rows[0].objective <= max(1.01 * lower_bound, lower_bound + 0.001)
    )


def test_training_curve_approaches_minimum_with_multiple_tasks(
    spark, tables, problem, lower_bound, monkeypatch
):
    monkeypatch.setattr(converging_svm, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(converging_svm, "MAX_UNMERGED_TASKS", 1)
    rows = svm_training_curve(spark, tables.folder).orderBy("max_iter").collect()
    assert rows[0] == pytest.approx((0, len(problem[1]), 0, 1.0, 1.0, 0.5))
    assert [row.max_iter for row in rows] == [0, 10, 20, 30, 100]
    assert [row.objective for row in rows] == sorted(
        (row.objective for row in rows), reverse=True
    )
    assert all(
        0 < row.iterations <= row.max_iter and row.hinge_loss < row.objective
        for row in rows[1:]
    )
    assert lower_bound <= rows[-1].objective <= 1.05 * lower_bound


@pytest.mark.parametrize(
    ("max_iter", "changes"),
    [
        (2, {}),
        (99, {"STEP_LENGTHS": [1e9]}),
        (99, {"STALL_ITERATIONS": 2, "STALL_SHARE": 1e-9}),
    ],
    ids=["out of iterations", "no step helps", "stalled"],
)
def test_training_raises_when_not_converged(
    spark, tables, monkeypatch, max_iter, changes
):
    for name, value in changes.items():
        monkeypatch.setattr(converging_svm, name, value)
    with open_study(spark, tables.folder) as study, pytest.raises(
        converging_svm.ConvergenceError
    ):
        list(
            converging_svm.train_to_convergence(
                study, Fit(LinearSvm(PENALTY, max_iter), "l1")
            )
        )

"""A dense recursive reference implementation for the sparse random forest, and bootstrap sampling tests."""

import hashlib
import itertools
from dataclasses import replace

import numpy as np
import pytest

from bugsift.models import trees
from bugsift.plans.inputs import open_study


@pytest.fixture(scope="module")
def study(spark, tables):
    with open_study(spark, tables.folder) as active_study:
        yield active_study


def impurity(weights, labels):
    bug_fraction = np.average(labels, weights=weights)
    return weights.sum() * (1 - bug_fraction**2 - (1 - bug_fraction) ** 2)


def impurity_decrease(weights, labels, split_mask):
    return (
        impurity(weights, labels)
        - impurity(weights * split_mask, labels)
        - impurity(weights * ~split_mask, labels)
    )


def sample_candidate_terms(forest, key, depth):
    terms = np.arange(forest.term_count)
    return terms[
        trees.is_candidate(
            trees.hash_multipliers(key, depth),
            trees.hash_multipliers(terms, depth),
            forest.candidate_share,
        )
    ]


def dense_tree(forest, train, labels, weights, test, gains, key, depth=1):
    """Fit a tree by trying every threshold of every candidate term, and return the test rows' bug probabilities."""
    candidate_splits = [
        (round(impurity_decrease(weights, labels, split_mask), 9), -term, -threshold)
        for term in (
            sample_candidate_terms(forest, key, depth)
            if depth <= forest.fit.learner.max_depth
            else []
        )
        for threshold in range(1, train.max() + 1)
        if 0 < weights @ (split_mask := train[:, term] >= threshold) < weights.sum()
    ]
    gain, term, threshold = max(candidate_splits, default=(0, 0, 0))
    if gain <= 0:
        return np.full(len(test), np.average(labels, weights=weights))
    gains[-term] += gain
    split_mask = train[:, -term] >= -threshold
    children = (split_mask, trees.splitmix_hash(key, 2 * depth + 1)), (~split_mask, key)
    child_scores = [
        dense_tree(
            forest, train, labels, weights * mask, test, gains, child_key, depth + 1
        )
        for mask, child_key in children
    ]
    return np.where(test[:, -term] >= -threshold, *child_scores)


@pytest.mark.parametrize("copies", [1, 4, 10**6])
def test_bootstrap_weights_are_poisson_and_independent(copies):
    keys = np.frombuffer(hashlib.shake_128(b"keys").digest(8 * 40_000), "i8")
    weights = trees.bootstrap(keys, np.full(len(keys), copies), trees=4).astype(float)
    assert weights.mean() == pytest.approx(copies, rel=0.02)
    assert weights.var() == pytest.approx(copies, rel=0.03)
    assert np.abs(np.corrcoef(weights) - np.eye(4)).max() < 0.03

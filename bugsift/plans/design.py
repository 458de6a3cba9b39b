"""Study configuration: data splits, model experiments and hyperparameter grids."""

from __future__ import annotations

from bugsift.models.forest import RandomForest
from bugsift.models.naive_bayes import NaiveBayes
from bugsift.models.study import Experiment, Fit, Learner, DataSubset
from bugsift.models.svm import LinearSvm
from bugsift.models.tuning import GridSearch, build_param_grid
from bugsift.operators.corpus import COMPLETE, CORPORA, OLD
from bugsift.operators.splits import CHECK, FIT, TEST, TRAIN
from bugsift.operators.vectors import COUNTS, FEATURES, L1

TRAIN_SPLIT = DataSubset(COMPLETE, TRAIN)
TEST_SPLIT = DataSubset(COMPLETE, TEST)
TUNING_SPLIT = DataSubset(COMPLETE, TRAIN, FIT)
VALIDATION_SPLIT = DataSubset(COMPLETE, TRAIN, CHECK)

DEEP_FOREST = RandomForest(num_trees=40, max_depth=30, max_bins=32)
LARGE_FOREST = RandomForest(num_trees=60, max_depth=30, max_bins=40)

# The model selected from each family for scoring individual issues.
CHOSEN_BAYES = Fit(NaiveBayes(), COUNTS, TRAIN_SPLIT)
CHOSEN_FOREST = Fit(DEEP_FOREST, COUNTS, TRAIN_SPLIT)
CHOSEN_SVM = Fit(LinearSvm(), L1, TRAIN_SPLIT)

# Trained without hand labels, so it can be evaluated against them or used to validate them.
AUDITED_BAYES = Fit(NaiveBayes(), COUNTS, DataSubset(OLD))


def build_experiments(learner: Learner) -> list[Experiment]:
    """Build an experiment for ``learner`` on each combination of corpus and feature type."""
    return [
        Fit(learner, features, DataSubset(corpus)).tested_on()
        for corpus in CORPORA
        for features in FEATURES
    ]


BAYES_EXPERIMENTS = build_experiments(NaiveBayes())
SVM_EXPERIMENTS = build_experiments(LinearSvm())
FOREST_EXPERIMENTS = [
    Fit(RandomForest(), COUNTS, TRAIN_SPLIT).tested_on(),
    Fit(RandomForest(), L1, TRAIN_SPLIT).tested_on(),
    CHOSEN_FOREST.tested_on(),
    Fit(LARGE_FOREST, L1, TRAIN_SPLIT).tested_on(),
    Fit(DEEP_FOREST, COUNTS, DataSubset(OLD)).tested_on(),
    Fit(DEEP_FOREST, L1, DataSubset(OLD)).tested_on(),
]

BAYES_SEARCH = GridSearch(
    build_param_grid(NaiveBayes(), smoothing=(0.0, 0.2, 0.4, 0.6, 0.8, 1.0)),
    COUNTS,
    TUNING_SPLIT,
    tie_decimals=9,
)
FOREST_SEARCH = GridSearch(
    build_param_grid(
        RandomForest(),
        num_trees=(30, 40, 50, 60),
        max_depth=(20, 30),
        max_bins=(30, 35, 40),
    ),
    L1,
    TUNING_SPLIT,
)
SVM_SEARCH = GridSearch(
    build_param_grid(
        LinearSvm(), reg_param=(10.0, 1.0, 0.0, 0.1, 0.01), max_iter=(10, 20, 30)
    ),
    L1,
    TRAIN_SPLIT,
)

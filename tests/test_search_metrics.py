"""Tests that grid search computes only the ranking metric used for model selection."""

from bugsift.models.experiments import evaluate_experiments, evaluate_for_metrics
from bugsift.models.naive_bayes import NaiveBayes
from bugsift.models.study import Fit
from bugsift.plans.inputs import open_study
from tests.support import assert_rows


def test_skipping_ranking_metric_leaves_other_metrics_unchanged(spark, tables):
    experiments = [Fit(NaiveBayes(smoothing)).tested_on() for smoothing in (0.0, 1.0)]
    with open_study(spark, tables.folder) as study:
        expected_df = evaluate_experiments(study, experiments).drop("auc_margin")
        actual_df = evaluate_for_metrics(study, experiments, ["auc"])
        assert actual_df.columns == expected_df.columns
        assert_rows(actual_df, expected_df.collect())

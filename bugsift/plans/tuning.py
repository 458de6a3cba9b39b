"""Jobs that tune each classifier's hyperparameters with cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bugsift.models.experiments import evaluate_resumably
from bugsift.models.study import DataSubset
from bugsift.models.tuning import METRICS, GridSearch, cross_validate
from bugsift.operators.metrics import RATIOS
from bugsift.operators.relational import union_all
from bugsift.operators.splits import FOLDS
from bugsift.plans.design import (
    BAYES_SEARCH,
    VALIDATION_SPLIT,
    FOREST_SEARCH,
    SVM_SEARCH,
    TEST_SPLIT,
)
from bugsift.plans.inputs import open_study
from bugsift.sources.store import Table
from bugsift.sources.workspace import resolve_output_dir

FOLD_COLUMNS = (
    "cv_rows",
    *(f"auc_fold{fold}" for fold in range(FOLDS)),
    "mean_auc",
    "is_best",
)


def _run_grid_search(
    spark: SparkSession,
    data_dir: str,
    search: GridSearch,
    eval_splits: Sequence[DataSubset],
) -> DataFrame:
    with open_study(spark, data_dir, tuning=True) as study:
        return cross_validate(study, [search], eval_splits)[0]


def tune_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select smoothing on the tuning set and evaluate the best model on the validation and test splits.

    Without smoothing, a term unseen in one class has no finite score, so such a candidate cannot be selected.
    """
    report = _run_grid_search(
        spark, data_dir, BAYES_SEARCH, [VALIDATION_SPLIT, TEST_SPLIT]
    )
    return report.select(
        "candidate", "smoothing", "mean_auc", "is_best", "check_auc", *RATIOS
    )


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of trees, max depth and max bins, and evaluate the best model on the validation split."""
    report = _run_grid_search(spark, data_dir, FOREST_SEARCH, [VALIDATION_SPLIT])
    return report.select(
        "num_trees", "max_depth", "max_bins", *FOLD_COLUMNS, "check_auc"
    )


def tune_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune regularization and max iterations on the training split, and evaluate the best model on the test split."""
    report = _run_grid_search(spark, data_dir, SVM_SEARCH, [TEST_SPLIT])
    return report.select(
        "candidate", "reg_param", "max_iter", *FOLD_COLUMNS, "test_auc", *RATIOS
    )


def tune_by_metric_and_folds(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = METRICS,
    fold_counts: Sequence[int] = (3, 5),
) -> DataFrame:
    """Tune naive Bayes smoothing for each metric and fold count to show how they affect model selection.

    All searches share one fitting pass and one scoring pass. ``check_score`` is the refitted best model's
    metric on the validation split.
    """
    searches = [
        replace(BAYES_SEARCH, metric=metric, folds=folds)
        for metric in metrics
        for folds in fold_counts
    ]
    with open_study(spark, data_dir, tuning=True, fold_counts=fold_counts) as study:
        reports = cross_validate(study, searches, [VALIDATION_SPLIT])
    return union_all(
        *(
            report.select(
                lit(search.metric).alias("metric"),
                lit(search.folds).alias("folds"),
                "candidate",
                "smoothing",
                col(f"mean_{search.metric}").alias("mean_score"),
                "is_best",
                col(f"check_{search.metric}").alias("check_score"),
            )
            for search, report in zip(searches, reports)
        )
    )


def resume_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_budget: int = 8,
) -> DataFrame:
    """Split the naive Bayes grid search across two runs and return the AUC for each candidate and fold.

    The first run stops after ``first_budget`` fits. The second resumes using only the ``results``
    table and computes the remaining fits, as a restart with the same ``output_dir`` would.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/results"
    experiments = BAYES_SEARCH.experiments()
    with open_study(spark, data_dir, tuning=True) as study:
        evaluate_resumably(study, experiments, Table(spark, path), budget=first_budget)
        results = evaluate_resumably(study, experiments, Table(spark, path))
    return BAYES_SEARCH.numbered(results).select(
        "candidate",
        F.replace("held_out", lit("fold")).cast("int").alias("fold"),
        "smoothing",
        "train_rows",
        col("test_rows").alias("held_out_rows"),
        "auc",
    )


JOBS = (
    tune_naive_bayes,
    tune_random_forest,
    tune_linear_svm,
    tune_by_metric_and_folds,
    resume_grid_search,
)

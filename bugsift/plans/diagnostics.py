"""Jobs for classifier diagnostics and error analysis."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, tanh, when

from bugsift.functions.counting import weighted_count_if, total
from bugsift.models.experiments import PR_AREAS, describe_experiments, predict
from bugsift.models.naive_bayes import NaiveBayes
from bugsift.models.study import Fit, DataSubset, Study
from bugsift.operators.corpus import CORPORA
from bugsift.operators.metrics import (
    OUTCOMES,
    RATIOS,
    filter_outcome,
    metrics_report,
    pr_areas,
    roc_points,
)
from bugsift.operators.ordering import top_n_copies_per_group
from bugsift.operators.relational import broadcast_if_small, union_all
from bugsift.operators.vectors import COUNTS, L1
from bugsift.plans.design import (
    BAYES_EXPERIMENTS,
    CHOSEN_BAYES,
    CHOSEN_FOREST,
    CHOSEN_SVM,
    TEST_SPLIT,
)
from bugsift.plans.inputs import open_study, with_project
from bugsift.sources.workspace import checkpoint


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the precision-recall curve for each naive Bayes model, by bug score and by margin.

    This is more informative than ROC AUC when bugs are rare, since it ignores true negatives.
    """
    with open_study(spark, data_dir, CORPORA) as study:
        pr_auc = pr_areas(predict(study, BAYES_EXPERIMENTS), ["experiment"], PR_AREAS)
        return describe_experiments(study, BAYES_EXPERIMENTS, pr_auc).select(
            "corpus", "features", "test_bugs", *PR_AREAS
        )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes ROC curve over all margins, to help choose a decision threshold."""
    with open_study(spark, data_dir) as study:
        predictions = predict(study, [CHOSEN_BAYES.tested_on()])
        test_size = study.size(TEST_SPLIT)
        thresholds = predictions.withColumn(
            "threshold", col("margin").cast("decimal(18,6)")
        )
        return roc_points(thresholds, test_size.bugs, test_size.nugs)


def score_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Group test issues into equal-width bins of naive Bayes bug probability and compute each bin's bug rate.

    If the observed rate is far from a bin's mean probability, the model is poorly calibrated and its
    confidence should not be presented to users as a probability.
    """
    copies = col("copies")
    probability = (1 + tanh(col("margin") / 2)) / 2
    bin_index = least((probability * bands).cast("int"), lit(bands - 1))
    with open_study(spark, data_dir) as study:
        binned = predict(study, [CHOSEN_BAYES.tested_on()]).groupBy(
            bin_index.alias("band")
        )
        calibration = binned.agg(
            F.sum(copies).alias("documents"),
            (F.sum(probability * copies) / F.sum(copies)).alias("mean_probability"),
            (F.sum(col("label") * copies) / F.sum(copies)).alias("bug_share"),
        )
        return checkpoint(calibration)


def metrics_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-project test metrics for the selected naive Bayes model, to find where it underperforms."""
    with open_study(spark, data_dir) as study:
        predictions = with_project(
            predict(study, [CHOSEN_BAYES.tested_on()], keep=["issue_id"])
        )
        report = metrics_report(predictions, ["project"], {"auc_margin": "margin"})
        return checkpoint(report.select("project", *OUTCOMES, *RATIOS, "auc_margin"))


def worst_errors(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the most confident naive Bayes false positives and false negatives. Many are labelling errors."""
    with open_study(spark, data_dir, keep=["summary"]) as study:
        keys = ["issue_id", "text_key"]
        errors = filter_outcome(
            predict(study, [CHOSEN_BAYES.tested_on()], keep=keys), "FP", "FN"
        )
        sort_keys = [F.abs("margin").desc(), "issue_id"]
        rank = F.rank().over(Window.partitionBy("outcome").orderBy(*sort_keys))
        top_errors = checkpoint(
            errors.drop("copies").withColumn("rank", rank).filter(col("rank") <= limit)
        )
        with_summary = study.rows(TEST_SPLIT).join(
            broadcast_if_small(top_errors, top_errors.count()), [*keys, "label"]
        )
        ranked = top_n_copies_per_group(
            with_summary, ["outcome"], [*sort_keys, "summary"], limit
        )
        return checkpoint(
            ranked.select("outcome", "place", "issue_id", "summary", "margin")
        )


def _side_by_side(study: Study, specs: Mapping[str, Sequence[Fit]]) -> DataFrame:
    """Pivot test predictions into one column per key of ``specs``, alongside ``corpus``, ``label`` and ``copies``.

    Each key has one fit spec per corpus. Documents with identical stems get the same predictions, so they share a row.
    """
    names, experiments = zip(
        *((name, spec.tested_on()) for name in specs for spec in specs[name])
    )
    name = lit(list(names))[col("experiment")]
    corpus = lit([experiment.held_out.corpus for experiment in experiments])[
        col("experiment")
    ]
    grouped = predict(study, experiments, keep=["text_key"]).groupBy(
        corpus.alias("corpus"), "label", "text_key"
    )
    prediction_columns = (
        F.max(when(name == column, col("prediction"))).alias(column) for column in specs
    )
    return grouped.agg(
        weighted_count_if(name == names[0]).alias("copies"), *prediction_columns
    )


def normalization_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test issues naive Bayes classifies correctly with raw counts, normalized counts, both or neither.

    A paired comparison reveals fixes and regressions that cancel out in overall accuracy.
    """
    counts_correct, l1_correct = (
        col(features) == col("label") for features in (COUNTS, L1)
    )
    specs = {
        features: [
            Fit(NaiveBayes(), features, DataSubset(corpus)) for corpus in CORPORA
        ]
        for features in (COUNTS, L1)
    }
    with open_study(spark, data_dir, CORPORA) as study:
        predictions = _side_by_side(study, specs)
        comparison = predictions.groupBy("corpus", "label").agg(
            weighted_count_if(counts_correct & l1_correct).alias("both_right"),
            weighted_count_if(counts_correct & ~l1_correct).alias("only_counts_right"),
            weighted_count_if(~counts_correct & l1_correct).alias("only_l1_right"),
            weighted_count_if(~counts_correct & ~l1_correct).alias("both_wrong"),
        )
        return checkpoint(comparison)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test issues for all 16 combinations of the label and the three classifiers' predictions.

    If the classifiers misclassify different issues, a voting ensemble would improve accuracy.
    """
    specs = {
        "bayes_prediction": [CHOSEN_BAYES],
        "forest_prediction": [CHOSEN_FOREST],
        "svm_prediction": [CHOSEN_SVM],
    }
    keys = ["label", *specs]
    columns = zip(*itertools.product((0, 1), repeat=len(keys)))
    combinations = spark.createDataFrame(
        pa.table([pa.array(values, pa.int32()) for values in columns], names=keys)
    )
    with open_study(spark, data_dir) as study:
        predictions = _side_by_side(study, specs)
        return checkpoint(
            union_all(combinations, predictions)
            .groupBy(*keys)
            .agg(total("copies").alias("documents"))
        )


JOBS = (
    area_under_pr,
    roc_curve,
    score_calibration,
    metrics_by_project,
    worst_errors,
    normalization_effect,
    model_agreement,
)

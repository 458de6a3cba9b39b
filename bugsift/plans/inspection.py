"""Jobs that inspect trained classifiers: weights, feature importances and training curves."""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, explode, inline, lit, when

from bugsift.functions.issues import BUG, NUG
from bugsift.functions.ratios import safe_divide
from bugsift.models.converging_svm import SvmState, train_to_convergence
from bugsift.models.naive_bayes import (
    CLASSES,
    ROUNDING_DECIMALS,
    NaiveBayes,
    lookup_by_model,
)
from bugsift.models.study import Fit, DataSubset, Study
from bugsift.models.svm import LinearSvm
from bugsift.operators.corpus import COMPLETE, CORPORA
from bugsift.operators.metrics import metrics_report
from bugsift.operators.ordering import top_n_per_group
from bugsift.operators.vectors import COUNTS, L1
from bugsift.operators.vocabulary import sum_term_weights
from bugsift.plans.design import (
    BAYES_EXPERIMENTS,
    CHOSEN_FOREST,
    TEST_SPLIT,
    TRAIN_SPLIT,
)
from bugsift.plans.inputs import open_study
from bugsift.sources.workspace import checkpoint

PENALIZED_SVM = LinearSvm(reg_param=0.1, max_iter=sys.maxsize)
CURVE_POINT_SCHEMA = pa.schema(
    {
        "max_iter": pa.int32(),
        "train_rows": pa.int64(),
        "iterations": pa.int32(),
        "objective": pa.float64(),
        "hinge_loss": pa.float64(),
    }
)


def _build_term_table(study: Study, columns: Mapping[str, np.ndarray]) -> DataFrame:
    """Build a DataFrame of the complete corpus's ``term`` and ``term_index``, plus model values aligned by index."""
    terms = pa.array(study.terms(COMPLETE), pa.string())
    term_table = pa.table(
        {"term": terms, "term_index": np.arange(len(terms), dtype="i4"), **columns}
    )
    return study.spark.createDataFrame(term_table)


def naive_bayes_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log weights and log priors of the four naive Bayes models as one table, for scoring in plain SQL."""
    fit_specs = [experiment.fit for experiment in BAYES_EXPERIMENTS]
    with open_study(spark, data_dir, CORPORA) as study:
        models = NaiveBayes.fit_all(study, fit_specs)
        weights = models.weights.select(
            lookup_by_model([spec.rows.corpus for spec in fit_specs]).alias("corpus"),
            lookup_by_model([spec.features for spec in fit_specs]).alias("features"),
            "term",
            *(f"log_weight_{name}" for name in CLASSES),
            *(models.log_prior(name).alias(f"log_prior_{name}") for name in CLASSES),
        )
        return checkpoint(weights)


def most_telling_terms(
    spark: SparkSession, data_dir: str, limit: int = 25
) -> DataFrame:
    """Return the terms with the highest and lowest bug log odds under each corpus's naive Bayes model."""
    with open_study(spark, data_dir, CORPORA) as study:
        models = NaiveBayes.fit_all(
            study, [Fit(NaiveBayes(), COUNTS, DataSubset(corpus)) for corpus in CORPORA]
        )
        log_odds = F.round(
            col("log_weight_bug") - col("log_weight_nug"), ROUNDING_DECIMALS
        )
        terms = models.weights.select(
            lookup_by_model(CORPORA).alias("corpus"), "term", log_odds.alias("log_odds")
        )
        terms_with_counts = terms.join(study.vocabulary, ["corpus", "term"])
        terms_by_class = terms_with_counts.withColumn(
            "direction", explode(lit([BUG, NUG]))
        )
        class_log_odds = when(col("direction") == BUG, col("log_odds")).otherwise(
            -col("log_odds")
        )
        ranked = top_n_per_group(
            terms_by_class,
            ["corpus", "direction"],
            [class_log_odds.desc(), "term"],
            limit,
        )
        return checkpoint(
            ranked.select(
                "corpus", "direction", "place", "term", "log_odds", "doc_count"
            )
        )


def forest_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's normalized Gini importance in the deep random forest, or 0 if no tree uses it."""
    with open_study(spark, data_dir) as study:
        importances = CHOSEN_FOREST.learner.fit_all(study, [CHOSEN_FOREST]).importances(
            0
        )
        term_importances = study.vocabulary.join(
            _build_term_table(study, {"importance": importances}),
            ["term", "term_index"],
        )
        return term_importances.select("term", "term_index", "doc_count", "importance")


def svm_converged_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term weights of a regularized SVM trained to convergence on normalized counts.

    Regularization makes the optimal weights unique, so they can be interpreted and compared.
    Training runs until the objective is within 1% of its minimum, and fails if it stalls.
    """
    with open_study(spark, data_dir) as study:
        (final_state,) = deque(
            train_to_convergence(study, Fit(PENALIZED_SVM, L1, TRAIN_SPLIT)), maxlen=1
        )
        term_weights = study.vocabulary.join(
            _build_term_table(study, {"weight": final_state.weights}),
            ["term", "term_index"],
        )
    summary_cols = (
        lit(getattr(final_state, name)).alias(name)
        for name in ("intercept", "objective", "iterations")
    )
    return term_weights.select("term", "term_index", "weight", *summary_cols)


def _test_margins(study: Study, states: Mapping[int, SvmState]) -> DataFrame:
    """Compute test document margins on normalized counts for each SVM state, keyed by ``max_iter``."""
    weights = _build_term_table(
        study, {f"after_{limit}": state.weights for limit, state in states.items()}
    ).drop("term_index")
    weight_sums = sum_term_weights(
        study.rows(TEST_SPLIT).select("label", "copies", "stems"),
        weights,
        [],
        study.max_terms,
    )
    in_vocab_count = col("known_stems")
    margins = array(
        *(
            state.intercept + safe_divide(col(f"after_{limit}"), in_vocab_count)
            for limit, state in states.items()
        )
    )
    scored = weight_sums.select(
        "*", inline(arrays_zip(lit(list(states)), margins)).alias("max_iter", "margin")
    )
    return scored.withColumn("prediction", (col("margin") > 0).cast("int"))


def svm_training_curve(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = (0, 10, 20, 30, 100)
) -> DataFrame:
    """Report the regularized SVM's objective, hinge loss and test AUC per iteration limit to show diminishing returns.

    All rows come from a single training run, and each describes the best model found within its limit.
    """
    fit_spec, states = Fit(PENALIZED_SVM, L1, TRAIN_SPLIT), {}
    with open_study(spark, data_dir) as study:
        for state in islice(train_to_convergence(study, fit_spec), max(limits) + 1):
            states |= {limit: state for limit in limits if limit >= state.iterations}
        train_rows = study.size(TRAIN_SPLIT).documents
        points = [
            {"max_iter": limit, "train_rows": train_rows, **state._asdict()}
            for limit, state in states.items()
        ]
        test_metrics = metrics_report(
            _test_margins(study, states), ["max_iter"], {"test_auc": "margin"}
        )
        curve = spark.createDataFrame(
            pa.Table.from_pylist(points, CURVE_POINT_SCHEMA)
        ).join(test_metrics, "max_iter", "left")
        return checkpoint(curve.select(*CURVE_POINT_SCHEMA.names, "test_auc"))


JOBS = (
    naive_bayes_weights,
    most_telling_terms,
    forest_term_importance,
    svm_converged_weights,
    svm_training_curve,
)

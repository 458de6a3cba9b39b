"""Jobs that generate per-issue predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from bugsift.functions.issues import BUG, NUG
from bugsift.models.classifier import Classifier
from bugsift.models.experiments import predict
from bugsift.models.naive_bayes import BayesModels, NaiveBayes
from bugsift.models.study import Fit
from bugsift.operators.corpus import HAND_COLUMNS, stem_corpus, with_label
from bugsift.operators.expansion import expand_copies
from bugsift.operators.relational import drop_incomplete
from bugsift.operators.skew import spread
from bugsift.plans.design import (
    AUDITED_BAYES,
    CHOSEN_BAYES,
    CHOSEN_FOREST,
    CHOSEN_SVM,
    TEST_SPLIT,
)
from bugsift.plans.inputs import read_new_issues, open_study
from bugsift.sources.store import Table
from bugsift.sources.tables import read_table
from bugsift.sources.workspace import checkpoint, resolve_output_dir


def load_or_fit_classifier(
    spark: SparkSession, data_dir: str, fit_spec: Fit, output_dir: str
) -> BayesModels:
    """Load ``classifier`` from ``output_dir``, fitting it only if missing so scores are stable across restarts."""
    path = f"{output_dir}/classifier"
    if Table(spark, path).exists():
        return Classifier.load(spark, path).models
    with open_study(spark, data_dir, [fit_spec.rows.corpus]) as study:
        return Classifier.train(study, fit_spec, path).models


def _expand_test_predictions(scored: DataFrame, *score_cols: Column | str) -> DataFrame:
    return expand_copies(
        checkpoint(
            scored.select("issue_id", "label", *score_cols, "prediction", "copies")
        )
    )


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test issue's per-class log scores and prediction from naive Bayes on term counts."""
    with open_study(spark, data_dir) as study:
        test_df = study.rows(TEST_SPLIT).select("issue_id", "label", "copies", "stems")
        return _expand_test_predictions(
            NaiveBayes.fit_all(study, [CHOSEN_BAYES]).score(test_df),
            "score_bug",
            "score_nug",
        )


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test issues with the deep random forest on term counts. A probability above 0.5 predicts a bug."""
    with open_study(spark, data_dir) as study:
        scored = predict(study, [CHOSEN_FOREST.tested_on()], keep=["issue_id"])
        return _expand_test_predictions(scored, col("score").alias("bug_probability"))


def linear_svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test issues with the linear SVM on normalized counts. A positive margin predicts a bug."""
    with open_study(spark, data_dir) as study:
        return _expand_test_predictions(
            predict(study, [CHOSEN_SVM.tested_on()], keep=["issue_id"]), "margin"
        )


def suggest_labels(issues: DataFrame, classifier: BayesModels) -> DataFrame:
    """Score issues and add the ``suggested`` class. Each row needs a unique ``issue_id`` and a ``summary``."""
    # Join the summaries back after scoring to avoid hashing each summary once per stem.
    issues = checkpoint(issues)
    scored = classifier.score(stem_corpus(issues).select("issue_id", "stems"))
    return issues.join(scored, "issue_id").select(
        "issue_id",
        "summary",
        "known_stems",
        "score_bug",
        "score_nug",
        when(col("prediction") == 1, BUG).otherwise(NUG).alias("suggested"),
    )


def score_new_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a label for each requested issue that has a summary, as a starting point for hand labelling.

    The model is saved as ``classifier``, then reloaded to generate the ``suggestions`` table.
    Suggestions with few ``known_stems`` depend mostly on the class priors.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    with open_study(spark, data_dir) as study:
        classifier = Classifier.train(
            study, CHOSEN_BAYES, f"{base_dir}/classifier"
        ).models
    suggestions = suggest_labels(read_new_issues(spark, data_dir), classifier)
    return Table(spark, f"{base_dir}/suggestions").replace(suggestions).read()


def suspect_hand_labels(
    spark: SparkSession, data_dir: str, min_margin: float = 3.0
) -> DataFrame:
    """Flag hand labels for review when a model trained on audited issues disagrees by at least ``min_margin``.

    The default margin corresponds to odds of about 20:1. Duplicate rows are returned once, with a ``row_count``.
    """
    hand_labelled = drop_incomplete(
        read_table(spark, data_dir, "hand_labelled"), HAND_COLUMNS
    )
    documents = stem_corpus(spread(hand_labelled)).select(*HAND_COLUMNS, "stems")
    with open_study(spark, data_dir, [AUDITED_BAYES.rows.corpus]) as study:
        scored = with_label(NaiveBayes.fit_all(study, [AUDITED_BAYES]).score(documents))
        flagged = scored.filter(
            (col("prediction") != col("label")) & (F.abs("margin") >= min_margin)
        )
        return checkpoint(
            flagged.select(*HAND_COLUMNS, "margin", col("copies").alias("row_count"))
        )


JOBS = (
    naive_bayes_predictions,
    random_forest_predictions,
    linear_svm_predictions,
    score_new_issues,
    suspect_hand_labels,
)

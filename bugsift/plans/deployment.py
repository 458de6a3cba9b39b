"""Jobs that select, save and retrain the classifier used to label new issues."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from bugsift.functions.issues import BUG, NUG
from bugsift.models.classifier import Classifier
from bugsift.models.experiments import AREAS, DESCRIPTION, PARAMETERS
from bugsift.models.study import Fit, Study
from bugsift.models.tuning import GridSearch
from bugsift.operators.corpus import COMPLETE
from bugsift.operators.merges import merge_summaries
from bugsift.operators.metrics import (
    OUTCOMES,
    RATIOS,
    confusion_counts,
    metrics_report,
    with_ratios,
)
from bugsift.operators.pages import build_summaries
from bugsift.operators.relational import union_all
from bugsift.plans.design import (
    BAYES_SEARCH,
    CHOSEN_BAYES,
    FOREST_SEARCH,
    SVM_SEARCH,
    TEST_SPLIT,
)
from bugsift.plans.inputs import (
    CORPUS_TABLES,
    assemble_corpus,
    read_new_issues,
    open_study,
)
from bugsift.runtime import run_concurrently
from bugsift.sources.store import Table
from bugsift.sources.tables import read_table
from bugsift.sources.workspace import checkpoint, resolve_output_dir

BEST_MODEL_SCHEMA = pa.schema(
    [
        *(DESCRIPTION.field(name) for name in ("model", *PARAMETERS)),
        ("f1", pa.float64()),
    ]
)


class ModelCandidate(NamedTuple):
    """A grid search, the per-issue score to report from its best model, and the score and F1 output columns."""

    search: GridSearch
    figure: str
    figure_column: str
    f1_column: str

    @property
    def name(self) -> str:
        return self.search.candidates[0].name


class BestModel(NamedTuple):
    """The saved best classifier from a grid search and its F1 score on the test set."""

    classifier: Classifier
    f1: float


MODEL_CANDIDATES = (
    ModelCandidate(BAYES_SEARCH, "margin", "bayes_margin", "bayes_f1"),
    ModelCandidate(FOREST_SEARCH, "score", "forest_probability", "forest_f1"),
    ModelCandidate(SVM_SEARCH, "margin", "svm_margin", "svm_f1"),
)


def _tune_and_save(study: Study, output_dir: str) -> dict[str, BestModel]:
    """Return each grid search's best model, if any, saving it under ``classifiers`` and listing it in ``winners``."""

    def tune(candidate: ModelCandidate) -> BestModel | None:
        if (fit_spec := candidate.search.run(study)) is None:
            return None
        classifier = Classifier.train(
            study, fit_spec, f"{output_dir}/classifiers/{candidate.name}"
        )
        predictions = classifier.score_stemmed(
            study.rows(TEST_SPLIT).select("label", "copies", "stems")
        )
        return BestModel(
            classifier, with_ratios(confusion_counts(predictions)).first().f1
        )

    search_results = zip(
        MODEL_CANDIDATES, run_concurrently(study.spark, tune, MODEL_CANDIDATES)
    )
    best_models = {
        candidate.name: best_model
        for candidate, best_model in search_results
        if best_model
    }
    rows = [
        {"model": name, "f1": f1, **vars(classifier.fit.learner)}
        for name, (classifier, f1) in best_models.items()
    ]
    Table(study.spark, f"{output_dir}/winners").replace(
        study.spark.createDataFrame(pa.Table.from_pylist(rows, BEST_MODEL_SCHEMA))
    )
    return best_models


def label_with_tuned_winner(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and save all three classifiers, score every new issue with each, and suggest the best model's label.

    The best model has the highest test F1, with ties broken by name. A search that selects no model
    leaves its columns null. Writes ``classifiers``, ``winners`` (the best hyperparameters) and ``suggestions``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    with open_study(spark, data_dir, tuning=True) as study:
        best_models = _tune_and_save(study, output_path)
    selected_name = max(
        sorted(best_models), key=lambda name: best_models[name].f1, default=None
    )

    score_columns = [candidate.figure_column for candidate in MODEL_CANDIDATES] + [
        candidate.f1_column for candidate in MODEL_CANDIDATES
    ]
    defaults = {name: lit(None).cast("double") for name in score_columns}
    defaults |= {
        "chosen_model": lit(selected_name).cast("string"),
        "suggested": lit(NUG),
    }
    issues = read_new_issues(spark, data_dir).withColumns(defaults)
    for candidate in MODEL_CANDIDATES:
        if best_model := best_models.get(candidate.name):
            updates = {
                candidate.figure_column: col(candidate.figure),
                candidate.f1_column: lit(best_model.f1),
            }
            if candidate.name == selected_name:
                updates["suggested"] = when(col("prediction") == 1, BUG).otherwise(NUG)
            issues = (
                best_model.classifier.score(issues)
                .withColumns(updates)
                .select(*issues.columns)
            )
    return Table(spark, f"{output_path}/suggestions").replace(issues).read()


def _merge_crawl(
    pages: DataFrame, labels: DataFrame, summaries: DataFrame, output_dir: str
) -> DataFrame:
    """Merge in the crawled summaries of audited issues, writing the ``summaries`` and ``failed_pages`` tables."""
    spark = pages.sparkSession
    crawled = checkpoint(
        build_summaries(labels.select("issue_id").dropna().distinct(), pages)
    )
    Table(spark, f"{output_dir}/failed_pages").replace(
        crawled.filter("page_status != 'ok'").drop("summary")
    )
    merged = merge_summaries(
        summaries.select("issue_id", "summary"),
        crawled.select("issue_id", "summary").dropna(),
    )
    return Table(spark, f"{output_dir}/summaries").replace(merged).read()


def retrain(
    pages: DataFrame,
    labels: DataFrame,
    summaries: DataFrame,
    hand_labelled: DataFrame,
    output_dir: str,
    fit_spec: Fit = CHOSEN_BAYES,
) -> DataFrame:
    """Train classifiers before and after merging the crawled summaries, and evaluate both on the updated test set.

    The split depends only on the issue id, so no test issue leaks into either model's training data. Writes
    ``failed_pages``, the merged ``summaries``, both ``classifiers`` and the ``report``.
    """
    spark = pages.sparkSession
    datasets = {
        "earlier": summaries,
        "retrained": _merge_crawl(pages, labels, summaries, output_dir),
    }
    studies = {
        name: Study.of_corpus(assemble_corpus(labels, df, hand_labelled, True))
        for name, df in datasets.items()
    }

    def train_and_score(name: str) -> DataFrame:
        classifier = Classifier.train(
            studies[name], fit_spec, f"{output_dir}/classifiers/{name}"
        )
        test_df = (
            studies["retrained"]
            .rows(TEST_SPLIT)
            .select(lit(name).alias("model"), "label", "copies", "stems")
        )
        return classifier.score_stemmed(test_df)

    with studies["earlier"], studies["retrained"]:
        metrics = metrics_report(
            union_all(*run_concurrently(spark, train_and_score, studies)),
            ["model"],
            AREAS,
        )
        sizes = {
            "model": list(studies),
            "train_rows": [
                study.size(fit_spec.rows).documents for study in studies.values()
            ],
            "vocabulary_size": [
                len(study.terms(COMPLETE)) for study in studies.values()
            ],
        }
        report = with_ratios(
            spark.createDataFrame(pa.table(sizes)).join(metrics, "model", "left")
        )
        return (
            Table(spark, f"{output_dir}/report")
            .replace(report.select(*sizes, *OUTCOMES, *RATIOS, *AREAS))
            .read()
        )


def retrain_from_crawl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain naive Bayes on newly crawled summaries and compare it with the pre-crawl baseline."""
    tables = (
        read_table(spark, data_dir, name) for name in ("issue_pages", *CORPUS_TABLES)
    )
    return retrain(*tables, resolve_output_dir(spark, output_dir))


JOBS = (label_with_tuned_winner, retrain_from_crawl)

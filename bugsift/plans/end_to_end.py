"""End-to-end jobs that read raw CSV sheets, train classifiers and write an evaluation report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from bugsift.models.classifier import Classifier
from bugsift.models.experiments import (
    AREAS,
    PARAMETERS,
    describe_experiments,
    evaluate_resumably,
)
from bugsift.models.study import Experiment, Study, Target
from bugsift.models.tuning import GridSearch
from bugsift.operators.corpus import CORPORA, class_counts
from bugsift.operators.metrics import OUTCOMES, RATIOS, metrics_report, with_ratios
from bugsift.operators.relational import union_all
from bugsift.plans import design
from bugsift.plans.inputs import sheet_corpus, read_uploaded_sheets
from bugsift.plans.sheets import write_rejected_files
from bugsift.runtime import run_concurrently
from bugsift.sources.sheet_files import SheetFiles
from bugsift.sources.store import Table
from bugsift.sources.uploads import Sheets
from bugsift.sources.workspace import resolve_output_dir

# The fixed experiments and grid search for each model family.
MODEL_FAMILIES = (
    (design.BAYES_EXPERIMENTS, design.BAYES_SEARCH),
    (design.FOREST_EXPERIMENTS, design.FOREST_SEARCH),
    (design.SVM_EXPERIMENTS, design.SVM_SEARCH),
)


def classify_sheets(sheets: Sheets, output_dir: str) -> DataFrame:
    """Train naive Bayes on sheets and return its one-row test report.

    Writes ``classifier`` (the model with its vocabulary), ``report`` and ``rejected_files``.
    """
    write_rejected_files(sheets, output_dir)
    experiment = design.CHOSEN_BAYES.tested_on()
    with Study.of_corpus(sheet_corpus(sheets)) as study:
        classifier = Classifier.train(
            study, experiment.fit, f"{output_dir}/classifier"
        ).models
        metrics = metrics_report(
            classifier.predict(study, [Target(0, 0, experiment.held_out)]),
            ["experiment"],
            AREAS,
        )
        vocabulary_size = (
            lit(len(study.terms(experiment.fit.rows.corpus)))
            .cast("long")
            .alias("vocabulary_size")
        )
        results = with_ratios(describe_experiments(study, [experiment], metrics))
        report = results.select(
            "train_rows", "test_rows", vocabulary_size, *OUTCOMES, *RATIOS, *AREAS
        )
        return Table(study.spark, f"{output_dir}/report").replace(report).read()


def _run_family(
    study: Study,
    fixed_experiments: Sequence[Experiment],
    search: GridSearch,
    output_dir: str,
) -> DataFrame:
    """Return test results for a model family's fixed experiments and best tuned model, tagged by ``setting``."""
    table = Table(study.spark, f"{output_dir}/experiments/{search.candidates[0].name}")
    results = evaluate_resumably(
        study, [*fixed_experiments, *search.experiments()], table
    )
    is_fixed = col("experiment_key").isin(list(map(repr, fixed_experiments)))
    setting = when(col("max_depth") == design.DEEP_FOREST.max_depth, "deep").otherwise(
        "default"
    )
    fixed_results = results.filter(is_fixed).withColumn("setting", setting)
    best_spec = search.winner(results)
    if best_spec is None:
        return fixed_results
    tuned_results = evaluate_resumably(study, [best_spec.tested_on()], table)
    return fixed_results.unionByName(tuned_results.withColumn("setting", lit("tuned")))


def run_study_on_sheets(sheets: Sheets, output_dir: str) -> DataFrame:
    """Run every experiment and grid search of the study on sheets, and return the report.

    Writes ``report``, ``class_counts``, ``winners`` and ``rejected_files``. Each experiment is recorded
    under ``experiments`` on completion and skipped on reruns with the same sheets and output directory.
    """
    spark = sheets.spark
    write_rejected_files(sheets, output_dir)
    with Study.of_corpus(
        sheet_corpus(sheets), CORPORA, keep=["classified"], tuning=True
    ) as study:
        Table(spark, f"{output_dir}/class_counts").replace(
            class_counts(study.documents, ["corpus"])
        )
        results = union_all(
            *run_concurrently(
                spark,
                lambda family: _run_family(study, *family, output_dir),
                MODEL_FAMILIES,
            )
        )
    best_params = results.filter(col("setting") == "tuned").select("model", *PARAMETERS)
    Table(spark, f"{output_dir}/winners").replace(best_params)
    size_columns = ("train_rows", "test_rows", "test_bugs")
    report = results.select(
        "model",
        "setting",
        "corpus",
        "features",
        *size_columns,
        *OUTCOMES,
        *RATIOS,
        "auc",
    )
    return Table(spark, f"{output_dir}/report").replace(report).read()


def classify_csv_folders(
    spark: SparkSession, folders: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Run ``classify_sheets`` on CSV folders keyed by ``labels``, ``summaries`` and ``hand``."""
    return classify_sheets(SheetFiles.at(spark, folders), output_dir)


def study_csv_folders(
    spark: SparkSession, folders: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Run ``run_study_on_sheets`` on CSV folders keyed by ``labels``, ``summaries`` and ``hand``."""
    return run_study_on_sheets(SheetFiles.at(spark, folders), output_dir)


def classify_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate a bug classifier on the CSV files in the upload table."""
    return classify_sheets(
        read_uploaded_sheets(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def run_study_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study (three classifiers and their grid searches) on the CSV files in the upload table."""
    return run_study_on_sheets(
        read_uploaded_sheets(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


JOBS = (classify_csv_files, run_study_from_files)

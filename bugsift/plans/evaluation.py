"""Jobs that train classifiers and evaluate them on held-out documents."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, row_number, when

from bugsift.models.categories import predict_categories
from bugsift.models.experiments import evaluate_experiments
from bugsift.models.forest import RandomForest
from bugsift.models.naive_bayes import (
    BayesModels,
    ModelMetadata,
    NaiveBayes,
    lookup_by_model,
)
from bugsift.models.study import Experiment, Fit, Study
from bugsift.models.transfer import leave_one_project_out
from bugsift.operators.corpus import (
    AUDITED,
    COMPLETE,
    CORPORA,
    OLD,
    join_labels,
    stem_corpus,
    with_label,
)
from bugsift.operators.metrics import OUTCOMES, RATIOS, metrics_report, with_ratios
from bugsift.operators.relational import union_all
from bugsift.operators.skew import find_hot_keys, lookup_join, spread
from bugsift.operators.splits import TEST, TRAIN
from bugsift.operators.vectors import COUNTS, FEATURES
from bugsift.operators.vocabulary import select_vocabulary, term_statistics
from bugsift.plans.design import (
    BAYES_EXPERIMENTS,
    FOREST_EXPERIMENTS,
    SVM_EXPERIMENTS,
    TEST_SPLIT,
    TRAIN_SPLIT,
    build_experiments,
)
from bugsift.plans.inputs import open_study, read_corpus, read_stemmed_corpus
from bugsift.sources.tables import read_table
from bugsift.sources.workspace import cached, checkpoint

SIZE_COLUMNS = ("train_rows", "test_rows", "test_bugs")


def _evaluate_experiments(
    spark: SparkSession, data_dir: str, experiments: Sequence[Experiment]
) -> DataFrame:
    with open_study(spark, data_dir, CORPORA) as study:
        return checkpoint(evaluate_experiments(study, experiments))


def evaluate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes on both corpora, using raw and normalized term counts.

    ``auc`` ranks by the bug score alone, which tends to decrease with summary length. ``auc_margin``
    ranks by the difference between the two class scores and is the more reliable metric.
    """
    results = _evaluate_experiments(spark, data_dir, BAYES_EXPERIMENTS)
    return results.select(
        "corpus", "features", "train_rows", *OUTCOMES, *RATIOS, "auc", "auc_margin"
    )


def evaluate_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the study's two shallow and four deep random forests. ``auc`` ranks by bug probability."""
    results = _evaluate_experiments(spark, data_dir, FOREST_EXPERIMENTS)
    return results.select(
        "corpus",
        "features",
        "num_trees",
        "max_depth",
        "max_bins",
        *SIZE_COLUMNS,
        *OUTCOMES,
        *RATIOS,
        "auc",
    )


def evaluate_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate an unregularized linear SVM on both corpora, using raw and normalized term counts."""
    return _evaluate_experiments(spark, data_dir, SVM_EXPERIMENTS).select(
        "corpus", "features", *SIZE_COLUMNS, *OUTCOMES, *RATIOS, "auc"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three classifiers by F1 within each corpus, using default hyperparameters and both feature types."""
    results = _evaluate_experiments(
        spark,
        data_dir,
        BAYES_EXPERIMENTS + build_experiments(RandomForest()) + SVM_EXPERIMENTS,
    )
    rank = row_number().over(
        Window.partitionBy("corpus").orderBy(desc("f1"), "model", "features")
    )
    return results.select(
        "corpus",
        "model",
        "features",
        *SIZE_COLUMNS,
        *OUTCOMES,
        *RATIOS,
        "auc_margin",
        rank.alias("place"),
    )


def vocabulary_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    min_dfs: Sequence[int] = (1, 2, 5, 10),
    max_df_percents: Sequence[int] = (5, 100),
) -> DataFrame:
    """Report vocabulary size and naive Bayes metrics for a grid of document frequency thresholds.

    Training term statistics are computed once and filtered for each pair of min and max thresholds.
    """
    min_df_grid, max_df_percent_grid = zip(*itertools.product(min_dfs, max_df_percents))
    model_ids = list(range(len(min_df_grid)))
    param_grid = {
        "model": model_ids,
        "min_df": min_df_grid,
        "max_df_percent": max_df_percent_grid,
    }
    params = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int32()) for name, values in param_grid.items()}
        )
    )
    with open_study(spark, data_dir) as study:
        train_size = study.size(TRAIN_SPLIT)
        term_stats = term_statistics(study.rows(TRAIN_SPLIT)).withColumn(
            "model", explode(lit(model_ids))
        )
        max_df = lookup_by_model(
            [percent * train_size.documents // 100 for percent in max_df_percent_grid]
        )
        vocabularies = checkpoint(
            select_vocabulary(
                term_stats,
                ["model"],
                lookup_by_model(min_df_grid),
                max_df,
                study.max_terms,
            )
        )
        metadata = ModelMetadata(
            COUNTS,
            NaiveBayes().smoothing,
            train_size.bugs,
            train_size.nugs,
            study.max_terms,
        )
        models = BayesModels.from_term_mass(vocabularies, [metadata] * len(model_ids))
        scored = models.score(study.rows(TEST_SPLIT).select("label", "copies", "stems"))
        report = (
            params.join(
                vocabularies.groupBy("model").agg(count("*").alias("vocabulary_size")),
                "model",
                "left",
            )
            .join(
                metrics_report(scored, ["model"], {"auc_margin": "margin"}),
                "model",
                "left",
            )
            .fillna(0, ["vocabulary_size"])
        )
        columns = (
            "min_df",
            "max_df_percent",
            "vocabulary_size",
            *OUTCOMES,
            "f1",
            "accuracy",
            "auc_margin",
        )
        return checkpoint(with_ratios(report).select(*columns))


def cross_project_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-project-out cross-validation to estimate naive Bayes performance on a new project."""
    documents = read_stemmed_corpus(spark, data_dir)
    with cached(
        documents.select("project", "label", "copies", "stems")
    ) as cached_documents:
        report = leave_one_project_out(cached_documents)
        return checkpoint(
            report.select(
                "project",
                "train_rows",
                "vocabulary_size",
                *OUTCOMES,
                *RATIOS,
                "auc_margin",
            )
        )


def old_model_on_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well naive Bayes trained on all audited issues generalizes to the later, hand-labelled ones.

    Hand-labelled issues that were also audited are excluded from the test set to prevent data leakage.
    """
    corpus = read_corpus(spark, data_dir, for_text_work=True)
    is_audited = col("origin") == AUDITED
    train_ids = checkpoint(corpus.filter(is_audited).select("issue_id").distinct())
    hot_keys = find_hot_keys(read_table(spark, data_dir, "hand_labelled"), "issue_id")
    documents = union_all(
        corpus.filter(is_audited),
        lookup_join(
            corpus.filter(~is_audited), train_ids, "issue_id", hot_keys, "left_anti"
        ),
    )
    split_documents = documents.withColumns(
        {"corpus": lit(COMPLETE), "side": when(is_audited, TRAIN).otherwise(TEST)}
    )
    with Study(
        stem_corpus(with_label(split_documents)).drop("summary", "classified", "origin")
    ) as study:
        results = evaluate_experiments(
            study, [Fit(NaiveBayes(), features).tested_on() for features in FEATURES]
        )
        return checkpoint(
            results.select("features", "train_rows", *OUTCOMES, *RATIOS, "auc_margin")
        )


def classify_issue_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the audited category with multiclass naive Bayes and return the test set's confusion counts."""
    labels = read_table(spark, data_dir, "issue_labels").filter(
        col("classified").isNotNull()
    )
    summaries = read_table(spark, data_dir, "issue_summaries")
    labelled_summaries = join_labels(
        labels, spread(summaries), find_hot_keys(summaries, "issue_id")
    )
    corpus = labelled_summaries.withColumn("origin", lit(AUDITED))
    with Study.of_corpus(corpus, [OLD], keep=["classified"]) as study:
        documents = study.documents.select(
            "corpus", "side", "classified", "copies", "stems"
        )
        is_train = col("side") == TRAIN
        predictions = predict_categories(
            documents.filter(is_train), documents.filter(~is_train)
        )
        return checkpoint(
            predictions.groupBy("classified", "predicted").agg(
                F.sum("copies").alias("documents")
            )
        )


JOBS = (
    evaluate_naive_bayes,
    evaluate_random_forest,
    evaluate_linear_svm,
    compare_models,
    vocabulary_threshold_sweep,
    cross_project_evaluation,
    old_model_on_hand_labels,
    classify_issue_categories,
)

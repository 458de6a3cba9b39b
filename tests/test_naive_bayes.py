"""Tests for Naive Bayes: parity with MLlib and code paths reached only at the vocabulary size limit."""

import random
from dataclasses import replace

import pytest
from pyspark.ml import classification
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array

from bugsift.models.experiments import evaluate_resumably, get_pending_experiments
from bugsift.models.naive_bayes import MAX_MODELS_PER_BATCH, NaiveBayes
from bugsift.models.study import Fit, Study, Target
from bugsift.models.transfer import leave_one_project_out
from bugsift.models.tuning import build_param_grid
from bugsift.operators import relational, skew
from bugsift.operators.expansion import expand_copies
from bugsift.operators.metrics import OUTCOMES, RATIOS
from bugsift.plans.design import BAYES_SEARCH, TEST_SPLIT, TRAIN_SPLIT
from bugsift.plans.evaluation import classify_issue_categories
from bugsift.plans.inputs import open_study, read_corpus, read_stemmed_corpus
from bugsift.plans.predictions import naive_bayes_predictions
from bugsift.sources.store import Table
from bugsift.sources.workspace import cached
from tests.brute_force import bayes, corpus
from tests.support import assert_rows, settings, write_tables


def test_scores_match_mllib_pipeline(spark, tables):
    with open_study(spark, tables.folder) as study:
        train_df = expand_copies(study.rows(TRAIN_SPLIT), "label", "stems")
        test_df = study.rows(TEST_SPLIT).select("stems").distinct()
        vectorizer = CountVectorizer(minDF=2, inputCol="stems", outputCol="counts").fit(
            train_df
        )
        normalizer = Normalizer(p=1, inputCol="counts", outputCol="features")
        model = classification.NaiveBayes(smoothing=0.4).fit(
            normalizer.transform(vectorizer.transform(train_df))
        )
        raw = vector_to_array("rawPrediction")
        expected_df = model.transform(
            normalizer.transform(vectorizer.transform(test_df))
        ).select(raw[1], raw[0])
        scored_df = NaiveBayes.fit_all(study, [Fit(NaiveBayes(0.4), "l1")]).score(
            test_df
        )
        assert_rows(scored_df.select("score_bug", "score_nug"), expected_df.collect())


@pytest.mark.parametrize("job", [naive_bayes_predictions, classify_issue_categories])
def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, tables, monkeypatch, job
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(skew, "shuffle_width", lambda _: 10_000)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(job(spark, tables.folder), getattr(bayes, job.__name__)(tables))


def test_batched_predictions_match_per_model_scores(spark, tables):
    specs = [
        Fit(NaiveBayes(i / 4), ("counts", "l1")[i % 2])
        for i in range(MAX_MODELS_PER_BATCH + 3)
    ]
    targets = [
        Target(experiment=i, model=i, rows=TEST_SPLIT) for i in range(len(specs) - 1)
    ]
    with open_study(spark, tables.folder) as study:
        models = NaiveBayes.fit_all(study, specs)
        scored_df = models.score(
            study.rows(TEST_SPLIT).select("label", "copies", "stems")
        ).filter(f"model < {len(targets)}")
        expected_df = scored_df.select(
            "model", "label", "copies", "score", "margin", "prediction"
        )
        assert_rows(models.predict(study, targets), expected_df.collect())


def test_classifies_more_than_1000_categories(spark, tmp_path):
    rng = random.Random(0)
    words = ["".join(rng.choices("bcdfgk", k=5)) for _ in range(200)]
    labels = [(f"AB-{i}", f"class {i % 1200}", None) for i in range(3000)]
    summaries = [
        (row[0], " ".join(rng.choices(words, k=rng.randrange(5))), None)
        for row in labels
    ]
    tables = write_tables(
        tmp_path, issue_labels=labels + labels[:90], issue_summaries=summaries
    )
    assert_rows(
        classify_issue_categories(spark, tables.folder),
        bayes.classify_issue_categories(tables),
    )


def test_vocabulary_is_truncated_by_frequency_then_term(spark, tables):
    expected = corpus.vocabulary(corpus.sides(tables)[0], max_size=45)
    with Study.of_corpus(read_corpus(spark, tables.folder), max_terms=45) as study:
        assert study.terms("complete") == list(expected)


@pytest.mark.parametrize("max_terms", [9, 70])
def test_vocabulary_is_truncated_per_held_out_project(spark, tables, max_terms):
    with cached(read_stemmed_corpus(spark, tables.folder)) as documents_df:
        report_df = leave_one_project_out(documents_df, max_terms=max_terms)
        columns = (
            "project",
            "train_rows",
            "vocabulary_size",
            *OUTCOMES,
            *RATIOS,
            "auc_margin",
        )
        assert_rows(
            report_df.select(*columns),
            bayes.cross_project_evaluation(tables, max_terms),
        )


def test_recorded_experiments_are_skipped_until_data_changes(spark, tables, tmp_path):
    results = Table(spark, str(tmp_path))
    experiments = BAYES_SEARCH.experiments()
    with open_study(spark, tables.folder, tuning=True) as study:
        assert evaluate_resumably(study, experiments, results, budget=4).count() == 4
        assert get_pending_experiments(study, experiments, results) == experiments[4:]
        evaluate_resumably(study, experiments[:4], results)
        assert len(results.commits()) == 1
    with Study.of_corpus(
        read_corpus(spark, tables.folder).filter("origin = 'audited'"), tuning=True
    ) as study:
        assert get_pending_experiments(study, experiments, results) == experiments


def test_grid_search_rejects_unknown_and_invalid_parameters():
    with pytest.raises(TypeError):
        build_param_grid(NaiveBayes(), smothing=[1.0])
    with pytest.raises(ValueError):
        build_param_grid(NaiveBayes(), smoothing=[-1.0])
    with pytest.raises(ValueError):
        replace(BAYES_SEARCH, metric="luck")

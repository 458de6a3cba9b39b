"""Test output consistency and held-out quality of the forest and SVM jobs, which have no single correct result."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import Row

from bugsift.jobs import discover_jobs
from bugsift.models import experiments
from bugsift.models.naive_bayes import NaiveBayes
from bugsift.plans import end_to_end
from bugsift.sources.store import Table
from tests.brute_force import bayes, corpus, sheets
from tests.result_schemas import RESULT_SCHEMAS
from tests.support import assert_rows, assert_schema, submit_selected_jobs


@pytest.fixture(scope="module")
def results(request, spark, sample_tables):
    return submit_selected_jobs(
        request,
        lambda name: discover_jobs()[name](spark, sample_tables.folder).toArrow(),
    )


@pytest.fixture
def rows(results, name):
    assert_schema(results[name].result(), RESULT_SCHEMAS[name])
    return sorted(Row(**row) for row in results[name].result().to_pylist())


def assert_consistent(row, train, test):
    bug_count = sum(document.label for document in test)
    assert (row.train_rows, row.test_rows, row.test_bugs) == (
        len(train),
        len(test),
        bug_count,
    )
    assert (row.tp + row.fn, row.tn + row.fp) == (bug_count, len(test) - bug_count)
    confusion_counts = Counter(
        {(1, 1): row.tp, (0, 0): row.tn, (0, 1): row.fp, (1, 0): row.fn}
    )
    assert (row.bug_precision, row.bug_recall, row.f1, row.accuracy) == pytest.approx(
        corpus.confusion(confusion_counts)[4:]
    )


def assert_single_best_model(rows, held_out_auc_col):
    for row in rows:
        assert row.mean_auc == pytest.approx(
            (row.auc_fold0 + row.auc_fold1 + row.auc_fold2) / 3
        )
        assert (row[held_out_auc_col] is not None) == row.is_best
    best = max(rows, key=lambda row: row.mean_auc)
    assert [row for row in rows if row.is_best] == [best]
    assert best.mean_auc > 0.7 and best[held_out_auc_col] > 0.7


@pytest.mark.parametrize("name", ["evaluate_random_forest"])
def test_evaluate_random_forest(rows, sample_tables):
    assert len({row[:5] for row in rows}) == len(rows) == 6
    for row in rows:
        assert_consistent(row, *corpus.sides(sample_tables, row.corpus))
        assert row.auc > (0.8 if row.max_depth == 30 else 0.7)


@pytest.mark.parametrize("name", ["evaluate_linear_svm"])
def test_evaluate_linear_svm(rows, sample_tables):
    assert sorted(row[:2] for row in rows) == sorted(bayes.EXPERIMENTS)
    for row in rows:
        assert_consistent(row, *corpus.sides(sample_tables, row.corpus))
        assert row.auc > 0.7


@pytest.mark.parametrize("name", ["compare_models"])
def test_compare_models(rows, sample_tables):
    rows.sort(key=lambda row: (row.corpus, -row.f1, row.model, row.features))
    assert [row.place for row in rows] == [1, 2, 3, 4, 5, 6] * 2
    for row in rows:
        assert_consistent(row, *corpus.sides(sample_tables, row.corpus))
        assert row.auc_margin > 0.7
        if row.model == "naive_bayes":
            scored = bayes.held_out(sample_tables, row.corpus, row.features)
            assert row.auc_margin == pytest.approx(bayes.auc(scored, "margin"))


@pytest.mark.parametrize(
    ("name", "threshold"),
    [("random_forest_predictions", 0.5), ("linear_svm_predictions", 0.0)],
)
def test_every_test_issue_is_scored(rows, sample_tables, threshold):
    _, test = corpus.sides(sample_tables)
    assert [row[:2] for row in rows] == sorted(
        (row.issue_id, row.label) for row in test
    )
    assert all(prediction == (score > threshold) for _, _, score, prediction in rows)
    assert bayes.pairwise_auc(row[1:3] for row in rows) > 0.7


@pytest.mark.parametrize("name", ["forest_term_importance"])
def test_forest_feature_importance_ranks_discriminative_terms_highest(
    rows, sample_tables
):
    rows.sort(key=lambda row: row.importance)
    log_odds = bayes.log_odds(bayes.model(sample_tables))
    assert sorted(row.term for row in rows) == sorted(log_odds)
    assert rows[0].importance == 0 and sum(
        row.importance for row in rows
    ) == pytest.approx(1)
    assert sum(abs(log_odds[row.term]) > 0.5 for row in rows[-20:]) >= 15


@pytest.mark.parametrize("name", ["model_agreement"])
def test_model_agreement(rows, sample_tables):
    assert sorted(row[:4] for row in rows) == list(itertools.product((0, 1), repeat=4))
    pairs = [row[:2] for row in rows for _ in range(row.documents)]
    assert corpus.confusion(pairs) == bayes.report(bayes.held_out(sample_tables))
    assert (
        sum(row.documents for row in rows if len(set(row[1:4])) == 1) > len(pairs) / 2
    )


@pytest.mark.parametrize("name", ["tune_random_forest"])
def test_tune_random_forest(rows, sample_tables):
    assert [row[:3] for row in rows] == list(
        itertools.product((30, 40, 50, 60), (20, 30), (30, 35, 40))
    )
    assert {row.cv_rows for row in rows} == {
        len(corpus.train_test_split(corpus.sides(sample_tables)[0], 4444)[0])
    }
    for param_index in range(3):
        groups_by_other_params = corpus.group_by(
            rows, lambda row: row[:param_index] + row[param_index + 1 : 3]
        ).values()
        assert any(
            len({row.mean_auc for row in group}) > 1 for group in groups_by_other_params
        )
    assert_single_best_model(rows, "check_auc")


@pytest.mark.parametrize("name", ["tune_linear_svm"])
def test_tune_linear_svm(rows):
    assert [row[1:3] for row in rows] == list(
        itertools.product((10, 1, 0, 0.1, 0.01), (10, 20, 30))
    )
    assert len({row.mean_auc for row in rows}) >= 12
    assert_single_best_model(rows, "test_auc")


@pytest.mark.parametrize("name", ["label_with_tuned_winner"])
def test_labels_new_issues_with_best_tuned_model(rows, sample_tables):
    assert [row[:2] for row in rows] == sorted(
        row[:2] for row in bayes.score_new_issues(sample_tables)
    )
    (best,) = (row for row in bayes.tune_naive_bayes(sample_tables) if row[3])
    tuning_rows = corpus.train_test_split(corpus.sides(sample_tables)[0], 4444)[0]
    tuned_model = bayes.Model(
        tuning_rows, bayes.model(sample_tables).terms, smoothing=best[1]
    )
    scored = tuned_model.score(corpus.Document("", "", "", row.summary) for row in rows)
    assert [row.bayes_margin for row in rows] == pytest.approx(
        [item.margin for item in scored], abs=2e-6
    )
    for column in ("forest_probability", "svm_margin"):
        assert (
            bayes.pairwise_auc(
                (item.prediction, row[column]) for item, row in zip(scored, rows)
            )
            > 0.75
        )

    ((bayes_f1, forest_f1, svm_f1, chosen_model),) = {row[5:9] for row in rows}
    f1_by_model = {
        "linear_svm": svm_f1,
        "naive_bayes": bayes_f1,
        "random_forest": forest_f1,
    }
    assert bayes_f1 == pytest.approx(best[-2]) and chosen_model == max(
        f1_by_model, key=f1_by_model.get
    )
    for row in rows:
        predictions = dict(
            zip(
                f1_by_model,
                (
                    row.svm_margin > 0,
                    row.bayes_margin > 0,
                    row.forest_probability > 0.5,
                ),
            )
        )
        assert row.suggested == ("BUG" if predictions[chosen_model] else "NUG")


def test_study_resumes_after_interruption_without_rerunning_experiments(
    spark, tables, tmp_path, monkeypatch
):
    completed = []
    svm_fits = itertools.count()
    original_predict = experiments.predict

    def interrupt_on_seventh_svm_fit(study, group):
        if group[0].fit.learner.name == "linear_svm" and next(svm_fits) == 6:
            raise InterruptedError
        completed.extend(group)
        return original_predict(study, group)

    monkeypatch.setattr(experiments, "predict", interrupt_on_seventh_svm_fit)
    with pytest.raises(InterruptedError):
        end_to_end.run_study_from_files(spark, tables.folder, str(tmp_path))
    assert 6 <= Table(spark, f"{tmp_path}/experiments/linear_svm").read().count() < 25

    rows = end_to_end.run_study_from_files(
        spark, tables.folder, str(tmp_path)
    ).collect()
    assert len(completed) == len(set(completed))
    assert len({row[:4] for row in rows}) == len(rows)
    assert Counter(row.setting for row in rows) == {
        "default": 10,
        "deep": 4,
        "tuned": 3,
    }
    for row in rows:
        documents = corpus.filter_by_corpus(
            sheets.corpus_from_csv_files(tables), row.corpus
        )
        train, test = corpus.train_test_split(documents, corpus.SEEDS[row.corpus])
        uses_tuning_split = row.setting == "tuned" and row.model != "linear_svm"
        assert_consistent(
            row,
            corpus.train_test_split(train, 4444)[0] if uses_tuning_split else train,
            test,
        )
    (baseline,) = (
        row
        for row in rows
        if row[:4] == ("naive_bayes", "default", "complete", "counts")
    )
    assert baseline[7:] == pytest.approx(next(bayes.classify_csv_files(tables))[3:-1])
    assert Table(spark, f"{tmp_path}/winners").read().count() == 3

    experiment_paths = sorted(tmp_path.glob("experiments/*/*"))
    rerun_result = end_to_end.run_study_from_files(
        spark, tables.folder, str(tmp_path)
    ).toArrow()
    assert_schema(rerun_result, RESULT_SCHEMAS["run_study_from_files"])
    assert_rows(rerun_result, rows)
    assert sorted(tmp_path.glob("experiments/*/*")) == experiment_paths

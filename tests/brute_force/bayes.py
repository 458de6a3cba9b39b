"""Naive Bayes, fitted from scratch for every model that a job speaks of."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.brute_force import pages, sheets
from tests.brute_force.corpus import (
    SEEDS,
    Document,
    build_corpus,
    combine,
    confusion,
    train_test_split,
    fold,
    group_by,
    filter_by_corpus,
    nulls_first,
    project,
    share,
    sides,
    vector,
    vocabulary,
)

SMOOTHINGS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
EXPERIMENTS = list(itertools.product(SEEDS, ("counts", "l1")))


def _log_ratio(part, whole):
    return math.log(part / whole) if part else -math.inf


class Scored(NamedTuple):
    row: Document
    bug: float
    nug: float

    @property
    def score(self):
        return round(self.bug, 6)

    @property
    def margin(self):
        return round(self.bug - self.nug, 6)

    @property
    def prediction(self):
        return int(self.margin > 0)


class Model:
    def __init__(
        self,
        train,
        terms=None,
        features="counts",
        smoothing=1.0,
        target="label",
        classes=(1, 0),
    ):
        self.terms = vocabulary(train) if terms is None else terms
        self.features = features
        self.priors = {}
        self.weights = {}
        for name in classes:
            members, mass = [
                row for row in train if getattr(row, target) == name
            ], Counter()
            for row in members:
                mass.update(vector(row, self.terms, features))
            whole = mass.total() + smoothing * len(self.terms)
            self.priors[name] = _log_ratio(
                len(members) + smoothing, len(train) + smoothing * len(classes)
            )
            self.weights[name] = {
                term: _log_ratio(mass[term] + smoothing, whole) for term in self.terms
            }

    def class_score(self, row, name):
        values = vector(row, self.terms, self.features)
        return self.priors[name] + sum(
            value * self.weights[name][term] for term, value in values.items()
        )

    def score(self, rows):
        return [
            Scored(row, self.class_score(row, 1), self.class_score(row, 0))
            for row in rows
        ]


def pairwise_auc(labelled_scores):
    """The share of all (bug, non-bug) pairs that the bug wins, ties counting half."""
    labelled_scores = list(labelled_scores)
    bugs, nugs = (
        np.array([score for label, score in labelled_scores if label == wanted])
        for wanted in (1, 0)
    )
    wins = sum((bug > nugs).sum() + (bug == nugs).sum() / 2 for bug in bugs)
    return float(wins / len(bugs) / len(nugs)) if len(bugs) and len(nugs) else None


def _all_finite(scored):
    return all(math.isfinite(item.bug + item.nug) for item in scored)


def auc(scored, by):
    return (
        pairwise_auc((item.row.label, getattr(item, by)) for item in scored)
        if _all_finite(scored)
        else None
    )


def report(scored):
    return confusion((item.row.label, item.prediction) for item in scored)


@cache
def model(tables, corpus="complete", features="counts"):
    return Model(sides(tables, corpus)[0], features=features)


@cache
def held_out(tables, corpus="complete", features="counts"):
    return model(tables, corpus, features).score(sides(tables, corpus)[1])


def naive_bayes_weights(tables):
    for key in EXPERIMENTS:
        fitted = model(tables, *key)
        for term in fitted.terms:
            yield *key, term, fitted.weights[1][term], fitted.weights[0][
                term
            ], fitted.priors[1], fitted.priors[0]


def naive_bayes_predictions(tables):
    return [
        (item.row.issue_id, item.row.label, item.bug, item.nug, item.prediction)
        for item in held_out(tables)
    ]


def evaluate_naive_bayes(tables):
    for key in EXPERIMENTS:
        scored = held_out(tables, *key)
        yield *key, len(sides(tables, key[0])[0]), *report(scored), auc(
            scored, "score"
        ), auc(scored, "margin")


def classify_csv_files(tables):
    train, test = train_test_split(
        sheets.corpus_from_csv_files(tables), SEEDS["complete"]
    )
    scored = Model(train).score(test)
    yield len(train), len(test), len(vocabulary(train)), *report(scored), auc(
        scored, "score"
    ), auc(scored, "margin")


def resume_grid_search(tables):
    rows = train_test_split(sides(tables)[0], 4444)[0]
    for (candidate, smoothing), number in itertools.product(
        enumerate(SMOOTHINGS, start=1), range(3)
    ):
        train = [row for row in rows if fold(row) != number]
        test = [row for row in rows if fold(row) == number]
        scored = Model(train, model(tables).terms, smoothing=smoothing).score(test)
        yield candidate, number, smoothing, len(train), len(test), auc(scored, "score")


def tune_naive_bayes(tables):
    means = {}
    for candidate, folds in group_by(
        resume_grid_search(tables), lambda row: row[0]
    ).items():
        areas = [row[-1] for row in folds]
        means[candidate] = None if None in areas else sum(areas) / 3
    best = max(
        (key for key in means if means[key] is not None),
        key=lambda key: round(means[key], 9),
        default=None,
    )
    rows, check = train_test_split(sides(tables)[0], 4444)
    for candidate, smoothing in enumerate(SMOOTHINGS, start=1):
        final = [None] * 5
        if candidate == best:
            fitted = Model(rows, model(tables).terms, smoothing=smoothing)
            scored = fitted.score(sides(tables)[1])
            final = auc(fitted.score(check), "score"), *(
                report(scored)[4:] if _all_finite(scored) else [None] * 4
            )
        yield candidate, smoothing, means[candidate], candidate == best, *final


def _curve(scored, by):
    scores = np.array([getattr(item, by) for item in scored])
    labels = np.array([item.row.label for item in scored])
    for threshold in sorted(set(scores.tolist()), reverse=True):
        called = labels[scores >= threshold]
        yield threshold, int(called.sum()), int((1 - called).sum())


def pr_area(scored, by):
    if not (bugs := sum(item.row.label for item in scored)) or not _all_finite(scored):
        return None
    recalls, precisions = zip(
        *((tp / bugs, tp / (tp + fp)) for _, tp, fp in _curve(scored, by))
    )
    return float(np.trapezoid([precisions[0], *precisions], [0, *recalls]))


def area_under_pr(tables):
    for key in EXPERIMENTS:
        scored = held_out(tables, *key)
        yield *key, sum(item.row.label for item in scored), pr_area(
            scored, "score"
        ), pr_area(scored, "margin")


def tune_by_metric_and_folds(tables):
    rows, check = train_test_split(sides(tables)[0], 4444)

    @cache
    def scored(smoothing, folds, number):
        train = [row for row in rows if fold(row, folds) != number]
        test = (
            check
            if number is None
            else [row for row in rows if fold(row, folds) == number]
        )
        return Model(train, model(tables).terms, smoothing=smoothing).score(test)

    for area, by, folds in itertools.product(
        (auc, pr_area), ("score", "margin"), (3, 5)
    ):
        areas = {
            value: [area(scored(value, folds, number), by) for number in range(folds)]
            for value in SMOOTHINGS
        }
        means = {
            value: sum(own) / folds for value, own in areas.items() if None not in own
        }
        best = max(means, key=lambda value: round(means[value], 9), default=None)
        metric = f"{area.__name__}_{by}".removesuffix("_score")
        for candidate, value in enumerate(SMOOTHINGS, start=1):
            checked = area(scored(value, folds, None), by) if value == best else None
            yield metric, folds, candidate, value, means.get(
                value
            ), value == best, checked


def retrain_from_crawl(tables):
    merged = combine(
        tables["issue_labels"],
        pages.merge_harvested_summaries(tables),
        tables["hand_labelled"],
    )
    new_train, test = train_test_split(merged, SEEDS["complete"])
    for name, train in (("earlier", sides(tables)[0]), ("retrained", new_train)):
        scored = Model(train).score(test)
        yield name, len(train), len(vocabulary(train)), *report(scored), auc(
            scored, "score"
        ), auc(scored, "margin")


def roc_curve(tables):
    sizes = Counter(item.row.label for item in held_out(tables))
    for threshold, tp, fp in _curve(held_out(tables), "margin"):
        f1 = share(2 * tp, tp + fp + sizes[1])
        yield threshold, tp, fp, share(tp, sizes[1]), share(fp, sizes[0]), tp / (
            tp + fp
        ), f1


def score_calibration(tables):
    scored = [
        (1 / (1 + math.exp(min(-item.margin, 700))), item.row.label)
        for item in held_out(tables)
    ]
    for band, own in group_by(scored, lambda pair: min(int(10 * pair[0]), 9)).items():
        yield band, len(own), *np.mean(own, axis=0)


def suspect_hand_labels(tables):
    scored = model(tables, "old").score(
        row for row in build_corpus(tables) if row.origin == "hand"
    )
    for (item, *repeats) in group_by(scored, lambda item: item.row).values():
        if item.prediction != item.row.label and abs(item.margin) >= 3:
            yield item.row.issue_id, item.row.summary, item.row.classified, item.margin, 1 + len(
                repeats
            )


def metrics_by_project(tables):
    for key, scored in group_by(
        held_out(tables), lambda item: project(item.row.issue_id)
    ).items():
        yield key, *report(scored), auc(scored, "margin")


def worst_errors(tables):
    for outcome, label in (("FP", 0), ("FN", 1)):
        errors = [
            item
            for item in held_out(tables)
            if item.row.label == label != item.prediction
        ]
        errors.sort(
            key=lambda item: (
                -abs(item.margin),
                item.row.issue_id,
                nulls_first(item.row.summary),
            )
        )
        for place, item in enumerate(errors[:100], start=1):
            yield outcome, place, item.row.issue_id, item.row.summary, item.margin


def log_odds(fitted):
    return {
        term: round(fitted.weights[1][term] - fitted.weights[0][term], 6)
        for term in fitted.terms
    }


def most_telling_terms(tables):
    for corpus, (direction, sign) in itertools.product(
        SEEDS, (("BUG", -1), ("NUG", 1))
    ):
        odds = log_odds(model(tables, corpus))
        for place, (_, term) in enumerate(
            sorted((sign * odds[term], term) for term in odds)[:25], start=1
        ):
            yield corpus, direction, place, term, odds[term], model(
                tables, corpus
            ).terms[term][1]


def normalization_effect(tables):
    for corpus in SEEDS:
        paired = zip(held_out(tables, corpus, "counts"), held_out(tables, corpus, "l1"))
        for label, pairs in group_by(paired, lambda pair: pair[0].row.label).items():
            right = Counter(
                (counts.prediction == label, l1.prediction == label)
                for counts, l1 in pairs
            )
            yield corpus, label, right[True, True], right[True, False], right[
                False, True
            ], right[False, False]


def vocabulary_threshold_sweep(tables):
    train, test = sides(tables)
    for limits in itertools.product((1, 2, 5, 10), (5, 100)):
        terms = vocabulary(train, *limits)
        scored = Model(train, terms).score(test)
        yield *limits, len(terms), *report(scored)[:4], *report(scored)[6:], auc(
            scored, "margin"
        )


def cross_project_evaluation(tables, max_size=262_144):
    documents = build_corpus(tables)
    for key, test in group_by(documents, lambda row: project(row.issue_id)).items():
        train = [row for row in documents if project(row.issue_id) != key]
        terms = vocabulary(train, max_size=max_size)
        scored = Model(train, terms).score(test)
        yield key, len(train), len(terms), *report(scored), auc(scored, "margin")


def old_model_on_hand_labels(tables):
    train = filter_by_corpus(build_corpus(tables), "old")
    seen = {row.issue_id for row in train}
    for features in ("counts", "l1"):
        scored = Model(train, features=features).score(
            row for row in build_corpus(tables) if row.issue_id not in seen
        )
        yield features, len(train), *report(scored), auc(scored, "margin")


def classify_issue_categories(tables):
    labels = [row for row in tables["issue_labels"] if row[1] is not None]
    train, test = train_test_split(
        combine(labels, tables["issue_summaries"], [], collapse=False), SEEDS["old"]
    )
    classes = sorted({row.classified for row in train})
    fitted = Model(train, target="classified", classes=classes)

    def predicted(row):
        return max(classes, key=lambda name: round(fitted.class_score(row, name), 6))

    pairs = Counter((row.classified, predicted(row)) for row in test if train)
    return [(*pair, count) for pair, count in pairs.items()]


def _score_text(tables, summary):
    return model(tables).score([Document("", "", "", summary)])[0]


def score_new_issues(tables):
    for issue_id, summary in {
        row[2:] for row in pages.harvest_new_issues(tables) if row[3] is not None
    }:
        item = _score_text(tables, summary)
        known = vector(item.row, model(tables).terms).total()
        yield issue_id, summary, known, item.bug, item.nug, (
            "BUG" if item.prediction else "NUG"
        )


def stream_classify_pages(tables):
    for issue_id, fetches in pages.issue_fetches(tables).items():
        for fetch in fetches:
            if pages.titles(fetch.html):
                item = _score_text(tables, pages.summary_of(fetch))
                yield fetch.fetch_id, issue_id, item.bug, item.nug, item.prediction


def stream_model_metrics(tables):
    scored = model(tables, "old").score(
        row for row in build_corpus(tables) if row.origin == "hand"
    )
    return [
        (key, *report(own))
        for key, own in group_by(
            scored, lambda item: project(item.row.issue_id)
        ).items()
    ]

"""Reference implementation of the corpus, splits, labels and features, keeping duplicates as separate rows."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter
from functools import cache
from typing import NamedTuple

from tests.brute_force import text

SEEDS = {"old": 4567, "complete": 1234}


class Document(NamedTuple):
    issue_id: str
    origin: str
    classified: str
    summary: str | None

    @property
    def label(self):
        return int(self.classified == "BUG")

    @property
    def stems(self):
        return text.stems(self.summary)


def group_by(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def project(issue_id):
    return issue_id.split("-")[0]


def nulls_first(value):
    return value is not None, value


def share(numerator, denominator):
    return numerator / denominator if denominator else 0.0


def confusion(pairs):
    """Return TP, TN, FP, FN, precision, recall, F1 and accuracy for (label, prediction) pairs."""
    counts = Counter(pairs)
    tp = counts[1, 1]
    tn = counts[0, 0]
    fp = counts[0, 1]
    fn = counts[1, 0]
    metrics = (
        share(tp, tp + fp),
        share(tp, tp + fn),
        share(2 * tp, 2 * tp + fp + fn),
        share(tp + tn, counts.total()),
    )
    return tp, tn, fp, fn, *metrics


def combine(labels, summaries, hand, collapse=True):
    summaries_by_id = group_by(summaries, lambda row: row[0])
    audited = [
        Document(
            label[0],
            "audited",
            "NUG" if collapse and label[1] != "BUG" else label[1],
            summary[1],
        )
        for label in labels
        for summary in summaries_by_id.get(label[0], [])
        if label[0] is not None
    ]
    return audited + [
        Document(row[0], "hand", row[2], row[1]) for row in hand if None not in row[:3]
    ]


@cache
def build_corpus(tables):
    return combine(
        tables["issue_labels"], tables["issue_summaries"], tables["hand_labelled"]
    )


def hash_uniform(row, seed):
    return (
        int(hashlib.md5(f"{seed}:{row.issue_id}".encode()).hexdigest()[:8], 16) / 2**32
    )


def filter_by_corpus(documents, corpus):
    return [row for row in documents if corpus == "complete" or row.origin == "audited"]


def train_test_split(documents, seed):
    return [row for row in documents if hash_uniform(row, seed) < 0.8], [
        row for row in documents if hash_uniform(row, seed) >= 0.8
    ]


@cache
def sides(tables, corpus="complete"):
    return train_test_split(
        filter_by_corpus(build_corpus(tables), corpus), SEEDS[corpus]
    )


def fold(row, folds=3):
    return int(folds * hash_uniform(row, 3))


def vocabulary(documents, min_df=2, max_df_percent=100, max_size=262_144):
    """Map each vocabulary term to its index, document frequency and total occurrence count."""
    term_stats = text.frequencies(row.stems for row in documents)
    scaled_max_df = max_df_percent * len(documents)
    eligible = [
        term
        for term, (doc_freq, _) in term_stats.items()
        if min_df <= doc_freq and 100 * doc_freq <= scaled_max_df
    ]
    ranked = sorted(eligible, key=lambda term: (-term_stats[term][1], term))[:max_size]
    return {term: (index, *term_stats[term]) for index, term in enumerate(ranked)}


def vector(row, terms, features="counts"):
    counts = Counter(stem for stem in row.stems if stem in terms)
    return (
        counts
        if features == "counts"
        else {term: count / counts.total() for term, count in counts.items()}
    )


def stream_join_labels(tables):
    return [
        (row.issue_id, row.classified, row.summary)
        for row in filter_by_corpus(build_corpus(tables), "old")
    ]


def preprocess_corpus(tables):
    return [
        (*row[:3], " ".join(row.stems), len(row.stems)) for row in build_corpus(tables)
    ]


def split_corpus(tables):
    for corpus in SEEDS:
        train, test = sides(tables, corpus)
        yield from ((corpus, row.issue_id, "test", None, None) for row in test)
        for row in train:
            yield corpus, row.issue_id, "train", (
                "fit" if hash_uniform(row, 4444) < 0.8 else "check"
            ), fold(row)


def class_counts(tables):
    for corpus in SEEDS:
        counts = Counter(
            row.classified for row in filter_by_corpus(build_corpus(tables), corpus)
        )
        yield from (
            (corpus, name, count, count / counts.total())
            for name, count in counts.items()
        )


def preview_corpus(tables):
    for corpus, limit in (("old", 20), ("complete", 10)):
        rows = filter_by_corpus(build_corpus(tables), corpus)
        rows.sort(
            key=lambda row: (row.issue_id, row.classified, nulls_first(row.summary))
        )
        for row_number, row in enumerate(rows[:limit], start=1):
            yield corpus, row_number, row.issue_id, row.classified, row.summary, " ".join(
                row.stems
            )


def collapse_labels(tables):
    return [
        (*row[:2], *(("BUG", 1) if row[1] == "BUG" else ("NUG", 0)))
        for row in tables["issue_labels"]
    ]


def incomplete_hand_labels(tables):
    for row in tables["hand_labelled"]:
        if missing := [
            name
            for name, value in zip(("issue_id", "summary", "classified"), row)
            if value is None
        ]:
            yield *row[:3], ",".join(missing)


def table_shapes(tables):
    for name, column_count in (
        ("issue_labels", 3),
        ("issue_summaries", 3),
        ("hand_labelled", 4),
    ):
        yield name, len(tables[name]), column_count, len(
            {row[0] for row in tables[name]} - {None}
        )


def misfiled_issues(tables):
    return [
        (*row, "FN" if row[1] == "BUG" else "FP")
        for row in tables["issue_labels"]
        if row[1:].count("BUG") == 1
    ]


def tracker_type_metrics(tables):
    rows = [row for row in tables["issue_labels"] if row[0] is not None]
    for key, group in {
        ("all", "*"): rows,
        **group_by(rows, lambda row: ("project", project(row[0]))),
    }.items():
        yield *key, *confusion((row[1] == "BUG", row[2] == "BUG") for row in group)


def class_by_tracker_type(tables):
    pairs = [
        tuple("(none)" if value is None else value for value in row[:0:-1])
        for row in tables["issue_labels"]
    ]
    types = Counter(pair[0] for pair in pairs)
    classes = Counter(pair[1] for pair in pairs)
    return [
        (*pair, count, count / types[pair[0]], count / classes[pair[1]])
        for pair, count in Counter(pairs).items()
    ]


def reconcile_labels_and_summaries(tables):
    labels, summaries = (
        Counter(row[0] for row in tables[name])
        for name in ("issue_labels", "issue_summaries")
    )
    for project_key, ids in group_by({*labels, *summaries} - {None}, project).items():
        match_counts = Counter(
            (issue_id in labels, issue_id in summaries) for issue_id in ids
        )
        row_counts = sum(labels[issue_id] for issue_id in ids), sum(
            summaries[issue_id] for issue_id in ids
        )
        joined_count = sum(
            project(row[0]) == project_key for row in stream_join_labels(tables)
        )
        yield project_key, *row_counts, match_counts[True, True], match_counts[
            True, False
        ], match_counts[False, True], joined_count


def conflicting_labels(tables):
    for issue_id, rows in group_by(
        build_corpus(tables), lambda row: row.issue_id
    ).items():
        bug_count = sum(row.label for row in rows)
        origins = {row.origin for row in rows}
        if 0 < bug_count < len(rows):
            yield issue_id, bug_count, len(rows) - bug_count, (
                "both" if len(origins) > 1 else origins.pop()
            )


def hand_label_runs(tables):
    issue_labels = {}
    for issue_id, _, classified, _ in tables["hand_labelled"]:
        if classified is not None and (
            id_match := re.fullmatch("([A-Z0-9]+)-([0-9]{1,18})", issue_id or "")
        ):
            issue_labels.setdefault((id_match[1], int(id_match[2])), set()).add(
                classified
            )
    for (project_key, is_bug), run in itertools.groupby(
        sorted(issue_labels), lambda issue: (issue[0], issue_labels[issue] == {"BUG"})
    ):
        issue_numbers = [number for _, number in run]
        if is_bug and len(issue_numbers) >= 20:
            yield project_key, issue_numbers[0], issue_numbers[-1], len(issue_numbers)


def preprocessing_funnel(tables):
    for key, rows in group_by(
        build_corpus(tables), lambda row: (row.origin, row.label)
    ).items():
        token_counts = [
            sum(len(stage(row.summary)) for row in rows)
            for stage in (text.tokens, text.words, text.stems)
        ]
        yield *key, len(rows), sum(
            row.summary is None for row in rows
        ), *token_counts, sum(not row.stems for row in rows)


def fit_vocabulary(tables):
    for corpus in SEEDS:
        yield from (
            (corpus, term, *stats)
            for term, stats in vocabulary(sides(tables, corpus)[0]).items()
        )


def unseen_terms(tables):
    for corpus in SEEDS:
        train, test = sides(tables, corpus)
        train_vocab = vocabulary(train)
        train_stats = text.frequencies(row.stems for row in train)
        for term, (_, doc_freq, _) in vocabulary(test).items():
            if term not in train_vocab:
                yield corpus, term, doc_freq, train_stats.get(term, [0])[0]


def drop_unseen_tokens(tables):
    unseen = {row[:2] for row in unseen_terms(tables)}
    for corpus in SEEDS:
        for row in sides(tables, corpus)[1]:
            filtered_stems = [
                stem for stem in row.stems if (corpus, stem) not in unseen
            ]
            yield corpus, row.issue_id, " ".join(filtered_stems), len(row.stems) - len(
                filtered_stems
            )


def _splits_with_vocabulary(tables):
    for corpus in SEEDS:
        train, test = sides(tables, corpus)
        yield from (
            (corpus, split, rows, vocabulary(train))
            for split, rows in (("train", train), ("test", test))
        )


def build_feature_tables(tables):
    for corpus, split, rows, terms in _splits_with_vocabulary(tables):
        for row in rows:
            counts = vector(row, terms)
            entries = [
                (term, terms[term][0], count, count / counts.total())
                for term, count in counts.items()
            ]
            yield from (
                (corpus, split, row.issue_id, row.label, *entry)
                for entry in entries or [[None] * 4]
            )


def vocabulary_coverage(tables):
    for corpus, split, rows, terms in _splits_with_vocabulary(tables):
        for project_key, group in group_by(
            rows, lambda row: project(row.issue_id)
        ).items():
            stem_count = sum(len(row.stems) for row in group)
            vocab_hits = [vector(row, terms).total() for row in group]
            yield corpus, split, project_key, len(group), stem_count, sum(
                vocab_hits
            ), share(sum(vocab_hits), stem_count), vocab_hits.count(0)


def top_terms_per_project(tables):
    for key, rows in group_by(
        build_corpus(tables), lambda row: (project(row.issue_id), row.label)
    ).items():
        for term, (index, doc_freq, occurrences) in vocabulary(
            rows, min_df=1, max_size=10
        ).items():
            yield *key, index + 1, term, occurrences, doc_freq


def update_model_statistics(tables):
    train = sides(tables)[0]
    audited_stats, hand_stats = (
        text.frequencies(row.stems for row in train if row.origin == origin)
        for origin in ("audited", "hand")
    )
    bug_term_counts = Counter(stem for row in train if row.label for stem in row.stems)
    for term, (doc_freq, occurrences) in text.frequencies(
        row.stems for row in train
    ).items():
        action = (
            "inserted"
            if term not in audited_stats
            else "updated" if term in hand_stats else "kept"
        )
        newly_eligible = audited_stats.get(term, [0])[0] < 2 <= doc_freq
        yield term, doc_freq, bug_term_counts[term], occurrences - bug_term_counts[
            term
        ], action, newly_eligible

"""Reference implementations of the CSV upload jobs, using Python's CSV reader."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

from tests.brute_force.corpus import combine, project

HEADERS = {
    "labels": "ID,CLASSIFIED,TYPE",
    "summaries": ",ID,SUMMARY",
    "hand": ",ID,SUMMARY,CLASSIFIED",
}


def records(kind, content):
    """Parse the CSV data rows into field lists, or return None if the header is invalid."""
    if re.split("\r?\n", content or "")[0] != HEADERS.get(kind):
        return None
    return [
        fields for fields in csv.reader(io.StringIO(content, newline="")) if fields
    ][1:]


def named(kind, fields):
    values = dict(zip(HEADERS[kind].split(","), fields))
    return tuple(
        values.get(name) or None for name in ("", "ID", "SUMMARY", "CLASSIFIED", "TYPE")
    )


def load_csv_uploads(tables):
    for upload_id, kind, _, _, content in sorted(
        tables["csv_uploads"], key=lambda upload: (upload[3], upload[0])
    ):
        yield from (
            (upload_id, kind, *named(kind, fields))
            for fields in records(kind, content) or []
        )


def validate_csv_uploads(tables):
    for upload_id, kind, _, _, content in tables["csv_uploads"]:
        rows = records(kind, content)
        if rows is None:
            yield upload_id, (
                "bad_header" if content else "empty"
            ), None, None, None, None, None
            continue
        field_count_diffs = [
            len(fields) - len(HEADERS[kind].split(",")) for fields in rows
        ]
        ids = [issue_id for fields in rows if (issue_id := named(kind, fields)[1])]
        malformed_counts = sum(diff < 0 for diff in field_count_diffs), sum(
            diff > 0 for diff in field_count_diffs
        )
        yield upload_id, "ok", len(rows), *malformed_counts, len(rows) - len(ids), len(
            ids
        ) - len(set(ids))


def merge_label_uploads(tables):
    latest_labels = {
        issue_id: (classified, issue_type, upload_id)
        for upload_id, kind, _, issue_id, _, classified, issue_type in load_csv_uploads(
            tables
        )
        if kind == "labels" and issue_id and classified
    }
    existing_ids = {row[0] for row in tables["issue_labels"]}
    yield from (
        (*row, None, "kept")
        for row in tables["issue_labels"]
        if row[0] not in latest_labels
    )
    yield from (
        (key, *record, "updated" if key in existing_ids else "inserted")
        for key, record in latest_labels.items()
    )


def corpus_from_csv_files(tables):
    rows = list(load_csv_uploads(tables))
    return combine(
        [(row[3], row[5]) for row in rows if row[1] == "labels"],
        [row[3:5] for row in rows if row[1] == "summaries"],
        [row[3:6] for row in rows if row[1] == "hand"],
    )


def write_summary_csv(tables):
    rows = sorted(
        (issue_id or "", summary or "")
        for issue_id, summary, _ in tables["issue_summaries"]
    )
    return [
        (index, issue_id or None, summary or None)
        for index, (issue_id, summary) in enumerate(rows)
    ]


def stream_hand_label_files(tables):
    hand_labelled = [
        row for row in corpus_from_csv_files(tables) if row.origin == "hand"
    ]
    return [
        (*key, count)
        for key, count in Counter(
            (project(row.issue_id), row.classified) for row in hand_labelled
        ).items()
    ]

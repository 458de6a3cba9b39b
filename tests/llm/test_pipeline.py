"""Tests for each pipeline stage on documents with known test cases. All texts and "insults" are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from bugsift.sources.store import Table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_words,
    table,
    with_colliding_columns,
    split_words,
)
from tests.llm.test_mixing import exact_targets
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_repeated_lines import remove_repeats_sequentially
from tests.support import assert_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, toxic int"
COLLIDING_STEP_COLUMNS = (
    "score",
    "rejected",
    "n_removed",
    "size",
    "repeats",
    "epoch",
    "others",
    "column_3",
    "a.b",
)
TOXIC_IDS = range(0, 400, 5)


def build_documents() -> list[tuple]:
    rng = random.Random(0)

    def make_line(*extra_words: str) -> str:
        return " ".join([*random_words(rng, 12, vocabulary=300), *extra_words])

    texts = [
        f"{make_line()}\n{make_line(*['grubwort', 'snarkle'] * (doc_id in TOXIC_IDS))}"
        for doc_id in range(400)
    ]
    footer = "\n".join(make_line() for _ in range(3))
    article = random_words(rng, 300, vocabulary=300)
    texts += [f"{make_line()}\n{footer}" for _ in range(20)] + [footer]
    texts += [
        " ".join(apply_random_edits(rng, article, edits)) for edits in (0, 0, 1, 2)
    ]
    texts += EDGE_CASE_TEXTS
    long_doc = " ".join(random_words(rng, 5000, vocabulary=300))
    rows = [
        (
            doc_id,
            text,
            rng.choice(["en", None]),
            rng.choice(["a", "b", "b", None]),
            len(text or ""),
        )
        for doc_id, text in enumerate(texts)
    ]
    # Mixing keeps all of source "a", so the long document is guaranteed to reach the packing stage and be split.
    return [
        *rows,
        (len(rows), long_doc, "en", "a", len(long_doc)),
        rows[1],
        (None, make_line(), None, "a", None),
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("pipeline")
    docs_df = with_colliding_columns(table(spark, build_documents(), DOCUMENT_SCHEMA))
    docs_df.withColumns(
        {name: lit("mine") for name in COLLIDING_STEP_COLUMNS}
    ).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id in range(300)]
    table(spark, [*labels, (None, 1), (301, None)], LABEL_SCHEMA).write.parquet(
        f"{path}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(path), f"{path}/out")
    return path


@pytest.fixture(scope="module")
def stages(spark, folder):
    results = {
        name: Table(spark, f"{folder}/out/{name}").read().collect()
        for name, _ in corpus_pipeline.STAGES
    }
    return {
        "input": spark.read.parquet(f"{folder}/documents.parquet").collect(),
        **results,
    }


def distinct_rows_with_id(rows: list) -> list[tuple]:
    return list({row[:2] for row in rows if row.doc_id is not None})


def test_stages_before_packing_preserve_input_columns(stages):
    for name in ("toxicity", "line_dedup", "near_dedup", "mixing"):
        assert stages[name][0].__fields__ == stages["input"][0].__fields__
        assert {value for row in stages[name] for value in row[5:]} == {"mine"}


def test_toxicity_filter_drops_only_toxic_documents(stages):
    assert Counter(stages["toxicity"]) == Counter(
        row for row in stages["input"] if row.doc_id not in TOXIC_IDS
    )


def test_line_dedup_removes_repeated_lines_and_drops_emptied_documents(stages):
    cleaned = remove_repeats_sequentially(distinct_rows_with_id(stages["toxicity"]))
    expected = [
        (doc_id, text)
        for doc_id, text, n_lines, n_removed in cleaned
        if not 0 < n_lines == n_removed
    ]
    assert (
        sorted(distinct_rows_with_id(stages["line_dedup"])) == expected
        and len(expected) == len(cleaned) - 1
    )
    assert all(
        row.n_chars == len(row.text)
        for row in stages["line_dedup"]
        if row.text is not None
    )


def test_near_dedup_keeps_one_document_per_group(stages):
    dropped_ids = {
        doc_id
        for doc_id, *_, is_kept in brute_force_groups(
            distinct_rows_with_id(stages["line_dedup"]), 80
        )
        if not is_kept
    }
    assert Counter(stages["near_dedup"]) == Counter(
        row for row in stages["line_dedup"] if row.doc_id not in dropped_ids
    )
    assert len(dropped_ids) == 4


def test_sources_are_resampled_to_target_sizes(stages):
    sizes_before = Counter()
    sizes_after = Counter()
    max_doc_sizes = Counter()
    for sizes, name in ((sizes_before, "near_dedup"), (sizes_after, "mixing")):
        for row in stages[name]:
            sizes[row.source] += len(split_words(row.text))
            max_doc_sizes[row.source] = max(
                max_doc_sizes[row.source], len(split_words(row.text))
            )
    for source, target in exact_targets(
        sizes_before, {"a": 5, "b": 2, None: 1}
    ).items():
        assert abs(sizes_after[source] - target) <= max_doc_sizes[source] / 2
    assert (
        set(stages["mixing"]) < set(stages["near_dedup"])
        and 1 < max(Counter(stages["mixing"]).values()) <= 3
    )


def test_packing_preserves_token_counts(stages, plain_ids):
    token_counts = Counter()
    for row in stages["mixing"]:
        token_counts[row.doc_id] += len(plain_ids(row.text))
    for row in stages["packing"]:
        token_counts[row.doc_id] -= row.length
    assert (
        not any(token_counts.values())
        and max(row.offset + row.length for row in stages["packing"]) == 1024
    )


def test_rerun_skips_completed_stages(spark, folder, stages, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_rows(
        corpus_pipeline.run(spark, str(folder), f"{folder}/out"), stages["packing"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        table(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Test per-source targets against exact fractions and verify the weighted sampling guarantees."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import coalesce, col, length, lit, regexp_count, try_divide

from bugsift.llm.mixing import (
    NON_PROSE_PATTERN,
    apply_mix,
    plan_mix,
    prose_ratio,
    word_count,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    colliding_columns_preserved,
    random_words,
    table,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def exact_targets(sizes: dict, weights: dict) -> dict:
    targets, budget = {}, sum(sizes.values())
    while remaining_sources := [source for source in sizes if source not in targets]:
        per_weight = Fraction(
            budget - sum(targets.values()),
            sum(weights[source] for source in remaining_sources),
        )
        shares = {source: per_weight * weights[source] for source in remaining_sources}
        targets |= {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        } or shares
    return targets


def assert_valid_mix(plan_rows: list) -> None:
    """Assert that the mix plan follows source weights 5, 2, 1 with a limit of three epochs."""
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    targets = exact_targets(
        sizes,
        dict(
            zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
        ),
    )
    for source, group in by_source.items():
        epochs = targets[source] // sizes[source] if sizes[source] else 0
        for row in group:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(float(targets[source])),
            )
            assert (
                epochs <= row.repeats <= min(epochs + 1, 3)
                and row.taken == row.size * row.repeats
            )
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    doc_counts = {
        "": 3,
        "B": 60,
        "a": 600,
        "b": 75,
        "é": 40,
        "￿": 50,
        "🙂": 150,
        None: 20,
    }
    pairs = [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "void"),
        ("word " * 3000, "a"),
    ]
    for source, count in doc_counts.items():
        pairs += [
            (" ".join(random_words(rng, rng.randint(1, 60))), source)
            for _ in range(count)
        ]
    return [(doc_id, *pair) for doc_id, pair in enumerate(pairs)] + [
        (None, "no id", "B"),
        (3, "one", "a"),
    ]


def test_word_count_and_prose_ratio_match_regex_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "b",
        "",
        None,
        "c\x0bd\x1ce\xa0f\x0c",
        "größer, 語 🙂 42!",
        "long text. " * 250_000,
    ]
    docs_df = table(spark, list(enumerate(texts)), "doc_id long, text string").coalesce(
        1
    )
    text_col = col("text")
    expected_count = coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0))
    expected_ratio = 1 - try_divide(
        regexp_count(text_col, lit(NON_PROSE_PATTERN)), length(text_col)
    )
    actual_df = docs_df.select(
        "doc_id",
        word_count(text_col).alias("words"),
        prose_ratio(text_col).alias("prose"),
    )
    assert_rows(
        actual_df, docs_df.select("doc_id", expected_count, expected_ratio).collect()
    )


def test_sampled_sizes_match_source_targets_within_tolerance(spark, rows):
    plan_df = plan_mix(
        with_colliding_columns(table(spark, rows, DOCUMENT_SCHEMA)).withColumn(
            "size", lit("old")
        ),
        (5, 2, 1),
    )
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows) and all(
        row.size == len(split_words(row.text)) for row in plan_rows
    )
    assert {row.repeats for row in plan_rows} == {0, 1, 2, 3}
    assert_valid_mix(plan_rows)
    mixed_df = apply_mix(plan_df)
    assert_rows(
        mixed_df.select("doc_id", "epoch"),
        [(row.doc_id, epoch) for row in plan_rows for epoch in range(row.repeats)],
    )
    assert colliding_columns_preserved(mixed_df)


def test_mix_is_deterministic_across_row_orders_and_query_plans(spark, rows, request):
    expected = plan_mix(table(spark, rows, DOCUMENT_SCHEMA), (5, 2, 1)).collect()
    request.getfixturevalue("as_if_huge")
    assert_rows(
        plan_mix(table(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(13), (5, 2, 1)),
        expected,
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'only' AS source"
    )
    quality = lit([None, -1.0, float("nan"), 1.0, 4.0, 0.0])[
        (col("doc_id") % 6).cast("int")
    ]
    plan_df = plan_mix(docs_df, {"only": 1}, share=0.02, quality=quality)
    sampled_counts = dict(plan_df.groupBy(col("doc_id") % 6).sum("taken").collect())
    assert sampled_counts[3] + sampled_counts[4] == sum(sampled_counts.values()) == 1200
    assert sampled_counts[4] / sampled_counts[3] == pytest.approx(3.85, rel=0.2)


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    input_rows = [(1, "a b", "x"), (2, "a b c", None), (3, "word " * 95, "unnamed")]
    plan_df = plan_mix(
        table(spark, input_rows, DOCUMENT_SCHEMA),
        {"x": 1, None: 9, "absent": 5},
        max_epochs=2,
    )
    assert_rows(
        plan_df.select("doc_id", "target", "taken"),
        [(1, 4.0, 4), (2, 6.0, 6), (3, 0.0, 0)],
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert apply_mix(plan_mix(table(spark, [], DOCUMENT_SCHEMA), (5, 2, 1))).isEmpty()
    with pytest.raises(ValueError, match="weight"):
        plan_mix(table(spark, [], DOCUMENT_SCHEMA), (1, -1))

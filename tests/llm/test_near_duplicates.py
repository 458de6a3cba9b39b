"""Tests for SetSketch registers and for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from bugsift.llm import near_duplicates, setsketch
from bugsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from bugsift.llm.support.ragged import RaggedArray, lengths_to_offsets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    colliding_columns_preserved,
    components,
    apply_random_edits,
    random_words,
    numbered,
    table,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows


def shingles_of(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles_of(text) for doc_id, text in rows}
    pairs = combinations(
        [(doc_id, shingles) for doc_id, shingles in shingle_sets.items() if shingles], 2
    )
    roots = components(
        shingle_sets,
        (
            (i, j)
            for (i, a), (j, b) in pairs
            if 100 * len(a & b) >= threshold_pct * len(a | b)
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def build_sketches(*sets: np.ndarray, registers: int = 1024) -> np.ndarray:
    return setsketch.sketch(
        RaggedArray(np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))),
        registers,
    )


@pytest.fixture(scope="module")
def elements() -> np.ndarray:
    return np.random.default_rng(0).integers(0, 1 << 64, 100_000, np.uint64)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    base, window_source, boilerplate, long_doc = (
        random_words(rng, count) for count in (200, 400, 80, 30_000)
    )
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    texts = [
        *(
            apply_random_edits(rng, base, edits)
            for edits in (0, 1, 1, 2, 2, 3, 3, 4, 5, 6) * 7
        ),
        *(window_source[start : start + 200] for start in range(0, 200, 12)),
        *(boilerplate + random_words(rng, rng.randint(3, 25)) for _ in range(40)),
        *(at_threshold, at_threshold[:89], below_threshold, below_threshold[:88]),
        *(
            ["a", "b"],
            ["A", "B"],
            ["b", "a"],
            ["É"],
            ["é"],
            ["la"] * 5,
            ["la"] * 50,
            ["la"] * 4,
        ),
        [word.upper() for word in base],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    return numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            *(rng.choice([" ", "\n"]).join(words) for words in texts),
        ]
    )


def test_merged_sketches_equal_sketch_of_union(elements):
    first, second, empty, union = build_sketches(
        elements[:700], elements[300:50_000], elements[:0], elements[:50_000]
    )
    assert (
        np.array_equal(setsketch.merge(first, second, empty), union) and not empty.any()
    )


@pytest.mark.parametrize(
    ("own", "shared", "other"),
    [(0, 500, 0), (75, 850, 75), (0, 300, 700), (400, 0, 900), (1, 8, 1)],
)
def test_joint_estimate_approximates_jaccard_similarity(elements, own, shared, other):
    sketches = build_sketches(
        elements[: own + shared], elements[own : own + shared + other]
    )
    comparison = setsketch.SketchComparison.of(
        sketches[0], own + shared, sketches[1:], np.array([shared + other])
    )
    similarity = shared / (own + shared + other)
    assert comparison.similarity()[0] == pytest.approx(similarity, abs=0.04)
    assert comparison.may_reach(0.8, 1e-6)[0] == (similarity >= 0.8)


def test_band_collision_rate_matches_independent_registers(elements):
    config = SimilarityConfig(0.8)
    sets = [
        subset for pool in elements.reshape(-1, 50) for subset in (pool[:45], pool[5:])
    ]
    sketches = build_sketches(*sets, registers=config.bands * config.band_registers)
    bands = sketches.reshape(-1, 2, config.bands, config.band_registers)
    collisions = (bands[:, 0] == bands[:, 1]).all(axis=2).sum(axis=1)
    probability = 0.8**config.band_registers
    assert collisions.min() > 0 and collisions.mean() == pytest.approx(
        config.bands * probability, rel=0.03
    )
    assert collisions.var() == pytest.approx(
        config.bands * probability * (1 - probability), rel=0.15
    )


def test_groups_match_brute_force(spark, rows):
    groups_df = find_near_duplicate_groups(
        with_colliding_columns(table(spark, rows)), SimilarityConfig(0.85)
    )
    assert_rows(groups_df, brute_force_groups(rows, 85))


def test_groups_match_brute_force_with_oversized_buckets(
    spark, rows, monkeypatch, as_if_huge
):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 6)
    assert_rows(
        find_near_duplicate_groups(table(spark, rows)), brute_force_groups(rows, 80)
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    input_rows = [
        (None, "x"),
        (None, "x"),
        (1, "x"),
        (1, "x"),
        (2, "X"),
        (3, "a"),
        (3, "b"),
        (4, None),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(with_colliding_columns(table(spark, input_rows)))
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(None, "x"), (None, "x"), (1, "x"), (3, "b"), (4, None), (5, None)],
    )
    assert colliding_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()

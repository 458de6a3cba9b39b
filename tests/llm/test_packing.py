"""Tests for bin completion against exhaustive search, and for packed sequences against the source documents."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from bugsift.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    waste_lower_bound,
)
from bugsift.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    colliding_columns_preserved,
    random_words,
    numbered,
    table,
    with_colliding_columns,
)


def size_histogram(sizes: list[int], capacity: int) -> list[int]:
    return np.bincount(sizes, minlength=capacity + 1).tolist()


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: tuple[int, ...]) -> tuple[int, int]:
        """Return the minimum (bin count, load of the last bin) over all orderings of the items."""
        options = [
            (*solve(remaining[:index] + remaining[index + 1 :]), size)
            for index, size in enumerate(remaining)
        ]
        states = (
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in options
        )
        return min(states, default=(0, capacity))

    return solve(tuple(sorted(sizes)))[0]


def test_small_problems_are_solved_optimally():
    rng, n_improved = random.Random(0), 0
    for _ in range(1000):
        capacity = rng.choice([9, 20, 101])
        low, high = rng.choice(
            [(1, capacity), (capacity // 5, capacity // 2), (2, 2 * capacity // 3)]
        )
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 11))]
        histogram = size_histogram(sizes, capacity)
        bins = solve_bin_packing(histogram, capacity, 10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= capacity
        assert len(bins) == optimal_bin_count(sizes, capacity)
        assert waste_lower_bound(histogram, capacity) <= len(bins) * capacity - sum(
            sizes
        )
        n_improved += len(bins) < len(best_fit_decreasing(histogram, capacity))
    assert n_improved >= 5


@pytest.mark.parametrize("steps", [0, 300, 150_000])
def test_step_limited_search_packs_all_items(steps):
    sizes = np.random.default_rng(0).integers(200, 500, 3000).tolist()
    histogram = size_histogram(sizes, 1024)
    bins = solve_bin_packing(histogram, 1024, steps)
    best_fit = best_fit_decreasing(histogram, 1024)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 1024
    assert len(bins) <= (0.99 if steps > 300 else 1) * len(best_fit)


def test_sequences_contain_all_pieces_without_gaps(spark, encoder, plain_ids):
    rng, capacity = random.Random(0), 64
    texts = [" ".join(random_words(rng, rng.randrange(40))) for _ in range(400)]
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *texts,
            " a" * 63,
            " a" * 64,
            " a" * 127,
            " ".join(random_words(rng, 20_000)),
        ]
    )
    rows += [rows[20], rows[20], (None, "no id")]
    pieces_df = split_into_pieces(
        with_colliding_columns(table(spark, rows)), encoder, capacity
    )
    packed_df = pack_pieces(
        with_colliding_columns(pieces_df).withColumn("offset", lit("old")),
        capacity,
        pool_pieces=150,
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = plain_ids(text)
        bounds = pairwise(
            [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        )
        for piece, (start, end) in enumerate(bounds):
            expected[doc_id, piece, start, end - start, *ids[start:end]] += 1
    packed_rows = packed_df.collect()
    assert (
        Counter(
            (*row[:4], *np.frombuffer(row.ids, "<u4").tolist()) for row in packed_rows
        )
        == expected
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
    assert max(len(sequence.ids) for sequence in sequences.values()) == 4 * capacity
    assert len(sequences) <= sum(row.length for row in packed_rows) / capacity + 15
    assert colliding_columns_preserved(packed_df, "start", "length")


def test_equal_length_pieces_are_distributed_across_pools(spark):
    packed_df = pack_pieces(
        spark.range(9000).withColumn("length", lit(1)), 1024, pool_pieces=3000
    )
    assert 9 <= packed_df.select("sequence_id").distinct().count() <= 11
    assert packed_df.select("sequence_id", "offset").distinct().count() == 9000


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark, encoder):
    assert pack_pieces(split_into_pieces(table(spark, []), encoder)).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(0,), (None,), (9,), (8,)], "length long"), 8)

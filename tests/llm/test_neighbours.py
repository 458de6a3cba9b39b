"""Tests for projection forest nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from bugsift.llm.neighbours import ForestSearchConfig, find_nearest_neighbours
from bugsift.llm.projection_forest import ProjectionForest
from tests.llm.samples import (
    EDGE_CASE_VECTORS,
    VECTOR_SCHEMA,
    float_lists,
    table,
    with_colliding_columns,
)
from tests.support import assert_rows


def recall_of(
    neighbours: list, vectors: dict[int, list[float]], query_ids: list[int]
) -> float:
    """Assert that the neighbours have correct ordering and distances, and return recall@10."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    by_query = defaultdict(list)
    hits = 0
    for row in sorted(neighbours):
        by_query[row.query_id].append(row)
    assert sorted(by_query) == sorted(query_ids)
    for query_id, rows in by_query.items():
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        del distances[query_id]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(sorted(distances, key=lambda i: (distances[i], i))[:10])
        )
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("spread", [0.0, 5.0], ids=["uniform", "clustered"])
def test_recall_is_high_across_shards_and_query_blocks(spark, spread):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(12_000, 32))
        + spread * rng.normal(size=(40, 32))[rng.integers(40, size=12_000)]
    )
    vectors = dict(enumerate(float_lists(matrix)))
    df = with_colliding_columns(table(spark, vectors.items(), VECTOR_SCHEMA))
    config = ForestSearchConfig(
        trial_queries=12, shard_values=32 * 4000, query_values=32 * 60
    )
    neighbours = find_nearest_neighbours(
        df.filter("vec_id % 100 = 0"), df, config
    ).collect()
    assert recall_of(neighbours, vectors, list(range(0, 12_000, 100))) >= 0.95


def test_queries_probe_few_regions_for_low_rank_data(spark):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(float_lists(rng.normal(size=(16_000, 4)) @ rng.normal(size=(4, 32))))
    )
    df = table(spark, vectors.items(), VECTOR_SCHEMA)
    config = ForestSearchConfig(shard_values=32 * 250)
    queries_df = df.filter("vec_id % 100 = 0")
    regions = config.fit_regions(
        queries_df.toDF("id", "vector"), df.toDF("id", "vector")
    )
    assert regions.tree.leaves == 64 and regions.visits <= 16
    assert (
        recall_of(
            find_nearest_neighbours(queries_df, df, config).collect(),
            vectors,
            list(range(0, 16_000, 100)),
        )
        >= 0.95
    )


def test_duplicate_vectors_are_ranked_by_id(spark):
    matrix = np.random.default_rng(0).normal(size=(3000, 16))
    matrix[::3] = matrix[0]
    df = table(spark, enumerate(float_lists(matrix)), VECTOR_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id = 300"), df, ForestSearchConfig(shard_values=32 * 1000)
    )
    assert_rows(neighbours_df, [(300, rank + 1, 3 * rank, 0.0) for rank in range(10)])


def test_trees_index_all_points_and_find_neighbour_in_few_leaves():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5000, 32))
    forest = ProjectionForest(points, trees=8, leaf_rows=32, seed=0)
    assert (np.sort(forest.order) == np.arange(5000)).all()
    for index in range(50):
        candidates = forest.candidates(
            points[index] + 0.05 * rng.normal(size=32), leaves=16, least=1
        )
        assert index in candidates and len(candidates) <= 16 * 32


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (3, [1.0, -3.0]),
        (3, [-9.0, 0.0]),
        (4, [5.0, 0.0]),
    ]
    invalid = [
        (None, [1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        *enumerate(EDGE_CASE_VECTORS, 10),
    ]
    df = table(spark, valid + invalid, VECTOR_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), df
    )
    assert_rows(neighbours_df, [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, 4.0)])


def test_queries_match_vectors_of_same_dimension(spark):
    df = table(
        spark,
        [(1, [1.0]), (2, [2.0]), (3, [4.0]), (4, [1.0, 0.0]), (5, [4.0, 4.0])],
        VECTOR_SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(df.filter("vec_id IN (1, 4)"), df)
    assert_rows(neighbours_df, [(1, 1, 2, 1.0), (1, 2, 3, 3.0), (4, 1, 5, 5.0)])


def test_empty_queries_or_corpus_return_no_rows(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df).isEmpty()
        and find_nearest_neighbours(single_row_df, empty_df).isEmpty()
    )

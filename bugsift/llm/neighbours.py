"""Approximate nearest neighbour search by Euclidean distance, using random-projection forests.

The index has two levels. One tree, fitted on a sample, partitions the space into task-sized regions.
A forest is then built over each region's vectors, and a query probes only the nearest regions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, greatest, lit, size

from bugsift.llm.projection_forest import ProjectionForest
from bugsift.llm.support.blocks import JoinSide, block_join
from bugsift.llm.support.rows import deduplicate_by_id
from bugsift.llm.support.scratch import ScratchDir
from bugsift.llm.support.sharing import share
from bugsift.llm.support.vectors import (
    as_matrix,
    most_common_dimension,
    sample_vectors,
    select_valid_vectors,
)
from bugsift.operators.ordering import top_n_per_group
from bugsift.sources.workspace import checkpoint

SAMPLE_ROWS_PER_REGION = 128

# Each row uses at least as much task memory as a vector of this dimension.
MIN_VALUES_PER_ROW = 32


class RegionTree(NamedTuple):
    """Top-level index whose leaves are the regions. ``visits`` is the number of regions to probe per query."""

    tree: ProjectionForest
    visits: int

    def holding(self, points: np.ndarray) -> list[list[int]]:
        return self.tree.leaves_of(points)[:, None].tolist()

    def near(self, queries: np.ndarray) -> list[list[int]]:
        return [self.tree.leaves_near(query, self.visits) for query in queries]


@dataclass(frozen=True)
class ForestSearchConfig:
    """Index and search parameters.

    The number of leaves to probe depends on the data: a few for clustered vectors, hundreds otherwise.
    Each task therefore calibrates it by solving ``trial_queries`` queries by brute force and choosing
    the probe count that achieves ``recall`` on their true neighbours. ``region_trials`` and
    ``region_recall`` do the same for regions, using the region tree's training sample of at most about
    ``sample_values`` values. Neighbours are further apart in the sample than in the full table, so this
    tends to overestimate the probe count. An index shard holds about ``shard_values`` values, and a
    query block about ``query_values``.
    """

    neighbours: int = 10
    trees: int = 24
    leaf_rows: int = 32
    recall: float = 0.98
    trial_queries: int = 48
    region_recall: float = 0.995
    region_trials: int = 128
    sample_values: int = 1 << 23
    shard_values: int = 1 << 20
    query_values: int = 1 << 18
    seed: int = 0

    def _rerank(
        self, points: np.ndarray, query: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest candidates and their exact distances, breaking ties by input order."""
        differences = points[candidates] - query
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        nearest = np.argsort(distances, kind="stable")[: self.neighbours]
        return candidates[nearest], distances[nearest]

    def _leaves_to_visit(
        self, forest: ProjectionForest, ids: np.ndarray, queries: pa.Table
    ) -> int:
        trials = queries[:: math.ceil(len(queries) / self.trial_queries)]
        probe_counts = [self.trees]
        for query_id, query in zip(
            trials["id"].to_pylist(), as_matrix(trials["vector"])
        ):
            true_nearest, _ = self._rerank(
                forest.points, query, np.flatnonzero(ids != query_id)
            )
            probe_counts += forest.leaves_until_found(query, true_nearest)
        return max(
            self.trees, int(np.quantile(probe_counts, self.recall, method="higher"))
        )

    def fit_regions(self, queries: DataFrame, vectors: DataFrame) -> RegionTree:
        """Partition vectors of the most common dimension into regions of at most one shard, sample size permitting."""
        dimensions = max(most_common_dimension(vectors), 1)
        queries, vectors = (
            df.filter(size("vector") == dimensions) for df in (queries, vectors)
        )
        n_regions = math.ceil(
            vectors.count() * max(dimensions, MIN_VALUES_PER_ROW) / self.shard_values
        )
        sample_rows = min(
            n_regions * SAMPLE_ROWS_PER_REGION, self.sample_values // dimensions
        )
        sample = sample_vectors(vectors, sample_rows, self.seed)
        trials = sample_vectors(queries, self.region_trials, self.seed + 1)
        if not (len(sample) and len(trials)):
            return RegionTree(
                ProjectionForest(np.ones((1, dimensions)), 1, 1, self.seed), 1
            )
        tree = ProjectionForest(
            as_matrix(sample["vector"]),
            1,
            math.ceil(len(sample) / n_regions),
            self.seed,
        )
        region_config = replace(
            self, trees=1, recall=self.region_recall, trial_queries=len(trials)
        )
        return RegionTree(
            tree, region_config._leaves_to_visit(tree, sample["id"].to_numpy(), trials)
        )

    def search_shard(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        """Build a forest over the shard and find each query's nearest neighbours in it."""
        queries = queries.sort_by("id")
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        forest = ProjectionForest(
            as_matrix(shard["vector"]), self.trees, self.leaf_rows, self.seed
        )
        n_probes = self._leaves_to_visit(forest, ids, queries)
        results = []
        for query_id, query in zip(
            queries["id"].to_pylist(), as_matrix(queries["vector"])
        ):
            candidates = forest.candidates(query, n_probes, self.neighbours + 1)
            results.append(
                self._rerank(
                    forest.points, query, candidates[ids[candidates] != query_id]
                )
            )
        query_ids = np.repeat(
            queries["id"].to_numpy(), [len(nearest) for nearest, _ in results]
        )
        indices, distances = map(np.concatenate, zip(*results))
        return pa.table(
            {"query_id": query_ids, "vec_id": ids[indices], "score": distances}
        )


def _group_by_region(
    df: DataFrame, regions: Broadcast, select_regions: Callable, block_values: int
) -> JoinSide:
    """Group rows by their selected regions. Vectors that don't match the tree's dimension get one group per dimension."""

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region_ids = select_regions(regions.value, as_matrix(batch["vector"]))
            yield batch.append_column(
                "groups", pa.array(region_ids, pa.list_(pa.int32()))
            )

    dim = size("vector")
    tree_dim = regions.value.tree.points.shape[1]
    mismatched = df.filter(dim != tree_dim).withColumn(
        "groups", array(-dim).cast("array<int>")
    )
    assigned = (
        df.filter(dim == tree_dim)
        .mapInArrow(assign_regions, mismatched.schema)
        .union(mismatched)
    )
    load = greatest(dim, lit(MIN_VALUES_PER_ROW)) / block_values
    return JoinSide(
        assigned.select("id", "vector", explode("groups").alias("group")), load
    )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    config: ForestSearchConfig = ForestSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``score`` is the exact distance in double precision, and ties go to the smaller id. A query never
    matches the row with its own id, and gets all candidates if there are fewer than requested. An oversized
    region, such as one with many duplicates, is sharded by id, and its queries search every shard.

    Rows with a null id are skipped, as are vectors that are null, zero or have a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the
    greatest vector. Empty input returns no rows. Other columns are ignored.
    """
    with ScratchDir(vectors.sparkSession) as scratch:
        materialized = (
            scratch.table(select_valid_vectors(df, id_column, vector_column))
            for df in (queries, vectors)
        )
        queries, vectors = (
            deduplicate_by_id(df, "id", "vector") for df in materialized
        )
        regions = share(vectors.sparkSession, config.fit_regions(queries, vectors))
        query_side = _group_by_region(
            queries, regions, RegionTree.near, config.query_values
        )
        index_side = _group_by_region(
            vectors, regions, RegionTree.holding, config.shard_values
        )
        candidates = block_join(
            query_side,
            index_side,
            config.search_shard,
            "query_id long, vec_id long, score double",
            scratch,
        )
        ranked = top_n_per_group(
            candidates, ["query_id"], ["score", "vec_id"], config.neighbours, "rank"
        )
        return checkpoint(ranked.select("query_id", "rank", "vec_id", "score"))

"""Detect near-duplicate embeddings by blockwise comparison within spherical k-means cells."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    lit,
    size,
    xxhash64,
)

from bugsift.llm.spherical_kmeans import fit_centroids, find_nearest_cells
from bugsift.llm.support.blocks import JoinSide, block_self_join
from bugsift.llm.support.components import (
    connected_components,
    local_connected_components,
)
from bugsift.llm.support.ragged import RaggedArray
from bugsift.llm.support.rows import skew_aware_join, deduplicate_by_id
from bugsift.llm.support.scratch import ScratchDir
from bugsift.llm.support.sharing import share
from bugsift.llm.support.vectors import (
    as_matrix,
    most_common_dimension,
    sample_vectors,
    normalize_rows,
    select_valid_vectors,
)
from bugsift.sources.workspace import checkpoint

SAMPLE_ROWS_PER_CELL = 32
MIN_ROWS_PER_CELL = 4


@dataclass(frozen=True)
class CellSearchConfig:
    """Similarity threshold and candidate generation settings.

    ``n`` distinct vectors are partitioned into about ``sqrt(n)`` cells, balancing assignment cost against
    comparison cost. Centroids are fitted on a sample of at most about ``sample_values`` scalars. Each vector
    is assigned to its ``probes`` nearest cells to catch similar pairs across cell boundaries. A task holds
    two blocks of about ``block_values`` scalars and multiplies them ``tile_rows`` rows at a time.
    """

    threshold: float = 0.9
    probes: int = 6
    sample_values: int = 1 << 24
    iterations: int = 8
    block_values: int = 1 << 21
    tile_rows: int = 512
    seed: int = 0

    def _close_pairs(
        self, vectors: np.ndarray, left_rows: range, right_rows: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per tile, the (left, right) row index pairs with left < right whose similarity meets the threshold."""
        for i, j in product(
            left_rows[:: self.tile_rows], right_rows[:: self.tile_rows]
        ):
            if i <= j:
                similarities = (
                    vectors[i : min(i + self.tile_rows, left_rows.stop)]
                    @ vectors[j : j + self.tile_rows].T
                )
                src, dst = np.argwhere(similarities >= self.threshold).T + [[i], [j]]
                yield src[src < dst], dst[src < dst]

    def compare_blocks(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Compare two blocks of a cell, or one with itself, returning each row's new ``links`` count and component ``label``."""
        rows = left if left is right else pa.concat_tables([left, right])
        vectors = normalize_rows(as_matrix(rows["vector"]))
        copies = rows["copies"].to_numpy()
        cells = as_matrix(rows["cells"], np.int32).T
        current_cell = rows["group"][0].as_py()
        link_counts = np.zeros(len(rows), np.int64)
        labels = np.arange(len(rows))
        for src, dst in self._close_pairs(
            vectors, range(len(left)), range(len(rows) - len(right), len(rows))
        ):
            if (
                is_new := ~_share_earlier_cell(
                    cells[:, src], cells[:, dst], current_cell
                )
            ).any():
                src, dst = src[is_new], dst[is_new]
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                labels = local_connected_components(
                    len(rows), labels[src], labels[dst]
                )[labels]
        return pa.table(
            {"id": rows["id"], "label": rows["id"].take(labels), "links": link_counts}
        ).filter(link_counts > 0)


def _share_earlier_cell(
    left_cells: np.ndarray, right_cells: np.ndarray, current_cell: int
) -> np.ndarray:
    """Flag pairs that also share a lower-numbered cell, so each pair is counted only in its first shared cell."""
    return np.any(
        [
            (cell < current_cell) & (cell == right_cells).any(axis=0)
            for cell in left_cells
        ],
        axis=0,
    )


def _train_centroids(
    vectors_df: DataFrame, dimensions: int, config: CellSearchConfig
) -> np.ndarray:
    max_sample_rows = max(1, config.sample_values // dimensions)
    num_cells = max(
        1, min(math.isqrt(vectors_df.count()), max_sample_rows // MIN_ROWS_PER_CELL)
    )
    if not len(
        sample := sample_vectors(
            vectors_df,
            min(max_sample_rows, num_cells * SAMPLE_ROWS_PER_CELL),
            config.seed,
        )
    ):
        return np.ones((1, dimensions), np.float32)
    chunks = [
        normalize_rows(as_matrix(batch["vector"])).astype(np.float32)
        for batch in sample.to_batches(4096)
    ]
    return fit_centroids(
        np.concatenate(chunks), num_cells, config.iterations, config.seed
    )


def _build_similarity_edges(
    vectors_df: DataFrame, config: CellSearchConfig, scratch: ScratchDir
) -> DataFrame:
    """Return edges from ``id`` to a connected ``label``, each with a partial ``links`` count for that id.

    Centroids are fitted on the most common dimension. Every other dimension gets its own cell with a negative id.
    """
    vector_dim = size("vector")
    common_dim = most_common_dimension(vectors_df)
    common_dim_df = vectors_df.filter(vector_dim == common_dim)
    other_dim_df = vectors_df.filter(vector_dim != common_dim).withColumn(
        "cells", array(-vector_dim).cast("array<int>")
    )
    centroids = share(
        vectors_df.sparkSession,
        _train_centroids(common_dim_df, max(common_dim, 1), config),
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = find_nearest_cells(
                normalize_rows(as_matrix(batch["vector"])),
                centroids.value,
                config.probes,
            )
            cell_lists = RaggedArray(
                cells.ravel().astype(np.int32),
                np.arange(len(batch) + 1) * cells.shape[1],
            )
            yield batch.append_column("cells", cell_lists.to_lists())

    assigned_df = scratch.table(
        common_dim_df.mapInArrow(assign_cells, other_dim_df.schema).union(other_dim_df)
    )
    row_weight = greatest(vector_dim, lit(64)) / config.block_values
    cell_members = JoinSide(
        assigned_df.withColumn("group", explode("cells")), row_weight
    )
    edges_df = block_self_join(
        cell_members, config.compare_blocks, "id long, label long, links long", scratch
    )
    return scratch.table(edges_df)


def find_embedding_duplicate_groups(
    df: DataFrame,
    config: CellSearchConfig = CellSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` for each row.

    Two vectors in the same cell are linked if their double-precision cosine similarity meets the threshold.
    Identical vectors are compared once and weighted by their occurrence count. Large cells are split into
    a grid of blocks, and tasks return counts and spanning edges rather than all pairs. Only vectors of the
    same dimension are compared; for all but the most common dimension, the comparison is exhaustive.

    Rows with a null id are kept and have no links, as are vectors that are null, zero, or contain a null
    or non-finite element. Duplicate ids are resolved by keeping the greatest vector. Empty input produces
    no rows. Other columns are ignored.
    """
    selected_df = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    deduped_df = deduplicate_by_id(selected_df, "id", "vector")
    digest = concat_ws(
        ":", *(F.hex(xxhash64(lit(salt), "vector")) for salt in range(2))
    )
    hashed_df = select_valid_vectors(deduped_df, "id", "vector").withColumn(
        "digest", digest
    )

    with ScratchDir(df.sparkSession) as scratch:
        agg_exprs = (
            F.min("id").alias("id"),
            first("vector").alias("vector"),
            count("*").alias("copies"),
        )
        distinct_vectors_df = scratch.table(hashed_df.groupBy("digest").agg(*agg_exprs))
        edges_df = _build_similarity_edges(
            distinct_vectors_df.drop("digest"), config, scratch
        )
        components_df = (
            distinct_vectors_df.join(
                edges_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(
                connected_components(edges_df.select("id", "label"), scratch),
                "id",
                "left",
            )
            .selectExpr(
                "digest",
                "copies",
                "copies - 1 + nvl(links, 0) AS links",
                "nvl(component_id, id) AS first",
            )
        )
        linked_df = skew_aware_join(
            hashed_df.select("id", "digest"),
            scratch.table(components_df.filter("links > 0")),
            "digest",
        )
        return checkpoint(
            deduped_df.join(linked_df, "id", "left").selectExpr(
                "id AS vec_id",
                "nvl(links, 0) AS n_links",
                "nvl(first, id) AS component_id",
                "nvl(first = id, true) AS kept",
            )
        )

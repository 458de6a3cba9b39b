"""Test the resource usage of random forest training: block size, task count and sparse leaf assignments."""

import pickle

import numpy as np
import pyarrow as pa

from bugsift.models import trees
from bugsift.runtime import task_count


def packed_block(doc_count, tree_count):
    """Build a serialized block of synthetic documents, each containing one of 100 terms."""
    doc_ids = np.arange(doc_count)
    columns = {
        "source": 0 * doc_ids,
        "key": doc_ids,
        "label": doc_ids % 2,
        "copies": np.ones(doc_count, "i8"),
    }
    columns |= {
        "indices": [[doc_id % 100] for doc_id in range(doc_count)],
        "values": [[1.0]] * doc_count,
    }
    (packed,) = trees.pack_training_blocks(
        [[(0, np.zeros(1), tree_count, 1.0)]], [pa.record_batch(columns)]
    )
    return packed["block"][0].as_py()


def test_packed_block_size_is_dominated_by_root_weights():
    assert len(packed_block(2000, 60)) < 1.5 * 2000 * 60


def test_task_count_exceeds_cores_only_above_max_rows_per_task(spark):
    cores = spark.sparkContext.defaultParallelism
    row_counts = (0, 10 * cores, 1000 * cores, 1000 * cores + 1)
    assert [task_count(spark, row_count, 10, 1000) for row_count in row_counts] == [
        1,
        cores,
        cores,
        2 * cores,
    ]


def test_tracks_leaves_only_for_sampled_documents_split_from_root():
    _, _, assignments, documents = pickle.loads(packed_block(2000, 3))
    weights = assignments[0].copy()
    split = np.zeros(1, trees.LEAF_DTYPE)
    split[["id", "tree", "depth", "parent", "term", "bin"]] = 3, 1, 1, 1, 7, 1
    updated = trees.LeafAssignments(*assignments).advanced(
        trees.SparseDocuments(*documents), split
    )
    sampled_ids = np.flatnonzero(
        trees.bootstrap(np.arange(2000), np.ones(2000), 3).any(axis=0)
    )
    expected = [
        row
        for row, doc_id in enumerate(sampled_ids)
        if doc_id % 100 == 7 and weights[1, row]
    ]
    assert (updated.rows.tolist(), set(updated.leaves)) == (expected, {3})
    assert updated.weights.tolist() == weights[1, expected].tolist()
    assert np.argwhere(updated.in_roots != weights).tolist() == [
        [1, row] for row in expected
    ]

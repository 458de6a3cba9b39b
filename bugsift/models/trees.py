"""Executor-side random forest routines: route blocks of sparse documents through the trees and aggregate counts.

Trees are stored as one array of leaves. A split moves the documents that meet a term's threshold from a
leaf into a new one, and the rest stay. A document is therefore affected only by splits on its own terms,
and the leaves up to any depth, or those of any subset of the trees, form a complete forest.

Features are sparse, so most documents never leave a root. A root looks up its documents by its few
candidate terms in an inverted index, and only documents that have left it are scanned individually.
"""

from __future__ import annotations

import pickle
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bugsift.models.blocks import to_coo_arrays, rebatch_by_key
from bugsift.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A leaf receives the documents of leaf `parent` whose bin for `term` is at least `bin`; `bugs` and `nugs`
# are their bootstrap weights. A root has depth 0 and uses its tree index as its ID. Leaves are sorted
# by depth, with ascending IDs. `key` is a hash of the seed, the tree and the path to the leaf.
LEAF_DTYPE = np.dtype(
    [
        ("id", "i4"),
        ("tree", "i4"),
        ("depth", "i2"),
        ("parent", "i4"),
        ("term", "i4"),
        ("bin", "i2"),
        ("bugs", "f8"),
        ("nugs", "f8"),
        ("gain", "f4"),
        ("key", "i8"),
    ]
)

# A forest ID and the subforests, as (num_trees, max_depth) pairs, that score the same documents.
VoteRequest = tuple[int, Sequence[tuple[int, int]]]

# A forest's ID, bin edges, number of trees and sampling rate (mean draws per copy per tree).
ForestPlan = tuple[int, np.ndarray, int, float]

# A forest ID, a per-document bug mask, and the arrays of ``LeafAssignments`` and ``SparseDocuments``.
Block = tuple[int, np.ndarray, tuple, tuple]

PACKED_SCHEMA = "forest int, block binary, bugs array<double>, nugs array<double>"
HISTOGRAM_SCHEMA = "forest int, leaf int, leaf_bugs double, leaf_nugs double, term int, bin int, bugs double, nugs double"

CACHE_BATCH_DOCUMENTS = 1 << 13

# The increment of the SplitMix64 generator, and the shifts and multipliers of its output function.
SPLITMIX_STEP = 0x9E3779B97F4A7C15
SPLITMIX_STAGES = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def splitmix_hash(keys: np.ndarray, hash_idx: np.ndarray | int) -> np.ndarray:
    """Hash 64-bit keys with SplitMix64. Each ``hash_idx`` selects an independent hash function."""
    state = keys.astype("u8") + (np.array(hash_idx, "u8", ndmin=1) + 1) * SPLITMIX_STEP
    for shift, multiplier in SPLITMIX_STAGES:
        state = (state ^ (state >> shift)) * multiplier
    return state


def hash_multipliers(keys: np.ndarray, depth: int) -> np.ndarray:
    """Return an odd 32-bit multiplier for each leaf key or term at the given depth."""
    return (splitmix_hash(keys, 2 * depth) >> 32).astype("u4") | 1


def is_candidate(
    node_factors: np.ndarray, term_factors: np.ndarray, feature_fraction: float
) -> np.ndarray:
    """Return whether nodes may split on terms. Each node samples each term with probability ``feature_fraction``."""
    return node_factors * term_factors <= int(feature_fraction * (2**32 - 1))


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the ``[start, end)`` ranges and the index of the range each belongs to."""
    lengths = (ends - starts).astype("i8")
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (ends - lengths.cumsum()).take(range_idx, mode="clip") + np.arange(
        len(range_idx)
    ), range_idx


def _term_bitmasks(terms: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (terms & 63).astype("u8")


class SparseDocuments(NamedTuple):
    """Non-zero features indexed by document (CSR) and by term (CSC). Bin 0, for absent terms, is omitted.

    A term's slot is its index in the block's ``vocabulary``. A document's signature is the OR of its term bitmasks.
    """

    vocabulary: np.ndarray
    signatures: np.ndarray
    starts: np.ndarray
    slots: np.ndarray
    bins: np.ndarray
    term_starts: np.ndarray
    term_rows: np.ndarray
    term_bins: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, bin_edges: np.ndarray) -> SparseDocuments:
        rows, terms, values = to_coo_arrays(table)
        vocabulary = np.flatnonzero(np.bincount(terms))
        signatures = np.zeros(len(table), "u8")
        np.bitwise_or.at(signatures, rows, _term_bitmasks(terms))
        slots = _downcast(_build_leaf_index(vocabulary)[terms])
        bins = _downcast(np.searchsorted(bin_edges, values))
        order = np.argsort(slots, kind="stable")
        inverted_index = (
            _group_offsets(slots, len(vocabulary)),
            _downcast(rows[order]),
            bins[order],
        )
        return cls(
            vocabulary.astype("i4"),
            signatures,
            _group_offsets(rows, len(table)),
            slots,
            bins,
            *inverted_index,
        )

    def features(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each feature of these rows, return its position in ``slots`` and ``bins`` and its index into ``rows``."""
        return _expand_ranges(self.starts.take(rows), self.starts[1:].take(rows))

    def holding(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document row, bin and index into ``terms`` for each occurrence of the given terms."""
        bounds = (
            self.term_starts[np.searchsorted(self.vocabulary, terms, side)]
            for side in ("left", "right")
        )
        positions, term_idx = _expand_ranges(*bounds)
        return self.term_rows[positions], self.term_bins[positions], term_idx


class LeafAssignments(NamedTuple):
    """The assignment of documents to leaves in each tree.

    ``in_roots`` holds each document's weight in each root. The other arrays hold the row, current leaf
    and weight for each (document, tree) pair in which the document has left the root.
    """

    in_roots: np.ndarray
    rows: np.ndarray
    leaves: np.ndarray
    weights: np.ndarray

    @classmethod
    def at_roots(cls, weights: np.ndarray) -> LeafAssignments:
        return cls(
            weights, np.empty(0, "i4"), np.empty(0, "i4"), np.empty(0, weights.dtype)
        )

    def advanced(
        self, documents: SparseDocuments, splits: np.ndarray
    ) -> LeafAssignments:
        """Return the assignments after applying ``splits`` level by level. Reuses and mutates this instance's arrays."""
        assignments = self
        for level in (
            np.split(splits, np.flatnonzero(np.diff(splits["depth"])) + 1)
            if len(splits)
            else ()
        ):
            assignments._move_between_leaves(documents, level)
            assignments = assignments._moved_from_roots(
                documents, level[level["parent"] == level["tree"]]
            )
        return assignments

    def in_row_order(self) -> LeafAssignments:
        """Return the assignments sorted by row to match the documents' memory layout."""
        order = np.argsort(self.rows, kind="stable")
        return LeafAssignments(
            self.in_roots, self.rows[order], self.leaves[order], self.weights[order]
        )

    def _move_between_leaves(
        self, documents: SparseDocuments, splits: np.ndarray
    ) -> None:
        split_idx = _build_leaf_index(splits["parent"]).take(self.leaves, mode="clip")
        term_masks = np.append(_term_bitmasks(splits["term"]), np.uint64(0)).take(
            split_idx
        )
        for candidates in _iter_chunks(
            np.flatnonzero((term_masks & documents.signatures.take(self.rows)) != 0)
        ):
            features, candidate_idx = documents.features(self.rows[candidates])
            terms = documents.vocabulary.take(documents.slots.take(features))
            term_matches = np.flatnonzero(
                terms == splits["term"][split_idx[candidates]].take(candidate_idx)
            )
            assignment_idx = candidates[candidate_idx[term_matches]]
            to_move = assignment_idx[
                documents.bins[features[term_matches]]
                >= splits["bin"][split_idx[assignment_idx]]
            ]
            self.leaves[to_move] = splits["id"][split_idx[to_move]]

    def _moved_from_roots(
        self, documents: SparseDocuments, splits: np.ndarray
    ) -> LeafAssignments:
        rows, bins, split_idx = documents.holding(splits["term"])
        trees = splits["tree"][split_idx]
        weights = self.in_roots[trees, rows]
        to_move = np.flatnonzero((weights > 0) & (bins >= splits["bin"][split_idx]))
        self.in_roots[trees[to_move], rows[to_move]] = 0
        new_assignments = (
            rows[to_move].astype("i4"),
            splits["id"][split_idx[to_move]],
            weights[to_move],
        )
        return LeafAssignments(
            self.in_roots, *map(np.concatenate, zip(self[1:], new_assignments))
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _group_offsets(group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Return each group's start offset in sorted order, followed by the last group's end offset."""
    return np.append(0, np.bincount(group_ids, minlength=num_groups).cumsum()).astype(
        "i4"
    )


def _iter_chunks(items: np.ndarray) -> Iterator[np.ndarray]:
    return (
        items[start : start + CACHE_BATCH_DOCUMENTS]
        for start in range(0, len(items), CACHE_BATCH_DOCUMENTS)
    )


def _build_leaf_index(ids: np.ndarray) -> np.ndarray:
    """Build a lookup from leaf ID to position in ``ids``, or -1 if absent. A trailing -1 covers all higher IDs."""
    lookup = np.full(ids.max(initial=-1) + 2, -1, "i4")
    lookup[ids] = np.arange(len(ids))
    return lookup


def bootstrap(keys: np.ndarray, means: np.ndarray, trees: int) -> np.ndarray:
    """Sample Poisson bootstrap weights per tree and document, with the given means and seeded by document key."""
    weights = np.zeros((trees, len(keys)), "i8")
    for mean in np.unique(means):
        half_width = 10 * int(np.sqrt(mean)) + 10
        counts = np.arange(max(int(mean) - half_width, 0), int(mean) + half_width)
        log_probs = np.log(mean / np.maximum(counts, 1)).cumsum()
        cumulative = np.exp(log_probs - log_probs.max()).cumsum()
        rows = np.flatnonzero(means == mean)
        for tree in range(trees):
            uniform = (splitmix_hash(keys[rows], tree) >> 11) / 2.0**53
            weights[tree, rows] = counts[
                np.searchsorted(cumulative, uniform * cumulative[-1])
            ]
    return _downcast(weights)


def remaining_class_weights(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's bug and non-bug weights after subtracting those of its children."""
    is_child = leaves["depth"] > 0
    parents = _build_leaf_index(leaves["id"])[leaves["parent"][is_child]]
    bugs, nugs = (
        leaves[name] - np.bincount(parents, leaves[name][is_child], len(leaves))
        for name in ("bugs", "nugs")
    )
    return bugs, nugs


def pack_training_blocks(
    plans: Sequence[Sequence[ForestPlan]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and bootstrap training documents once, and assign them to the roots of each forest for their ``source``."""
    for source, table in rebatch_by_key(batches, "source"):
        keys = table["key"].to_numpy()
        copies = table["copies"].to_numpy()
        for (num_trees, sampling_rate), plan_group in groupby(
            plans[source], lambda plan: plan[2:]
        ):
            weights = bootstrap(keys, sampling_rate * copies, num_trees)
            is_sampled = weights.any(axis=0)
            sample, weights = table.filter(is_sampled), weights.compress(
                is_sampled, axis=1
            )
            is_bug = sample["label"].to_numpy() == 1
            masks = {"bugs": is_bug, "nugs": ~is_bug}
            sums = {
                name: [weights.compress(mask, axis=1).sum(axis=1, dtype="f8")]
                for name, mask in masks.items()
            }
            for forest, bin_edges, *_ in plan_group:
                block = (
                    forest,
                    is_bug,
                    tuple(LeafAssignments.at_roots(weights)),
                    tuple(SparseDocuments.of(sample, bin_edges)),
                )
                yield pa.record_batch(
                    {
                        "forest": pa.array([forest], pa.int32()),
                        "block": [pickle.dumps(block)],
                    }
                    | sums
                )


def update_leaf_assignments(
    payload: Mapping[int, tuple],
    active_forests: Collection[int],
    blocks: Iterator[Block],
) -> Iterator[Block]:
    """Apply the splits in a ``build_split_histograms`` payload and yield the blocks of ``active_forests``."""
    for forest, is_bug, assignments, documents in blocks:
        if forest in payload:
            assignments = (
                LeafAssignments(*assignments)
                .advanced(SparseDocuments(*documents), payload[forest][0])
                .in_row_order()
            )
        if forest in active_forests:
            yield forest, is_bug, tuple(assignments), documents


def _iter_candidate_features(
    documents: SparseDocuments,
    assignments: LeafAssignments,
    leaves: np.ndarray,
    depth: int,
    feature_fraction: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the features sampled by each leaf as arrays of position in ``leaves``, term slot, bin, row and weight."""
    node_factors = hash_multipliers(leaves["key"], depth)
    term_factors = hash_multipliers(documents.vocabulary, depth)
    roots = np.flatnonzero(leaves["depth"] == 0)
    root_idx, slots = np.nonzero(
        is_candidate(node_factors[roots, None], term_factors, feature_fraction)
    )
    rows, bins, term_idx = documents.holding(documents.vocabulary[slots])
    nodes = roots[root_idx][term_idx]
    weights = assignments.in_roots[leaves["tree"][nodes], rows]
    in_root = np.flatnonzero(weights)
    yield nodes[in_root], slots[term_idx[in_root]], bins[in_root], rows[
        in_root
    ], weights[in_root]

    node_idx = _build_leaf_index(leaves["id"]).take(assignments.leaves, mode="clip")
    feature_factors = term_factors.take(documents.slots)
    for chunk in _iter_chunks(np.flatnonzero(node_idx >= 0)):
        features, term_idx = documents.features(assignments.rows[chunk])
        leaf_factors = node_factors.take(node_idx[chunk]).take(term_idx, mode="clip")
        sampled = np.flatnonzero(
            is_candidate(
                leaf_factors,
                feature_factors.take(features, mode="clip"),
                feature_fraction,
            )
        )
        features = features[sampled]
        matched = chunk[term_idx[sampled]]
        yield node_idx[matched], documents.slots[features], documents.bins[
            features
        ], assignments.rows[matched], assignments.weights[matched]


def build_split_histograms(
    payload: Mapping[int, tuple], depth: int, blocks: Iterator[Block]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each block's class weights by open leaf, candidate term and bin.

    ``payload`` maps each forest to the unsaved splits and open leaves of some of its trees, and its feature fraction.
    """
    for forest, is_bug, assignments, arrays in blocks:
        if forest not in payload:
            continue
        (splits, leaves, feature_fraction), documents = payload[
            forest
        ], SparseDocuments(*arrays)
        candidates = _iter_candidate_features(
            documents,
            LeafAssignments(*assignments).advanced(documents, splits),
            leaves,
            depth,
            feature_fraction,
        )
        *coords, rows, weights = map(np.concatenate, zip(*candidates))
        if not len(rows):
            continue
        shape = [int(axis.max()) + 1 for axis in coords]
        group_keys, group_idx = np.unique(
            np.ravel_multi_index(coords, shape), return_inverse=True
        )
        node, slot, bin_idx = np.unravel_index(group_keys, shape)
        bugs = np.bincount(group_idx, weights * is_bug[rows])
        yield pa.record_batch(
            {
                "forest": np.full(len(node), forest, "i4"),
                "leaf": leaves["id"][node],
                "leaf_bugs": leaves["bugs"][node],
                "leaf_nugs": leaves["nugs"][node],
                "term": documents.vocabulary[slot],
                "bin": bin_idx.astype("i4"),
                "bugs": bugs,
                "nugs": np.bincount(group_idx, weights) - bugs,
            }
        )


def unpickle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the record batches pickled in the ``batch`` column."""
    return (
        pickle.loads(value.as_buffer()) for batch in batches for value in batch["batch"]
    )


def _partial_bug_probabilities(
    leaves: np.ndarray,
    documents: SparseDocuments,
    num_docs: int,
    subforests: Sequence[tuple[int, int]],
) -> np.ndarray:
    """Return these trees' contribution to the mean bug probability for each document and subforest."""
    trees = leaves["tree"][leaves["depth"] == 0]
    assignments = LeafAssignments.at_roots(np.ones((trees.max() + 1, num_docs), "u1"))
    means = np.zeros((num_docs, len(subforests)))
    for prev_depth, depth in pairwise(
        [0, *sorted({max_depth for _, max_depth in subforests})]
    ):
        start, end = np.searchsorted(leaves["depth"], [prev_depth, depth], "right")
        pruned = leaves[:end]
        assignments = assignments.advanced(documents, leaves[start:end])
        bugs, nugs = remaining_class_weights(pruned)
        leaf_probs = bugs / np.maximum(bugs + nugs, 1)
        leaf_idx = _build_leaf_index(pruned["id"])[assignments.leaves]
        tree_probs = np.repeat(leaf_probs[: len(trees), None], num_docs, axis=1)
        tree_probs[
            _build_leaf_index(trees)[pruned["tree"]][leaf_idx], assignments.rows
        ] = leaf_probs[leaf_idx]
        for subforest_idx, (num_trees, max_depth) in enumerate(subforests):
            if max_depth == depth:
                means[:, subforest_idx] = (
                    sum(tree_probs[: np.searchsorted(trees, num_trees)]) / num_trees
                )
    return means


def accumulate_votes(
    payload: Mapping[int, tuple],
    requests: Sequence[VoteRequest],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add to each document's ``votes``, one per subforest of the request indexed by its ``poll`` column.

    ``payload`` maps each forest to its leaves and bin edges.
    """
    for request_idx, table in rebatch_by_key(batches, "poll"):
        forest, subforests = requests[request_idx]
        if forest in payload:
            leaves, bin_edges = payload[forest]
            partial_probs = _partial_bug_probabilities(
                leaves, SparseDocuments.of(table, bin_edges), len(table), subforests
            )
            votes = pc.list_flatten(table["votes"]).to_numpy() + partial_probs.ravel()
            field = table.field("votes")
            vote_lists = pa.ListArray.from_arrays(
                np.arange(0, len(votes) + 1, len(subforests), dtype="i4"),
                votes,
                field.type,
            )
            table = table.set_column(
                table.column_names.index("votes"), field, vote_lists
            )
        yield from table.to_batches()

"""Build spanning edges for each group's similarity graph without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from bugsift.llm.support.blocks import JoinSide, block_join
from bugsift.llm.support.components import local_connected_components
from bugsift.llm.support.ragged import expand_ranges
from bugsift.llm.support.rows import broadcast_if_few
from bugsift.llm.support.scratch import ScratchDir
from bugsift.runtime import shuffle_width

# Built from a batch of payloads; returns which row index pairs are similar. Pairs are sorted by left index.
MatchPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
MatcherFactory = Callable[[pa.Array], MatchPredicate]


def _merge_matching_labels(
    labels: np.ndarray, is_match: MatchPredicate, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compare row pairs that are not yet connected and merge matching components under the smaller label."""
    if not (unmerged := labels[left] != labels[right]).any():
        return labels
    left, right = left[unmerged], right[unmerged]
    matched = is_match(left, right)
    return local_connected_components(
        len(labels), labels[left[matched]], labels[right[matched]]
    )[labels]


def _block_starts(batch: pa.RecordBatch) -> np.ndarray:
    block_ids = batch["block"].to_numpy()
    return np.flatnonzero(np.append(True, block_ids[1:] != block_ids[:-1]))


def _rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch block-sorted rows at block boundaries, with roughly one full block's load per batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        starts = _block_starts(combined)
        cumulative_load = np.append(0, np.cumsum(combined["load"].to_numpy()))[
            starts
        ].astype(np.int64)
        split_points = starts[np.diff(cumulative_load, prepend=-1) > 0].tolist()
        yield from (combined[start:end] for start, end in pairwise(split_points))
        pending = [combined[split_points[-1] :]]
    yield from pending


def _label_blocks(
    batch: pa.RecordBatch, matcher_factory: MatcherFactory
) -> pa.RecordBatch:
    """Label components by comparing each row with the later rows in its block, stopping once the block is connected."""
    ids, labels = np.unique(batch["id"].to_numpy(), return_inverse=True)
    starts = _block_starts(batch)
    is_match = matcher_factory(batch["payload"])
    sizes = np.diff(starts, append=len(batch))
    for offset in range(1, sizes.max()):
        active = (sizes > offset) & (
            np.minimum.reduceat(labels, starts) < np.maximum.reduceat(labels, starts)
        )
        if not active.any():
            break
        right_starts = starts[active] + offset
        counts = sizes[active] - offset
        labels = _merge_matching_labels(
            labels,
            is_match,
            np.repeat(right_starts - 1, counts),
            expand_ranges(right_starts, counts),
        )
    is_unlinked = labels != np.repeat(labels[starts], sizes)
    return pa.record_batch(
        {
            "group": batch["group"],
            "id": batch["id"],
            "label": ids[labels],
            "stray": is_unlinked,
        }
    )


def _link_across_blocks(
    unlinked: pa.Table, candidates: pa.Table, matcher_factory: MatcherFactory
) -> pa.Table:
    input_labels, payloads = (
        pa.concat_arrays(unlinked[name].chunks + candidates[name].chunks)
        for name in ("label", "payload")
    )
    ids, initial_labels = np.unique(input_labels.to_numpy(), return_inverse=True)
    labels = initial_labels
    is_match = matcher_factory(payloads)
    candidate_idx = np.arange(len(unlinked), len(input_labels))
    for row_idx in range(len(unlinked)):
        labels = _merge_matching_labels(
            labels, is_match, np.full_like(candidate_idx, row_idx), candidate_idx
        )
    label_changes = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return pa.table({"id": ids[label_changes[0]], "label": ids[label_changes[1]]})


def build_spanning_edges(
    members: DataFrame,
    load: Column,
    matcher_factory: MatcherFactory,
    scratch: ScratchDir,
) -> DataFrame:
    """Return edges that yield the same connected components as all similar pairs within the groups.

    ``members`` is a materialized table of ``group``, ``id``, ``centrality`` and ``payload``, and ``load`` is
    the fraction of a block that a member occupies. An oversized group is split into blocks, with its most
    central member (the hub) replicated to each, so a large set of near-duplicates is connected in linear time.
    Only rows not linked to the hub in their own block (flagged ``stray``) are compared with the other blocks.
    """
    hub = F.max(struct("centrality", "id"))["id"].alias("hub")
    groups = members.groupBy("group").agg(ceil(F.sum(load)).alias("blocks"), hub)
    oversized_groups = broadcast_if_few(scratch.table(groups.filter("blocks > 1")))

    hashed_block = array(pmod(xxhash64("id"), coalesce("blocks", lit(1))))
    block_ids = when(
        col("id") == col("hub"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(hashed_block)
    assigned = members.join(oversized_groups, "group", "left").select(
        *members.columns, explode(block_ids).alias("block")
    )
    sorted_members = (
        assigned.withColumns({"block": xxhash64("group", "block"), "load": load})
        .repartition(shuffle_width(members.sparkSession), "block")
        .sortWithinPartitions("block", desc("centrality"), desc("id"))
    )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _label_blocks(batch, matcher_factory)
            for batch in _rebatch_by_block(batches)
        )

    labels = scratch.table(
        sorted_members.mapInArrow(
            label_partition, "group long, id long, label long, stray boolean"
        )
    )
    edges = labels.select("id", "label")

    unresolved_groups = scratch.table(
        labels.filter("stray")
        .join(oversized_groups, "group")
        .select("group", "hub")
        .distinct()
    )
    if unresolved_groups.isEmpty():
        return edges
    unresolved_groups = broadcast_if_few(unresolved_groups)
    label = expr("min(IF(stray, label, hub)) AS label")
    current_labels = (
        labels.join(unresolved_groups, "group")
        .groupBy("group", "id", "stray")
        .agg(label)
    )
    unresolved_members = scratch.table(
        members.join(unresolved_groups, "group", "left_semi").join(
            current_labels, ["group", "id"]
        )
    )
    cross_block_edges = block_join(
        JoinSide(unresolved_members.filter("stray"), load),
        JoinSide(unresolved_members, load),
        lambda unlinked, candidates: _link_across_blocks(
            unlinked, candidates, matcher_factory
        ),
        "id long, label long",
        scratch,
    )
    return edges.union(cross_block_edges)

"""Passage-level deduplication of a corpus using sharded Aho-Corasick automata.

Scanning every document with every shard would be quadratic in corpus size. Instead, each word window
gets an anchor, its minimum n-gram hash, so identical windows share an anchor. The first document that
contains an anchor is its owner, and passages are sharded by owner. Each document segment is then routed
to the only shard that can match it, or skipped if its anchors are unique in the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lag,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bugsift.llm.phrase_automaton import PhraseAutomaton
from bugsift.llm.support.blocks import JoinSide, block_join
from bugsift.llm.support.ragged import lengths_to_offsets, slice_text_batches
from bugsift.llm.support.rows import (
    select_id_and_text,
    skew_aware_join,
    deduplicate_by_id,
)
from bugsift.llm.support.scratch import ScratchDir
from bugsift.llm.support.words import WordBatch, hash_ngrams, hash_strings
from bugsift.runtime import shuffle_width
from bugsift.sources.workspace import checkpoint

WINDOW_WORDS = 20
ANCHOR_FRACTION = 0.4
MAX_SEGMENT_WINDOWS = 4096
AUTOMATON_WORDS = 250_000
STREAM_WORDS = 1_000_000
MIN_STREAM_WORDS = 10_000


class RepeatedPassages(NamedTuple):
    """Repeated passages and all their occurrences, with zero-based word offsets.

    ``passages`` has ``first_doc``, ``first_start``, ``n_words``, ``occurrences`` and ``text``.
    ``occurrences`` has ``doc_id``, ``start``, ``n_words`` and its passage's ``first_doc`` and ``first_start``.
    """

    passages: DataFrame
    occurrences: DataFrame


def _compute_anchor_runs(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Group each document's consecutive windows into runs anchored on the same n-gram occurrence."""
    words = WordBatch.of(rows["text"])
    ngram_size = math.ceil(ANCHOR_FRACTION * width)
    ngram_hashes = hash_ngrams(hash_strings(words.words), ngram_size)
    windows = words.run_starts(width)
    count = max(0, len(words.words) - width + 1)
    min_hashes = reduce(
        np.minimum,
        (
            ngram_hashes[shift : shift + count]
            for shift in range(width - ngram_size + 1)
        ),
    )
    anchors = min_hashes[windows.values]
    is_run_start = np.ones(len(anchors) + 1, bool)
    is_run_start[1:-1] = (anchors[1:] != anchors[:-1]) | (
        ngram_hashes[windows.values[:-1]] == anchors[:-1]
    )
    is_run_start[windows.offsets] = True
    bounds = np.flatnonzero(is_run_start)
    doc_idx = np.searchsorted(windows.offsets, bounds[:-1], "right") - 1
    return pa.record_batch(
        {
            "anchor": anchors[bounds[:-1]].view(np.int64),
            "doc_id": rows["doc_id"].take(doc_idx),
            "start": (bounds[:-1] - windows.offsets[doc_idx]).astype(np.int32),
            "windows": np.diff(bounds).astype(np.int32),
        }
    )


def _route_anchor_runs(texts: DataFrame, width: int, scratch: ScratchDir) -> DataFrame:
    """Return each document's sorted ``runs`` of windows with a repeated anchor, tagged with the anchor's owner."""

    def compute_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _compute_anchor_runs(batch, width) for batch in slice_text_batches(batches)
        )

    with ScratchDir(texts.sparkSession) as local_scratch:
        runs = local_scratch.table(
            texts.mapInArrow(
                compute_anchor_runs, "anchor long, doc_id long, start int, windows int"
            )
        )
        anchors = runs.groupBy("anchor").agg(
            F.min("doc_id").alias("owner"), F.count("*").alias("copies")
        )
        repeated_runs = skew_aware_join(
            runs, local_scratch.table(anchors.filter("copies > 1")), "anchor"
        )
        sorted_runs = sort_array(collect_list(struct("start", "windows", "owner")))
        return scratch.table(
            repeated_runs.groupBy("doc_id").agg(sorted_runs.alias("runs"))
        )


def _fields(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    parent_idx = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return [
        parent_idx,
        *(field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()),
    ]


def _build_segments(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Merge adjacent runs with the same owner into bounded-length segments and extract their text."""
    doc_idx, starts, window_counts, owners = _fields(rows["runs"])
    keys = np.stack(
        [
            doc_idx,
            owners,
            starts // MAX_SEGMENT_WINDOWS,
            starts - lengths_to_offsets(window_counts)[:-1],
        ]
    )
    first_idx = np.flatnonzero(np.append(True, np.diff(keys).any(axis=0)))
    words = WordBatch.of(rows["text"])
    lengths = np.add.reduceat(window_counts, first_idx) + width - 1
    return pa.record_batch(
        {
            "owner": owners[first_idx],
            "doc_id": rows["doc_id"].take(doc_idx[first_idx]),
            "start": starts[first_idx],
            "n_words": lengths,
            "text": words.excerpts(
                words.offsets[doc_idx[first_idx]] + starts[first_idx], lengths
            ).joined(),
        }
    )


def _count_windows(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the count, first position and next word of each distinct window in a batch of sorted segments.

    ``follower`` is the next word's hash, or 0 unless every occurrence is followed by the same word.
    """
    words = WordBatch.of(rows["text"])
    hashes = hash_strings(words.words)
    windows = words.run_starts(width)
    segment_idx = np.repeat(np.arange(len(rows)), windows.lengths)
    keys = np.stack(
        [
            hash_ngrams(hashes, width).view(np.int64)[windows.values],
            rows["owner"].to_numpy()[segment_idx],
        ]
    )
    next_hashes = hashes.view(np.int64).take(windows.values + width, mode="clip")
    next_hashes[windows.offsets[1:] - 1] = 0

    order = np.lexsort(keys)
    bounds = np.flatnonzero(np.append(True, np.diff(keys[:, order]).any(axis=0)))
    first_idx = order[bounds]
    same_next_word = np.minimum.reduceat(
        next_hashes[order], bounds
    ) == np.maximum.reduceat(next_hashes[order], bounds)
    return pa.record_batch(
        {
            "window": keys[0, first_idx],
            "owner": keys[1, first_idx],
            "occurrences": np.diff(bounds, append=len(order)),
            "follower": next_hashes[first_idx] * same_next_word,
            "doc_id": rows["doc_id"].take(segment_idx[first_idx]),
            "start": rows["start"].take(segment_idx[first_idx]),
            "shift": (first_idx - windows.offsets[segment_idx[first_idx]]).astype(
                np.int32
            ),
        }
    )


def _find_repeated_windows(
    stretches: DataFrame, width: int, num_partitions: int
) -> DataFrame:
    """Return each repeated window's first position, count, and whether it always ``continues`` with the same word.

    Range partitioning by owner and position co-locates duplicates for partial aggregation but can split a hot owner.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_count_windows(batch, width) for batch in slice_text_batches(batches))

    sort_keys = "owner", "doc_id", "start"
    schema = "window long, owner long, occurrences long, follower long, doc_id long, start long, shift int"
    return (
        stretches.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(count_windows, schema)
        .groupBy("window", "owner")
        .agg(
            F.min(struct("doc_id", "start", "shift")).alias("first"),
            F.sum("occurrences").alias("occurrences"),
            expr("min(follower) = max(follower) AND min(follower) != 0").alias(
                "continues"
            ),
        )
        .filter("occurrences > 1")
        .select("first.*", "occurrences", "continues")
    )


def _merge_windows_into_passages(
    stretches: DataFrame, width: int, num_partitions: int
) -> DataFrame:
    """Merge repeated windows that always occur together, so a passage never occurs partially.

    A segment has rows only for the windows that first occur in it, so consecutive rows may not be adjacent windows.
    """
    window_spec = Window.partitionBy("doc_id", "start").orderBy("shift")
    is_adjacent = lag("shift").over(window_spec) == col("shift") - 1
    same_count = lag("occurrences").over(window_spec) == col("occurrences")
    is_passage_start = when(
        is_adjacent & lag("continues").over(window_spec) & same_count, 0
    ).otherwise(1)
    passage_spans = (
        _find_repeated_windows(stretches, width, num_partitions)
        .withColumn("opens", is_passage_start)
        .withColumn("passage", F.sum("opens").over(window_spec))
        .groupBy("doc_id", "start", "passage", "occurrences")
        .agg(F.min("shift").alias("shift"), (F.max("shift") + width).alias("end"))
    )
    return passage_spans.join(stretches, ["doc_id", "start"]).selectExpr(
        "owner",
        "doc_id AS first_doc",
        "start + shift AS first_start",
        "CAST(end - shift AS long) AS n_words",
        "occurrences",
        "substring_index(substring_index(text, ' ', end), ' ', shift - end) AS text",
    )


def _find_occurrences(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Build an automaton from one shard's passages and scan the shard's segments for matches."""
    automaton = PhraseAutomaton(passages["text"].combine_chunks())
    segment_idx, passage_idx, shift = automaton.locate(
        stretches["text"].combine_chunks()
    )
    positions = {
        "doc_id": stretches["doc_id"].take(segment_idx),
        "start": stretches["start"].to_numpy()[segment_idx] + shift,
    }
    return pa.table(
        positions
        | {
            name: passages[name].take(passage_idx)
            for name in ("n_words", "first_doc", "first_start")
        }
    )


def _compute_repeated_passages(
    texts: DataFrame, width: int, scratch: ScratchDir
) -> RepeatedPassages:
    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_segments(batch, width) for batch in slice_text_batches(batches))

    routed = texts.join(
        _route_anchor_runs(texts.filter("doc_id IS NOT NULL"), width, scratch), "doc_id"
    )
    schema = "owner long, doc_id long, start long, n_words long, text string"
    segments = scratch.table(routed.mapInArrow(build_segments, schema))
    total_words = segments.agg(F.sum("n_words")).first()[0] or 0
    num_partitions = shuffle_width(texts.sparkSession)
    passages = scratch.table(
        _merge_windows_into_passages(segments, width, num_partitions)
    )

    # Shards average half a block, so only those with a hot owner are split.
    block_words = min(
        STREAM_WORDS, max(MIN_STREAM_WORDS, 2 * total_words // num_partitions)
    )
    shard = pmod(xxhash64("owner"), lit(1 + 2 * total_words // block_words))
    occurrences = block_join(
        JoinSide(
            passages.withColumn("group", shard),
            col("n_words") / AUTOMATON_WORDS,
            ("first_doc", "first_start"),
        ),
        JoinSide(
            segments.withColumn("group", shard),
            col("n_words") / block_words,
            ("doc_id", "start"),
        ),
        _find_occurrences,
        "doc_id long, start long, n_words long, first_doc long, first_start long",
        scratch,
    )
    return RepeatedPassages(passages.drop("owner"), occurrences)


def find_repeated_passages(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> RepeatedPassages:
    """Find repeated passages of at least ``width`` words and their occurrences.

    Every repeated window of ``width`` words belongs to exactly one passage. Nulls, short texts and
    duplicate ids are handled as in ``remove_repeated_passages``.
    """
    texts = deduplicate_by_id(
        select_id_and_text(docs, id_column, text_column), "doc_id", "text"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        return RepeatedPassages(
            *map(checkpoint, _compute_repeated_passages(texts, width, scratch))
        )


def _remove_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    words, (doc_idx, starts, lengths) = WordBatch.of(rows["text"]), _fields(
        rows["spans"]
    )
    span_starts = words.offsets[doc_idx] + starts
    size = len(words.words) + 1
    keep_mask = (
        np.cumsum(
            np.bincount(span_starts, minlength=size)
            - np.bincount(span_starts + lengths, minlength=size)
        )[:-1]
        == 0
    )
    remaining = WordBatch(
        words.words.filter(keep_mask), lengths_to_offsets(keep_mask)[words.offsets]
    )
    counts = {"n_words": words.lengths, "n_removed": words.lengths - remaining.lengths}
    return pa.record_batch(
        {"doc_id": rows["doc_id"], **counts, "text": remaining.joined()}
    )


def remove_repeated_passages(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that duplicates an earlier window.

    Windows are ordered by document id, then start offset. Words are compared without normalization, and
    duplicates are detected on the original input. The result has ``doc_id``, ``n_words``, ``n_removed``
    and ``text``, the remaining words joined by single spaces.

    Null or blank text has no words and becomes an empty string. No words are removed from texts shorter
    than a window or rows with a null id. Rows are deduplicated by id, keeping the text that sorts last.
    Empty input returns no rows. Other columns are ignored.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, slice_text_batches(batches))

    texts = deduplicate_by_id(
        select_id_and_text(docs, id_column, text_column), "doc_id", "text"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        duplicates = _compute_repeated_passages(
            texts, width, scratch
        ).occurrences.filter("doc_id != first_doc OR start != first_start")
        spans = checkpoint(
            duplicates.groupBy("doc_id").agg(
                collect_list(struct("start", "n_words")).alias("spans")
            )
        )
    texts_with_spans = texts.join(spans, "doc_id", "left")
    return texts_with_spans.mapInArrow(
        remove_spans, "doc_id long, n_words long, n_removed long, text string"
    )

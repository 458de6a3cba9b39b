"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from bugsift.llm.bin_completion import solve_bin_packing
from bugsift.llm.support.ragged import RaggedArray, lengths_to_offsets, expand_ranges
from bugsift.llm.support.rows import Lookup, select_id_and_text
from bugsift.llm.support.sharing import share
from bugsift.llm.support.tokenizer import TokenEncoder
from bugsift.runtime import shuffle_width
from bugsift.sources.workspace import checkpoint

SEQUENCE_TOKENS = 1024
PIECES_PER_POOL = 50_000
MAX_SEARCH_STEPS = 150_000


def _split_token_batch(
    doc_ids: pa.Array, tokens: RaggedArray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-tokens.lengths // capacity)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    end = tokens.lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": RaggedArray(
                tokens.values, lengths_to_offsets(end - start)
            ).to_binary(),
        }
    )


def split_into_pieces(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split, and only the first piece may be shorter than
    ``capacity``. ``ids`` is binary: little-endian unsigned 32-bit integers.

    A null or empty text yields one piece containing only the end-of-text token. Every row is a separate
    document, even if its id is null or duplicated (e.g. after mixing). Other columns are ignored.
    """
    broadcast_encoder = share(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens in broadcast_encoder.value.encode_batches(batches):
            yield _split_token_batch(doc_ids, tokens, capacity)

    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "text", make_valid_utf8("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _pack_pool(pool: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Solve bin packing on a pool's length histogram, then assign each slot a piece of matching length."""
    pool = pool.sort_by([("length", "ascending"), ("number", "ascending")])
    bins = solve_bin_packing(
        np.bincount(pool["length"].to_numpy(), minlength=capacity + 1).tolist(),
        capacity,
        max_steps,
    )
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_counts = [len(items) for items in bins]
    row_ids = np.empty_like(slot_lengths)
    row_ids[np.argsort(slot_lengths, kind="stable")] = pool["number"].to_numpy()
    first_slot = np.repeat(lengths_to_offsets(slot_counts)[:-1], slot_counts)
    offsets = lengths_to_offsets(slot_lengths)[:-1]
    return pa.table(
        {
            "number": row_ids,
            "sequence_id": row_ids[first_slot],
            "offset": offsets - offsets[first_slot],
        }
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = PIECES_PER_POOL,
    max_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` (contiguous from 0) using bin completion.

    A full-length piece gets its own sequence. The other pieces' lengths are hash-partitioned into pools of
    about ``pool_pieces``, so each pool reflects the overall length distribution, however skewed. Each
    pool's search is limited to ``max_steps``. If it hits the limit, every piece is still placed and the
    result is no worse than best-fit decreasing.

    Duplicate rows are placed independently. Other columns are preserved, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Empty input returns no rows. Raises ``ValueError`` if any ``length``
    is not between 1 and ``capacity``.
    """
    row_id_column = f"number_{uuid.uuid4().hex}"
    length = col("length")
    indexed = checkpoint(
        pieces.withColumn(row_id_column, monotonically_increasing_id())
    )
    count_exprs = (
        count("*"),
        count_if(length.between(1, capacity)),
        count_if(length < capacity),
    )
    n_total, n_valid, n_partial = indexed.agg(*count_exprs).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces have no length between 1 and {capacity}"
        )

    n_pools = max(1, -(-n_partial // pool_pieces))
    pool_id = pmod(xxhash64(row_id_column), lit(n_pools)).alias("pool")
    assignments = (
        indexed.filter(length < capacity)
        .select(pool_id, col(row_id_column).alias("number"), length.cast("long"))
        .repartition(max(n_pools, shuffle_width(pieces.sparkSession)), "pool")
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity, max_steps),
            "number long, sequence_id long, offset long",
        )
    )
    lookup = Lookup(indexed, col(row_id_column), assignments)
    new_columns = {
        "sequence_id": coalesce(lookup["sequence_id"], row_id_column),
        "offset": coalesce(lookup["offset"], lit(0)),
    }
    return lookup.with_columns(new_columns).drop(row_id_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts", lit(b""), lambda acc, part: concat(acc, part["ids"])
    ).alias("ids")
    boundaries = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id").agg(parts).select("sequence_id", ids, *boundaries)
    )

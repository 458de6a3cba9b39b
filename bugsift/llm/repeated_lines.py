"""Deduplicate windows of consecutive lines across the corpus, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bugsift.llm.support.rows import Lookup, deduplicate_by_id

WINDOW_LINES = 3


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func``, evaluated once per row. Inlined in an array lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _window_starts(lines: Column, window_size: int) -> Column:
    """Return each window's start index, skipping all-blank windows because they are formatting, not content."""
    starts = _index_range(size(lines) - window_size + 1)
    return F.filter(
        starts,
        lambda start: exists(
            F.slice(lines, start + 1, window_size), lambda line: line.rlike(r"\S")
        ),
    )


def _hash_windows(lines: Column, window_size: int) -> Column:
    """Return each window's start and two independent 64-bit hashes; a single hash would collide in a very large corpus."""

    def hash_window(start: Column) -> Column:
        window = F.slice(lines, start + 1, window_size)
        hashes = xxhash64(window).alias("hash"), xxhash64(lit(1), window).alias("check")
        return struct(start.alias("start"), *hashes)

    return transform(_window_starts(lines, window_size), hash_window)


def _filter_duplicate_lines(
    lines: Column, first_starts: Column, window_size: int
) -> Column:
    """Drop the lines covered by any window that is not a first occurrence."""
    duplicate_starts = array_except(_window_starts(lines, window_size), first_starts)
    duplicate_positions = flatten(
        transform(
            duplicate_starts, lambda start: sequence(start, start + window_size - 1)
        )
    )
    return transform(
        array_except(_index_range(size(lines)), duplicate_positions),
        lambda position: lines[position],
    )


def remove_repeated_lines(
    docs: DataFrame,
    window_size: int = WINDOW_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``window_size`` consecutive lines that duplicates an earlier window.

    Windows are ordered by document id, then by position. They overlap and are computed on the original
    text. Lines are split on line feeds and compared exactly. Returns ``docs`` with the text rewritten,
    plus ``n_lines`` and ``n_removed``, which overwrite any existing columns with those names.

    An aggregation finds each window's first occurrence, so a document's remaining windows are duplicates.
    The window is never a join key, so very frequent windows are partially aggregated before the shuffle.

    A null text stays null and has zero lines. Texts with fewer than ``window_size`` lines and rows with a
    null id are unchanged. A text with all its lines removed becomes an empty string. Rows are deduplicated
    by id, keeping the greatest text. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    doc_id = col(id_column)
    text = col(text_column)
    lines = split(text, "\n")
    first_occurrences = (
        docs.filter(doc_id.isNotNull())
        .select(
            doc_id.alias("doc_id"),
            inline(
                _evaluate_once(
                    lines, lambda doc_lines: _hash_windows(doc_lines, window_size)
                )
            ),
        )
        .groupBy("hash", "check")
        .agg(F.min(struct("doc_id", "start")).alias("first"))
        .groupBy(col("first.doc_id").alias("doc_id"))
        .agg(collect_list("first.start").alias("starts"))
    )
    lookup = Lookup(docs, doc_id, first_occurrences)
    first_starts = coalesce(lookup["starts"], array())
    deduped_lines = when(doc_id.isNull(), lines).otherwise(
        _evaluate_once(
            lines,
            lambda doc_lines: _filter_duplicate_lines(
                doc_lines, first_starts, window_size
            ),
        )
    )
    n_lines = coalesce(array_size(lines), lit(0)).cast("long")
    docs_with_lines = lookup.with_columns(
        {text_column: when(text.isNotNull(), deduped_lines), "n_lines": n_lines}
    )
    n_removed = col("n_lines") - coalesce(array_size(text), lit(0))
    return docs_with_lines.withColumns(
        {text_column: array_join(text, "\n"), "n_removed": n_removed}
    )

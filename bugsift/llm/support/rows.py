"""Helpers for preparing input DataFrames and joining results back to them, regardless of extra columns."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct, to_json

from bugsift.operators.relational import fits_broadcast
from bugsift.operators.skew import find_hot_keys_from_counts, lookup_join, spread

BROADCAST_ROW_THRESHOLD = 1_000_000


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, with enough partitions to use all cores."""
    doc_id = col(id_column).cast("long")
    text = col(text_column).cast("string")
    return spread(docs.select(doc_id.alias("doc_id"), text.alias("text")))


def deduplicate_by_id(
    rows: DataFrame, id_column: str, content_column: str
) -> DataFrame:
    """Deduplicate by id, keeping the row with the maximum content value. All rows with a null id are kept.

    Ids are counted first, so content is shuffled only if there are duplicates.
    """
    row_id = col(id_column)
    rows_with_id = rows.filter(row_id.isNotNull())
    if rows_with_id.groupBy(row_id.alias("id")).count().filter("count > 1").isEmpty():
        return rows
    max_row = max_by(struct("*"), struct(content_column, to_json(struct("*"))))
    deduplicated = (
        rows_with_id.groupBy(row_id.alias("id"))
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    return deduplicated.union(rows.filter(row_id.isNull()))


def can_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROW_THRESHOLD and fits_broadcast(row_count)


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return df.hint("broadcast" if can_broadcast(df.count()) else "merge")


def skew_aware_join(
    rows: DataFrame, key_counts: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized table with one row per key and the key's frequency in ``copies``.

    A small table is broadcast in full. Otherwise, only the hot keys are broadcast and the rest are shuffled.
    """
    if can_broadcast(key_counts.count()):
        return rows.join(broadcast(key_counts), key, how)
    return lookup_join(
        rows, key_counts, key, find_hot_keys_from_counts(key_counts, key), how
    )


class Lookup:
    """A left join of input rows to a lookup table that avoids column name collisions.

    The first column of ``lookup_df`` must be unique and is joined against ``key``.
    """

    def __init__(
        self, rows: DataFrame, key: Column, lookup_df: DataFrame, hot: Sequence = ()
    ):
        self._key, self._found = (
            f"{name}_{uuid.uuid4().hex}" for name in ("key", "found")
        )
        packed = lookup_df.select(
            col(lookup_df.columns[0]).alias(self._key), struct("*").alias(self._found)
        )
        self._joined = lookup_join(
            rows.withColumn(self._key, key), packed, self._key, hot, "left"
        )

    def __getitem__(self, name: str) -> Column:
        """Return a column of the lookup table, which is null for unmatched rows."""
        return col(self._found)[name]

    def with_columns(self, columns: dict[str, Column]) -> DataFrame:
        """Return the input rows with ``columns`` added, replacing existing columns of the same name."""
        return self._joined.withColumns(columns).drop(self._key, self._found)

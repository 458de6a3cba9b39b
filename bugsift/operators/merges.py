"""Upserts into the label, summary and term-statistics tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, struct, when

from bugsift.functions.counting import total
from bugsift.operators.relational import (
    broadcast_if_small,
    deduplicate_latest,
    union_all,
)
from bugsift.operators.skew import find_hot_keys, lookup_join
from bugsift.operators.vocabulary import MIN_DOCUMENTS
from bugsift.sources.workspace import checkpoint

LABEL_VERSION = ("uploaded_at", "upload_id", "record_no")
LABEL_VALUES = ("classified", "issue_type", *LABEL_VERSION)
TERM_COUNTS = ("doc_count", "bug_count", "nug_count")


def upsert(
    stored: DataFrame,
    updates: DataFrame,
    key: str,
    resolve: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``updates``, which must be unique by ``key``, into a stored table.

    ``resolve`` takes the matched stored rows and the updates, and returns the replacement rows.
    The stored table is not shuffled when the update keys are small enough to broadcast.
    """
    updates = checkpoint(updates)
    has_key = col(key).isNotNull()
    hot_keys = find_hot_keys(stored, key)
    keys = broadcast_if_small(updates.select(key), updates.count())
    matched, unmatched = (
        lookup_join(stored.filter(has_key), keys, key, hot_keys, how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(stored.filter(~has_key)).unionByName(
        resolve(matched, updates)
    )


def init_label_table(labels: DataFrame) -> DataFrame:
    """Initialize the table for ``merge_labels`` with null version columns and ``action`` set to ``kept``."""
    types = {"uploaded_at": "timestamp", "upload_id": "bigint", "record_no": "bigint"}
    return labels.withColumns(
        {name: lit(None).cast(types[name]) for name in LABEL_VERSION}
    ).withColumn("action", lit("kept"))


def _resolve_labels(stored: DataFrame, updates: DataFrame) -> DataFrame:
    latest = max_by(struct(*LABEL_VALUES), struct(*LABEL_VERSION))
    action = when(bool_or(col("action") != "inserted"), "updated").otherwise("inserted")
    resolved = (
        union_all(stored, updates)
        .groupBy("issue_id")
        .agg(latest.alias("winner"), action.alias("action"))
    )
    return resolved.select("issue_id", "winner.*", "action")


def merge_labels(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest uploaded record for each issue, unless the stored row came from a later upload.

    Stored rows keep their upload version, and ``action`` is relative to the table before any upload,
    so the merge is idempotent and independent of the order in which uploads are applied.
    """
    updates = deduplicate_latest(
        records.select("issue_id", *LABEL_VALUES), ["issue_id"], LABEL_VERSION
    )
    return upsert(stored, updates, "issue_id", _resolve_labels)


def _resolve_summaries(stored: DataFrame, updates: DataFrame) -> DataFrame:
    all_equal = (count("summary") == count("*")) & (
        F.min("summary") == F.max("summary")
    )
    existing = stored.groupBy("issue_id").agg(
        count("*").alias("stored_rows"),
        when(all_equal, F.min("summary")).alias("stored_summary"),
    )
    action = (
        when(col("stored_rows").isNull(), "inserted")
        .when(col("stored_summary") == col("summary"), "unchanged")
        .otherwise("updated")
    )
    return updates.join(existing, "issue_id", "left").select(
        "issue_id", "summary", action.alias("action")
    )


def merge_summaries(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one summary per issue and record each row's merge result in ``action``."""
    return upsert(
        stored.withColumn("action", lit("kept")),
        updates,
        "issue_id",
        _resolve_summaries,
    )


def merge_term_statistics(
    stored: DataFrame, batch: DataFrame, min_df: int = MIN_DOCUMENTS
) -> DataFrame:
    """Add a batch's term counts to the stored counts, and flag terms that newly reach ``min_df`` documents."""
    combined = union_all(
        stored.select("term", *TERM_COUNTS, col("doc_count").alias("docs_before")),
        batch.select("term", *TERM_COUNTS),
    )
    merged = combined.groupBy("term").agg(
        *(total(name).alias(name) for name in (*TERM_COUNTS, "docs_before"))
    )
    old_count = col("docs_before")
    new_count = col("doc_count")
    return merged.select(
        "term",
        *TERM_COUNTS,
        when(old_count == 0, "inserted")
        .when(new_count > old_count, "updated")
        .otherwise("kept")
        .alias("action"),
        ((old_count < min_df) & (new_count >= min_df)).alias("newly_eligible"),
    )

"""Operators for building the labelled corpus.

The corpus is not deduplicated: an id with m label rows and n summary rows represents m * n
documents. To avoid materializing those pairs just to count them, each row has a ``copies``
count. All statistics use it as a weight, and rows are only expanded for row-level output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit

from bugsift.functions.issues import binarize_label, encode_label
from bugsift.functions.tokens import stem_summary
from bugsift.operators.relational import drop_incomplete, sum_per_key, union_all
from bugsift.operators.skew import lookup_join

AUDITED = "audited"
HAND = "hand"

OLD = "old"
COMPLETE = "complete"
CORPORA = (OLD, COMPLETE)

CORPUS_COLUMNS = ("issue_id", "origin", "classified", "summary")
HAND_COLUMNS = ("issue_id", "summary", "classified")


def count_copies(df: DataFrame, *columns: str) -> DataFrame:
    """Count the rows for each distinct combination of ``columns`` as ``copies``."""
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def max_labels_per_issue(labels: DataFrame) -> int:
    """Return the maximum number of label rows per issue, an upper bound on ``copies`` in the corpus."""
    label_counts = count_copies(labels.filter(col("issue_id").isNotNull()), "issue_id")
    return max(
        (row.copies for row in label_counts.orderBy(desc("copies")).take(1)), default=1
    )


def join_labels(
    labels: DataFrame,
    summaries: DataFrame,
    hot_ids: Sequence[str] = (),
    max_classes: int | None = None,
) -> DataFrame:
    """Inner join labels to summaries on ``issue_id``, dropping unmatched and null ids.

    Labels are pre-aggregated by id and class, so each summary matches at most one row per class.
    ``hot_ids`` are skewed ids with many summaries, which are joined without shuffling them.
    """
    counts = count_copies(labels, "issue_id", "classified")
    return lookup_join(
        summaries.select("issue_id", "summary"),
        counts,
        "issue_id",
        hot_ids,
        rows_per_key=max_classes,
    )


def build_corpus(
    labels: DataFrame,
    summaries: DataFrame,
    hand_labelled: DataFrame,
    hot_ids: Sequence[str] = (),
) -> DataFrame:
    """Union audited issues, binarized to bug or non-bug, with the complete hand-labelled rows, left unchanged."""
    binary_labels = labels.withColumn("classified", binarize_label(col("classified")))
    audited_df = join_labels(binary_labels, summaries, hot_ids, max_classes=2)
    hand_df = drop_incomplete(hand_labelled, HAND_COLUMNS).select(
        *HAND_COLUMNS, lit(1).cast("long").alias("copies")
    )
    corpus = union_all(
        audited_df.withColumn("origin", lit(AUDITED)),
        hand_df.withColumn("origin", lit(HAND)),
    )
    return corpus.select(*CORPUS_COLUMNS, "copies")


def explode_by_corpus(df: DataFrame, corpora: Sequence[str] = CORPORA) -> DataFrame:
    """Emit each row once per ``corpus`` it belongs to: ``old`` has the audited rows and ``complete`` has all rows."""
    if not corpora or not set(corpora) <= set(CORPORA):
        raise ValueError(f"expected some of the corpora {CORPORA}, got {corpora}")
    exploded = df.withColumn("corpus", explode(lit(list(corpora))))
    return exploded.filter((col("corpus") == COMPLETE) | (col("origin") == AUDITED))


def class_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``row_count`` of each class, weighted by ``copies``."""
    return df.groupBy(*by, "classified").agg(F.sum("copies").alias("row_count"))


def validate_class_counts(before: DataFrame, after: DataFrame) -> None:
    """Raise ``ValueError`` if the row count of any class differs between ``before`` and ``after``."""
    negated_counts = class_counts(before).withColumn("row_count", -col("row_count"))
    deltas = sum_per_key(union_all(negated_counts, class_counts(after)), ["classified"])
    mismatch = deltas.filter(col("row_count") != 0).first()
    if mismatch is not None:
        raise ValueError(
            f"the rows of class {mismatch.classified!r} changed by {mismatch.row_count}"
        )


def with_label(df: DataFrame) -> DataFrame:
    """Add a 0/1 ``label`` column encoding each row's class."""
    return df.withColumn("label", encode_label(col("classified")))


def stem_corpus(df: DataFrame) -> DataFrame:
    """Add the ``stems`` of each row's summary without a shuffle. Rows with no stems are kept."""
    return df.withColumn("stems", stem_summary(col("summary")))

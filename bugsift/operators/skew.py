"""Operators that balance tasks when the input has few splits or skewed keys.

Spark's adaptive skew handling only applies to partitions of hundreds of megabytes. Text processing is so
expensive per byte that much smaller partitions already cause stragglers, so hot keys are handled explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, lit

from bugsift.operators.relational import broadcast_if_small
from bugsift.runtime import shuffle_width

MAX_HOT_KEYS = 100
MIN_HOT_ROWS = 10_000


def spread(rows: DataFrame, splits_per_core: float = 0.5) -> DataFrame:
    """Repartition a scan across all cores if it has at most ``splits_per_core``; otherwise return it unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() <= splits_per_core * parallelism
        else rows
    )


def find_hot_keys(rows: DataFrame, key: str) -> list[str]:
    """Find keys frequent enough to fill a shuffle partition on their own, using a fixed-size top-k sketch.

    ``rows`` should be a direct file scan. Single-split inputs are skipped, as they are too small for skew to matter.
    """
    keys = rows.select(key).filter(col(key).isNotNull())
    if keys.rdd.getNumPartitions() <= 1:
        return []
    top_k, row_count = keys.agg(
        call_function("approx_top_k", col(key), lit(MAX_HOT_KEYS)), F.count("*")
    ).first()
    threshold = max(MIN_HOT_ROWS, row_count / shuffle_width(rows.sparkSession))
    return sorted(value for value, count in top_k if count >= threshold)


def find_hot_keys_from_counts(key_counts: DataFrame, key: str) -> list[str]:
    """Like ``find_hot_keys``, but for a pre-aggregated table with one row per key and its ``copies``."""
    frequent_keys = key_counts.filter(col("copies") >= MIN_HOT_ROWS).orderBy(
        desc("copies"), key
    )
    return sorted(
        row[key] for row in frequent_keys.limit(MAX_HOT_KEYS).select(key).collect()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: Sequence[str],
    how: str = "inner",
    rows_per_key: int | None = 1,
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most ``rows_per_key`` rows per key (None if unbounded).

    Rows with a hot or null join key are joined separately, broadcasting the matching lookup rows when
    small enough to avoid a shuffle. The choice of ``hot`` keys does not affect the result.
    """
    if not hot:
        return rows.join(lookup, key, how)
    is_hot = col(key).isin(list(hot))
    hot_lookup = broadcast_if_small(
        lookup.filter(is_hot), rows_per_key and rows_per_key * len(hot)
    )
    hot_joined = rows.filter(is_hot | col(key).isNull()).join(hot_lookup, key, how)
    return hot_joined.unionByName(rows.filter(~is_hot).join(lookup, key, how))

"""Ranking and running totals that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from bugsift.operators.expansion import number_copies
from bugsift.operators.relational import union_all
from bugsift.sources.workspace import checkpoint

Order = Sequence[Column | str]

# Up to this threshold, Spark applies a window group limit on the map side, before the shuffle.
MAP_SIDE_LIMIT = 1000
RANKING_SALTS = 64


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    For large limits, groups are first salted and limited per salt, so the final ranking processes
    at most ``RANKING_SALTS * limit`` rows per group.
    """

    def take_top_n(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= limit)

    if limit > MAP_SIDE_LIMIT:
        df = take_top_n(df, *by, pmod(xxhash64(*df.columns), lit(RANKING_SALTS)))
    return take_top_n(df, *by)


def top_n_copies_per_group(
    df: DataFrame, by: Sequence[str], order: Order, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Like ``top_n_per_group``, but expand each row by ``copies`` and rank every copy separately."""
    repeats = array_repeat(lit(0), least("copies", lit(limit)).cast("int"))
    expanded = df.withColumn("copies", explode(repeats)).drop("copies")
    return top_n_per_group(expanded, by, order, limit, rank_col)


def running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add cumulative sums that include the current row. ``totals`` maps each output column to its input column.

    Rows are range-partitioned, and each partition is offset by the sum of the preceding ones. Range
    boundaries are sampled, so the data is checkpointed to give both reads the same partitioning.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    input_cols = sorted(set(totals.values()))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*(F.sum(name).alias(name) for name in input_cols))
        .withColumns(
            {
                "_carried": lit(True),
                **{name: F.sum(name).over(preceding_window) for name in input_cols},
            }
        )
    )
    window = (
        Window.partitionBy(*by, "_range")
        .orderBy(asc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = union_all(partitioned, offsets).withColumns(
        {dst: F.sum(src).over(window) for dst, src in totals.items()}
    )
    return summed.filter(col("_carried").isNull()).drop("_range", "_carried")


def index_rows(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Expand rows by ``copies`` and assign a consecutive, 0-based ``row_index`` within each group."""
    cumulative = running_totals(df, order, {"_through": "copies"}, by)
    row_index = col("_through") - col("copies") + col("copy_no")
    return (
        number_copies(cumulative)
        .withColumn("row_index", row_index)
        .drop("_through", "copies", "copy_no")
    )

"""General-purpose relational operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

MAX_BROADCAST_ROWS = 5_000_000


def fits_broadcast(max_rows: int) -> bool:
    """Check whether a narrow table guaranteed to have at most ``max_rows`` rows is small enough to broadcast."""
    return max_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Hint a broadcast join if the guaranteed bound ``max_rows`` is small, else sort-merge. If None, Spark decides."""
    if max_rows is None:
        return rows
    return rows.hint("broadcast" if fits_broadcast(max_rows) else "merge")


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def drop_incomplete(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Blank strings do not count as null."""
    return rows.filter(
        reduce(
            lambda left, right: left & right,
            (col(name).isNotNull() for name in required),
        )
    )


def incomplete_rows(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the rows that ``drop_incomplete`` removes, listing their null required columns in ``missing``."""
    missing = concat_ws(",", *(when(col(name).isNull(), name) for name in required))
    return rows.withColumn("missing", missing).filter(col("missing") != "")


def deduplicate_latest(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest version per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def content_fingerprint(rows: DataFrame) -> str:
    """Compute an order-independent checksum of the rows, including duplicates."""
    return str(
        rows.agg(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20,0)"))).first()[0]
        or 0
    )


def with_overall_row(project_stats: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Tag per-project rows with scope ``project`` and add an overall row with scope ``all`` and project ``*``.

    ``agg_exprs`` are the aggregates that combine rows. Unlike a rollup, this reads partial aggregates
    rather than doubling the input, and emits the overall row even when the input is empty.
    """
    scopes = expr("inline(array(('project', project), ('all', '*' AS project)))").alias(
        "scope", "scope_project"
    )
    overall_placeholder = project_stats.sparkSession.sql(
        "SELECT 'all' AS scope, '*' AS scope_project"
    )
    scoped = union_all(project_stats.select("*", scopes), overall_placeholder)
    return scoped.groupBy("scope", col("scope_project").alias("project")).agg(
        *agg_exprs
    )


def table_shape(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per table with its row, column and distinct key counts."""
    return union_all(
        *(
            df.agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                lit(len(df.columns)).alias("column_count"),
                count_distinct(key).alias("distinct_ids"),
            )
            for name, df in tables.items()
        )
    )

"""Row expansion operators that distribute large explodes across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from bugsift.runtime import shuffle_width

CHUNK_ROWS = 10_000
MAX_LOCAL_COPIES = 16


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last``, inclusive. Requires ``first <= last``.

    Ranges are split into chunks, which are repartitioned across all tasks before being exploded.
    """
    chunk_start = col("_chunk_start")
    chunks = df.withColumn(
        "_chunk_start", explode(sequence(first, last, lit(CHUNK_ROWS)))
    )
    chunk_values = sequence(
        chunk_start, chunk_start + least(last - chunk_start, lit(CHUNK_ROWS - 1))
    )
    repartitioned = chunks.repartition(shuffle_width(df.sparkSession))
    return repartitioned.withColumn(output_col, explode(chunk_values)).drop(
        "_chunk_start"
    )


def number_copies(df: DataFrame, most_copies: int | None = None) -> DataFrame:
    """Repeat each row ``copies`` times and add a 0-based ``copy_no``.

    Rows with few copies are exploded without a shuffle. The rest are repartitioned first, since they may
    be concentrated in one partition, e.g. the summaries of an issue with many labels. This adds a second
    plan branch over ``df``, which is skipped if ``most_copies``, a guaranteed upper bound, rules out such rows.
    """
    first = lit(0).cast("long")
    last = col("copies") - 1
    exploded = df.withColumn("copy_no", explode(sequence(first, last)))
    if most_copies is not None and most_copies <= MAX_LOCAL_COPIES:
        return exploded
    has_few_copies = col("copies") <= MAX_LOCAL_COPIES
    return exploded.filter(has_few_copies).unionByName(
        explode_range(df.filter(~has_few_copies), first, last, "copy_no")
    )


def expand_copies(
    df: DataFrame, *columns: str | Column, most_copies: int | None = None
) -> DataFrame:
    """Repeat each row ``copies`` times, keeping ``columns`` (by default, all except ``copies``)."""
    return number_copies(
        df.select(*columns, "copies") if columns else df, most_copies
    ).drop("copies", "copy_no")

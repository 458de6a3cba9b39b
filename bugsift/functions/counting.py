"""Aggregates over deduplicated rows, where ``copies`` holds each row's occurrence count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def weighted_count_if(condition: Column) -> Column:
    """Count the rows that match a condition, weighted by ``copies``."""
    return total(when(condition, col("copies")))

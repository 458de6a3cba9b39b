"""Helpers for validating, sampling and normalizing embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, pmod, size, struct, xxhash64


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a finite, non-zero vector."""
    vector = col("vector")
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return vectors.filter(
        col("id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common vector dimension, preferring the larger on a tie, or 0 if there are no vectors."""
    counts = vectors.groupBy(size("vector").alias("length")).count()
    return counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0


def sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Sample up to roughly ``sample_size`` rows by id hash and return ``id`` and ``vector``, sorted by id."""
    num_buckets = max(1, -(-vectors.count() // max(sample_size, 1)))
    sample = vectors.filter(pmod(xxhash64("id", lit(seed)), lit(num_buckets)) == 0)
    return sample.select("id", "vector").toArrow().sort_by("id")


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors), dtype).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

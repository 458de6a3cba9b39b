"""Sparse feature vectors over a vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, SparkSession

COUNTS = "counts"
L1 = "l1"
FEATURES = (COUNTS, L1)


def _vectorizer(spark: SparkSession, terms: Sequence[str]) -> CountVectorizerModel:
    """Build a model like ``CountVectorizerModel.from_vocabulary``, but without one JVM call per term.

    MLlib requires at least one feature, so an empty vocabulary gets a placeholder that matches no stem.
    """
    vocabulary = spark._jvm.java.util.regex.Pattern.compile(" ").split(" ".join(terms))
    return CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    )


def count_vectors(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Add ``counts``, the term frequency vector of each document's ``stems``. Stems not in ``terms`` are ignored."""
    vectorizer = (
        _vectorizer(documents.sparkSession, terms)
        .setInputCol("stems")
        .setOutputCol(COUNTS)
    )
    # Clear MLlib's per-feature column metadata, which would otherwise be copied into every plan and file.
    return vectorizer.transform(documents).withMetadata(COUNTS, {})


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``l1``, the L1-normalized ``counts``, so that long and short summaries have equal weight."""
    return Normalizer(p=1.0, inputCol=COUNTS, outputCol=L1).transform(vectors)


def feature_vectors(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Add the ``counts`` and ``l1`` feature vectors."""
    return normalize_vectors(count_vectors(documents, terms))

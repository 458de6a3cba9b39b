"""Intermediate tables on shared storage that survive executor loss and are deleted when their operator finishes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bugsift.sources.paths import literal, locate
from bugsift.sources.workspace import session_checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends rather than on garbage collection, unless already configured."""
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


class ScratchDir:
    """Context manager for a uniquely named temporary directory.

    The directory is deleted on exit, so checkpoint any result that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{session_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._tables = 0

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        fs, path = locate(self._spark, self._folder)
        fs.delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating lineage and giving Spark its actual size."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with _shuffle_cleanup_enabled(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(literal(path))

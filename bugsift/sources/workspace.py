"""Checkpointing and caching for intermediate results that must survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def session_checkpoint_dir(spark: SparkSession) -> str:
    """Return this session's checkpoint directory under ``spark.checkpoint.dir``, setting it if needed.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if (
        configured_dir
        and posixpath.normpath(urlsplit(configured_dir).path or "/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bugsift-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the session's checkpoint directory."""
    return output_dir or f"{session_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and truncate its lineage."""
    session_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage.

    Spark shares one cache entry among identical plans. A tag column makes this plan unique, so exiting
    the block cannot unpersist data cached by another job in the same session.
    """
    tagged_df = rows.withColumn("_owner", lit(uuid.uuid4().hex[:12])).persist()
    try:
        yield tagged_df.drop("_owner")
    finally:
        tagged_df.unpersist()


@contextmanager
def cached_objects(objects: RDD) -> Iterator[RDD]:
    """Like ``cached``, for large Python objects, which tasks load faster from an RDD than from a column."""
    try:
        yield objects.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        objects.unpersist()

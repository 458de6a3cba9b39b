"""Helpers for reading stored tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bugsift.operators.relational import deduplicate_latest
from bugsift.sources.paths import exists, literal, locate
from bugsift.sources.store import Table
from bugsift.sources.tables import UNLIMITED_FILE_AGE, SCHEMAS, table_path

# Takes a session, a data directory and a table name, and returns a streaming DataFrame.
StreamSource = Callable[[SparkSession, str, str], DataFrame]

CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


class ChangedRows(NamedTuple):
    """The changelog of a streaming aggregation, stored as plain Parquet partitioned by micro-batch."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = [literal(self.path)] if exists(self.spark, self.path) else []
        changes = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(*paths)
        return deduplicate_latest(changes, self.keys, ["batch"]).drop("batch")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table in place as a file stream. A restart picks up newly added files.

    Existing files are split into about ``CATCH_UP_BATCHES`` micro-batches to limit reprocessing after a failure.
    """
    path = table_path(data_dir, name)
    fs, hadoop_path = locate(spark, path)
    files_per_batch = math.ceil(
        fs.getContentSummary(hadoop_path).getFileCount() / CATCH_UP_BATCHES
    )
    options = {
        "maxFilesPerTrigger": min(max(files_per_batch, 1), MAX_FILES_PER_BATCH),
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    # A file stream requires a directory or a glob. This glob matches only the table, even if it is a single file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(f"{literal(path[:-1])}[{path[-1]}]")
    )


def batch_name(batch_id: int) -> str:
    """Return the name under which a micro-batch is committed to a table."""
    return f"batch{batch_id}"


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query that checkpoints to ``progress`` under ``output_dir``.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped; otherwise it stops once caught up.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def start_batch_sink(
    stream: DataFrame,
    table: Table,
    output_dir: str,
    interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    lane: str = "",
) -> StreamingQuery:
    """Start a query that applies ``transform`` to each micro-batch and appends it to a table exactly once.

    Spark replays the last batch after an interruption. If it is already committed, it goes to a noop sink,
    because the query's state is saved only once the batch is fully consumed. Queries that write to the same
    table in turn each need a distinct ``lane``, which namespaces their checkpoints and batch names.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = lane + batch_name(batch_id)
        if table.holds(batch):
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(transform(batch_df), batch)

    query_dir = f"{output_dir}/{lane}" if lane else output_dir
    return start(stream.writeStream.foreachBatch(write_batch), query_dir, interval)


def start_aggregate(
    aggregate: DataFrame,
    table: ChangedRows,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stateful aggregation that writes the rows updated by each micro-batch.

    A batch replayed after an interruption writes duplicate rows, which readers deduplicate by key.
    """
    if Table(table.spark, table.path).exists():
        raise ValueError(
            f"{table.path} holds batches that are not in the stream's state; use a new output folder"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("append").parquet(f"{table.path}/batch={batch_id}")

    return start(
        aggregate.writeStream.outputMode("update").foreachBatch(write_batch),
        output_dir,
        interval,
    )

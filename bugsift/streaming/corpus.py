"""Streaming jobs that incrementally build the corpus and update its term frequencies."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, rand, sequence, when
from pyspark.sql.streaming import StreamingQuery

from bugsift.functions.issues import binarize_label
from bugsift.operators.corpus import stem_corpus
from bugsift.operators.skew import find_hot_keys
from bugsift.operators.vocabulary import MIN_DOCUMENTS, term_statistics
from bugsift.sources.store import Table
from bugsift.sources.tables import read_table
from bugsift.sources.workspace import resolve_output_dir
from bugsift.streaming.runner import (
    ChangedRows,
    StreamSource,
    start_aggregate,
    start_batch_sink,
    stream_table,
)

JOINED_TABLES = ("issue_labels", "issue_summaries")

JOIN_SALTS = 32


class JoinShard(NamedTuple):
    """The hot ids salted by one streaming join. The first shard also joins all ids not assigned to any shard."""

    hot_label_ids: list[str]
    hot_summary_ids: list[str]

    @property
    def ids(self) -> set[str]:
        return {*self.hot_label_ids, *self.hot_summary_ids}


def _salt_hot_ids(
    df: DataFrame,
    salt_col: str,
    hot_ids: Sequence[str],
    other_salt_col: str,
    other_hot_ids: Sequence[str],
) -> DataFrame:
    """Randomly salt this side's hot ids, and replicate rows matching the other side's hot ids across all salts."""
    issue_id = col("issue_id")
    salt = when(
        issue_id.isin(list(hot_ids)), (rand(0) * JOIN_SALTS).cast("int")
    ).otherwise(0)
    replica_salts = sequence(
        lit(0), when(issue_id.isin(list(other_hot_ids)), JOIN_SALTS - 1).otherwise(0)
    )
    return df.withColumn(salt_col, explode(array(salt))).withColumn(
        other_salt_col, explode(replica_salts)
    )


def pair_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the audited corpus table, which holds the label-summary pairs joined so far."""
    return Table(
        spark,
        f"{output_dir}/corpus",
        "issue_id string, classified string, summary string",
    )


def start_label_join(
    labels: DataFrame,
    summaries: DataFrame,
    output_dir: str,
    hot_label_ids: Sequence[str] = (),
    hot_summary_ids: Sequence[str] = (),
    interval: str | None = None,
    lane: str = "",
) -> StreamingQuery:
    """Join labels to summaries and append the matches to ``pair_table``, however far apart they arrive.

    Both sides stay in the join state indefinitely. Hot ids are salted to avoid skewed state partitions.
    The hot id lists must not change across restarts of the shard named by ``lane``.
    """
    labels = labels.select(
        "issue_id", binarize_label(col("classified")).alias("classified")
    )
    summaries = summaries.select("issue_id", "summary")
    pairs = _salt_hot_ids(
        labels, "label_salt", hot_label_ids, "summary_salt", hot_summary_ids
    ).join(
        _salt_hot_ids(
            summaries, "summary_salt", hot_summary_ids, "label_salt", hot_label_ids
        ),
        ["issue_id", "label_salt", "summary_salt"],
    )
    table = pair_table(labels.sparkSession, output_dir)
    return start_batch_sink(
        pairs.select("issue_id", "classified", "summary"),
        table,
        output_dir,
        interval,
        lane=lane,
    )


def _resolve_shards(
    spark: SparkSession, data_dir: str, output_dir: str
) -> list[JoinShard]:
    """Load the stored shards, adding one if a frequency sketch of the inputs finds hot ids that are not yet salted."""
    schema = "lane bigint, issue_labels array<string>, issue_summaries array<string>"
    table = Table(spark, f"{output_dir}/hot_ids", schema)
    shards = (
        [JoinShard(*row[1:]) for row in table.read().orderBy("lane").collect()]
        if table.exists()
        else []
    )
    salted_ids = [
        {issue_id for shard in shards for issue_id in shard[side]}
        for side in range(len(JOINED_TABLES))
    ]
    hot_ids = [
        set(find_hot_keys(read_table(spark, data_dir, name), "issue_id"))
        for name in JOINED_TABLES
    ]
    new_hot_ids = {
        issue_id
        for hot, salted in zip(hot_ids, salted_ids)
        for issue_id in hot - salted
    }
    if new_hot_ids or not shards:
        shard = JoinShard(
            *(
                sorted(new_hot_ids & (hot | salted))
                for hot, salted in zip(hot_ids, salted_ids)
            )
        )
        row = {"lane": len(shards), **dict(zip(JOINED_TABLES, shard))}
        table.append(spark.createDataFrame(pa.Table.from_pylist([row]), schema))
        shards.append(shard)
    return shards


def stream_join_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = stream_table,
) -> DataFrame:
    """Backfill the audited corpus by joining independent label and summary streams.

    Rows already in the join state cannot be re-salted, so ids that have become hot since the last run
    move to a new shard. Their pairs are deleted from the corpus once, then rebuilt by a salted query
    that replays only their rows from the first file onward. Earlier shards filter those ids out.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    issue_id = col("issue_id")
    table = pair_table(spark, target_dir)
    shards = _resolve_shards(spark, data_dir, target_dir)
    for index, shard in enumerate(shards[1:], 1):
        table.replace(
            table.read().filter(~issue_id.isin(sorted(shard.ids))), f"lane{index}"
        )
    for index, shard in enumerate(shards):
        moved_ids = {
            moved_id
            for later_shard in shards[index + 1 :]
            for moved_id in later_shard.ids
        }
        if index and shard.ids <= moved_ids:
            continue
        in_shard = (
            issue_id.isin(sorted(shard.ids - moved_ids))
            if index
            else ~issue_id.isin(sorted(moved_ids))
        )
        labels, summaries = (
            feed(spark, data_dir, name).filter(in_shard) for name in JOINED_TABLES
        )
        start_label_join(
            labels, summaries, target_dir, *shard, lane=f"lane{index}" if index else ""
        ).awaitTermination()
    return table.read()


def frequency_table(spark: SparkSession, output_dir: str) -> ChangedRows:
    """Return the table of document and total counts per stem. Rare stems are kept, as their counts may still grow."""
    schema = "term string, doc_count bigint, total_count bigint"
    return ChangedRows(spark, f"{output_dir}/term_frequencies", schema, ["term"])


def start_term_frequencies(
    summaries: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``frequency_table``, keeping running counts per stem in the state store."""
    table = frequency_table(summaries.sparkSession, output_dir)
    documents = stem_corpus(summaries).select("stems", lit(1).alias("copies"))
    return start_aggregate(term_statistics(documents), table, output_dir, interval)


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = stream_table,
) -> DataFrame:
    """Backfill term frequencies from the summary table and return those of stems in at least two summaries."""
    target_dir = resolve_output_dir(spark, output_dir)
    start_term_frequencies(
        feed(spark, data_dir, "issue_summaries"), target_dir
    ).awaitTermination()
    return (
        frequency_table(spark, target_dir)
        .read()
        .filter(col("doc_count") >= MIN_DOCUMENTS)
    )


JOBS = (stream_join_labels, stream_vocabulary)

"""Streaming jobs over hand-labelled data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from bugsift.models.naive_bayes import BayesModels
from bugsift.operators.corpus import HAND_COLUMNS, stem_corpus, with_label
from bugsift.operators.metrics import confusion_counts, with_ratios
from bugsift.operators.relational import drop_incomplete, incomplete_rows, sum_per_key
from bugsift.plans.design import AUDITED_BAYES
from bugsift.plans.inputs import with_project
from bugsift.plans.predictions import load_or_fit_classifier
from bugsift.plans.sheets import REJECTED_FILES
from bugsift.runtime import run_concurrently
from bugsift.sources.sheet_files import sheets_from_batch, watch_sheet_folder
from bugsift.sources.store import KeyedTable, Table
from bugsift.sources.uploads import Sheets, UploadedSheets
from bugsift.sources.workspace import cached, resolve_output_dir
from bugsift.streaming.runner import (
    StreamSource,
    batch_name,
    start,
    start_batch_sink,
    stream_table,
)


def class_count_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table counting complete hand-labelled records per project and class."""
    schema = "project string, classified string, row_count bigint"
    return KeyedTable(
        spark,
        f"{output_dir}/class_counts",
        schema,
        partial(sum_per_key, keys=["project", "classified"]),
    )


def confusion_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of the deployed classifier's running confusion matrix counts per project."""
    schema = "project string, tp bigint, tn bigint, fp bigint, fn bigint"
    return KeyedTable(
        spark,
        f"{output_dir}/confusion_counts",
        schema,
        partial(sum_per_key, keys=["project"]),
    )


def _ingest_batch(sheets: Sheets, batch_id: int, output_dir: str) -> None:
    spark = sheets.spark
    with cached(sheets.records("hand", balanced=True)) as records:
        valid_df = drop_incomplete(records, HAND_COLUMNS)
        counts_df = with_project(valid_df).select(
            "project", "classified", lit(1).cast("long").alias("row_count")
        )
        outputs = {
            class_count_table(spark, output_dir): counts_df,
            Table(spark, f"{output_dir}/hand_labelled"): valid_df,
            Table(spark, f"{output_dir}/incomplete_records"): incomplete_rows(
                records, HAND_COLUMNS
            ),
            Table(spark, f"{output_dir}/{REJECTED_FILES}"): sheets.rejected(),
        }
        run_concurrently(
            spark,
            lambda table: table.append(outputs[table], batch_name(batch_id)),
            outputs,
        )


def start_folder_ingestion(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that ingests hand-labelled CSV files as they arrive in ``input_dir``.

    Complete records are appended to ``hand_labelled`` and counted in ``class_count_table``. Incomplete
    records are quarantined in ``incomplete_records``, and invalid sheets are logged in ``rejected_files``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _ingest_batch(sheets_from_batch(batch_df, "hand"), batch_id, output_dir)

    return start(
        watch_sheet_folder(spark, input_dir).writeStream.foreachBatch(process_batch),
        output_dir,
        interval,
    )


def start_upload_ingestion(
    uploads: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Like ``start_folder_ingestion``, but for a stream of rows from the upload table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _ingest_batch(UploadedSheets(batch_df), batch_id, output_dir)

    return start(
        uploads.filter(col("kind") == "hand").writeStream.foreachBatch(process_batch),
        output_dir,
        interval,
    )


def start_model_monitoring(
    hand_labelled: DataFrame,
    classifier: BayesModels,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores complete hand-labelled rows as they arrive and updates ``confusion_table``."""
    table = confusion_table(hand_labelled.sparkSession, output_dir)

    def evaluate_batch(batch_df: DataFrame) -> DataFrame:
        return confusion_counts(
            classifier.score(stem_corpus(batch_df).drop("summary")), ["project"]
        )

    valid_df = with_label(with_project(drop_incomplete(hand_labelled, HAND_COLUMNS)))
    return start_batch_sink(
        valid_df.select("project", "label", "summary"),
        table,
        output_dir,
        interval,
        evaluate_batch,
    )


def stream_hand_label_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = stream_table,
) -> DataFrame:
    """Backfill hand-labelled record counts per project and class from the uploaded sheets."""
    target_dir = resolve_output_dir(spark, output_dir)
    start_upload_ingestion(
        feed(spark, data_dir, "csv_uploads"), target_dir
    ).awaitTermination()
    return class_count_table(spark, target_dir).read()


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = stream_table,
) -> DataFrame:
    """Backfill per-project metrics for a model trained on audited issues, evaluated against the hand labels.

    Declining metrics indicate that new issues have drifted from the training data.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    classifier = load_or_fit_classifier(spark, data_dir, AUDITED_BAYES, target_dir)
    hand_labelled = feed(spark, data_dir, "hand_labelled")
    start_model_monitoring(hand_labelled, classifier, target_dir).awaitTermination()
    return with_ratios(confusion_table(spark, target_dir).read())


JOBS = (stream_hand_label_files, stream_model_metrics)

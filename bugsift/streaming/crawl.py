"""Streaming jobs over the crawler log.

Log rows can arrive days late and must still be processed, so none of these queries uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from bugsift.functions.issues import is_valid_issue_id
from bugsift.functions.titles import extract_first_raw_title
from bugsift.models.naive_bayes import BayesModels
from bugsift.operators.corpus import stem_corpus
from bugsift.operators.pages import (
    FETCH_ORDER,
    is_http_ok,
    is_usable,
    issue_fetches,
    with_summary,
)
from bugsift.operators.relational import deduplicate_latest, sum_per_key
from bugsift.plans.design import CHOSEN_BAYES
from bugsift.plans.predictions import load_or_fit_classifier
from bugsift.sources.store import Table
from bugsift.sources.workspace import resolve_output_dir
from bugsift.streaming.runner import (
    ChangedRows,
    StreamSource,
    start_aggregate,
    start_batch_sink,
    stream_table,
)

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def summary_table(spark: SparkSession, output_dir: str) -> ChangedRows:
    """Return the table holding each issue's summary from its latest usable fetch."""
    schema = "issue_id string, fetch_id bigint, fetched_at timestamp, summary string"
    return ChangedRows(spark, f"{output_dir}/summaries", schema, ["issue_id"])


def outcome_table(spark: SparkSession, output_dir: str) -> ChangedRows:
    """Return the table of hourly fetch counts by outcome."""
    schema = "hour_start timestamp, ok_fetches bigint, empty_fetches bigint, error_fetches bigint, late_fetches bigint"
    return ChangedRows(spark, f"{output_dir}/fetch_outcomes", schema, ["hour_start"])


def prediction_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of classifier predictions, one per issue page fetch."""
    schema = "fetch_id bigint, issue_id string, score_bug double, score_nug double, prediction int"
    return Table(spark, f"{output_dir}/predictions", schema)


def _issue_titles(pages: DataFrame) -> DataFrame:
    fetches = issue_fetches(pages).filter(
        is_usable() & is_valid_issue_id(col("issue_id"))
    )
    return fetches.select(
        "issue_id",
        "fetch_id",
        "fetched_at",
        extract_first_raw_title(col("html")).alias("raw_title"),
    )


def start_page_summaries(
    pages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``summary_table``. Late rows are processed but never overwrite a newer fetch."""
    table = summary_table(pages.sparkSession, output_dir)
    latest_summaries = deduplicate_latest(
        with_summary(_issue_titles(pages)), ["issue_id"], FETCH_ORDER
    )
    return start_aggregate(latest_summaries, table, output_dir, interval)


def start_fetch_outcomes(
    pages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``outcome_table``. Its state holds the sums, plus fetch ids for deduplication."""
    outcome_conditions = {
        "ok_fetches": is_usable(),
        "empty_fetches": is_http_ok() & ~is_usable(),
        "error_fetches": ~is_http_ok(),
        "late_fetches": col("stored_at") > col("fetched_at") + expr(LATENESS_THRESHOLD),
    }
    fetches = pages.select(
        "fetch_id",
        window("fetched_at", "1 hour")["start"].alias("hour_start"),
        *(
            condition.cast("long").alias(name)
            for name, condition in outcome_conditions.items()
        ),
    )
    table = outcome_table(pages.sparkSession, output_dir)
    hourly_counts = sum_per_key(
        fetches.dropDuplicates(["fetch_id"]).drop("fetch_id"), ["hour_start"]
    )
    return start_aggregate(hourly_counts, table, output_dir, interval)


def start_page_classification(
    pages: DataFrame,
    classifier: BayesModels,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends a prediction to ``prediction_table`` for each new issue page fetch with a title."""
    table = prediction_table(pages.sparkSession, output_dir)

    def classify(titles: DataFrame) -> DataFrame:
        documents = stem_corpus(
            with_summary(titles.filter(col("raw_title").isNotNull()))
        )
        scored = classifier.score(documents.select("fetch_id", "issue_id", "stems"))
        return scored.select(
            "fetch_id", "issue_id", "score_bug", "score_nug", "prediction"
        )

    return start_batch_sink(
        _issue_titles(pages).dropDuplicates(["fetch_id"]),
        table,
        output_dir,
        interval,
        classify,
    )


def stream_page_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = stream_table,
) -> DataFrame:
    """Backfill each issue's latest summary from the crawler log."""
    target_dir = resolve_output_dir(spark, output_dir)
    start_page_summaries(
        feed(spark, data_dir, "issue_pages"), target_dir
    ).awaitTermination()
    return summary_table(spark, target_dir).read()


def stream_fetch_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = stream_table,
) -> DataFrame:
    """Backfill successful, empty, failed and late fetch counts per UTC hour from the crawler log."""
    target_dir = resolve_output_dir(spark, output_dir)
    start_fetch_outcomes(
        feed(spark, data_dir, "issue_pages"), target_dir
    ).awaitTermination()
    return outcome_table(spark, target_dir).read()


def stream_classify_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = stream_table,
) -> DataFrame:
    """Backfill predictions for the issue pages in the crawler log, using a saved naive Bayes model."""
    target_dir = resolve_output_dir(spark, output_dir)
    classifier = load_or_fit_classifier(spark, data_dir, CHOSEN_BAYES, target_dir)
    pages = feed(spark, data_dir, "issue_pages")
    start_page_classification(pages, classifier, target_dir).awaitTermination()
    return prediction_table(spark, target_dir).read()


JOBS = (stream_page_summaries, stream_fetch_outcomes, stream_classify_pages)

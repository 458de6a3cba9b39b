"""Input readers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bugsift.functions.issues import project_of
from bugsift.models.study import Study
from bugsift.operators.corpus import COMPLETE, build_corpus, stem_corpus, with_label
from bugsift.operators.pages import found_summaries, issue_id_range
from bugsift.operators.skew import find_hot_keys, spread
from bugsift.sources.tables import read_table
from bugsift.sources.uploads import Sheets, UploadedSheets

CORPUS_TABLES = ("issue_labels", "issue_summaries", "hand_labelled")


def read_audited_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct non-null ``issue_id`` values from the label table."""
    return (
        read_table(spark, data_dir, "issue_labels")
        .select("issue_id")
        .filter("issue_id IS NOT NULL")
        .distinct()
    )


def read_requested_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ranges to harvest and expand each into one row per issue number."""
    return issue_id_range(read_table(spark, data_dir, "issue_ranges"))


def read_new_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``issue_id`` and ``summary`` for each requested issue whose page yields a summary."""
    requested_ids = read_requested_issues(spark, data_dir).select("issue_id").distinct()
    return found_summaries(requested_ids, read_table(spark, data_dir, "issue_pages"))


def read_uploaded_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    """Read the CSV sheets from the upload table."""
    return UploadedSheets(read_table(spark, data_dir, "csv_uploads"))


def assemble_corpus(
    labels: DataFrame,
    summaries: DataFrame,
    hand_labelled: DataFrame,
    for_text_work: bool,
) -> DataFrame:
    """Build the corpus from its three source tables, with duplicate counts in ``copies``."""
    text_tables = (
        map(spread, (summaries, hand_labelled))
        if for_text_work
        else (summaries, hand_labelled)
    )
    return build_corpus(labels, *text_tables, find_hot_keys(summaries, "issue_id"))


def read_corpus(
    spark: SparkSession, data_dir: str, for_text_work: bool = False
) -> DataFrame:
    """Read the source tables in ``data_dir`` and build the corpus."""
    return assemble_corpus(
        *(read_table(spark, data_dir, name) for name in CORPUS_TABLES), for_text_work
    )


def sheet_corpus(sheets: Sheets) -> DataFrame:
    """Build the corpus from a batch of CSV sheets, with duplicate counts in ``copies``."""
    records = (
        sheets.records(kind, balanced=True) for kind in ("labels", "summaries", "hand")
    )
    return build_corpus(
        *records, find_hot_keys(sheets.records("summaries"), "issue_id")
    )


def with_project(df: DataFrame) -> DataFrame:
    """Add a ``project`` column derived from ``issue_id``."""
    return df.withColumn("project", project_of(col("issue_id")))


def read_stemmed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with ``project``, ``label`` and ``stems`` columns, for single-pass jobs."""
    return stem_corpus(
        with_label(with_project(read_corpus(spark, data_dir, for_text_work=True)))
    )


def open_study(
    spark: SparkSession,
    data_dir: str,
    corpora: Sequence[str] = (COMPLETE,),
    **options: object,
) -> Study:
    """Create a ``Study`` from the source tables, for jobs that make multiple passes over the documents."""
    return Study.of_corpus(
        read_corpus(spark, data_dir, for_text_work=True), corpora, **options
    )

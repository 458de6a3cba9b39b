"""Jobs that build, split and preview the labelled corpus."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size, when

from bugsift.operators import corpus as corpora
from bugsift.operators.expansion import expand_copies
from bugsift.operators.ordering import top_n_copies_per_group
from bugsift.operators.splits import split_corpora, split_rows, with_tuning_split
from bugsift.plans.inputs import read_corpus, sheet_corpus, read_uploaded_sheets
from bugsift.plans.sheets import write_rejected_files
from bugsift.sources.sheet_files import SheetFiles
from bugsift.sources.store import Table
from bugsift.sources.tables import read_table
from bugsift.sources.uploads import Sheets
from bugsift.sources.workspace import checkpoint, resolve_output_dir

PREVIEW_ROWS = {corpora.OLD: 20, corpora.COMPLETE: 10}


def _store_corpus(corpus: DataFrame, labels: DataFrame, output_dir: str) -> DataFrame:
    table = Table(corpus.sparkSession, f"{output_dir}/corpus")
    expanded = expand_copies(
        corpus,
        *corpora.CORPUS_COLUMNS,
        most_copies=corpora.max_labels_per_issue(labels),
    )
    return (
        table.replace(expanded, partition_by=["origin"])
        .read()
        .select(*corpora.CORPUS_COLUMNS)
    )


def build_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``corpus`` table: audited labels joined to their summaries, plus the hand-labelled rows.

    The table is partitioned by ``origin``. The old corpus is the ``audited`` partition and the complete
    corpus is the whole table.
    """
    labels = read_table(spark, data_dir, "issue_labels")
    return _store_corpus(
        read_corpus(spark, data_dir), labels, resolve_output_dir(spark, output_dir)
    )


def build_corpus_from_sheets(sheets: Sheets, output_dir: str) -> DataFrame:
    """Write the same table as ``build_corpus`` directly from sheets, recording invalid ones as rejected."""
    write_rejected_files(sheets, output_dir)
    return _store_corpus(sheet_corpus(sheets), sheets.records("labels"), output_dir)


def corpus_from_csv_folders(
    spark: SparkSession, folders: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Run ``build_corpus_from_sheets`` on CSV folders keyed by ``labels``, ``summaries`` and ``hand``."""
    return build_corpus_from_sheets(SheetFiles.at(spark, folders), output_dir)


def corpus_from_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the same table as ``build_corpus`` directly from the CSV files in the upload table."""
    return build_corpus_from_sheets(
        read_uploaded_sheets(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def preprocess_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every corpus row with its space-separated stems. Fails if the row count of any class changes."""
    corpus = read_corpus(spark, data_dir, for_text_work=True)
    stemmed = corpora.stem_corpus(corpus).select(
        "issue_id",
        "origin",
        "classified",
        array_join("stems", " ").alias("stems"),
        size("stems").alias("stem_count"),
        "copies",
    )
    stemmed = checkpoint(stemmed)
    corpora.validate_class_counts(corpus, stemmed)
    return expand_copies(stemmed)


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a train/test split, tuning split and fold in every corpus it belongs to.

    All three are derived from a hash of the issue id, so duplicates of an issue never leak across splits
    and adding data does not change existing assignments.
    """
    assigned = with_tuning_split(split_corpora(read_corpus(spark, data_dir)))
    max_copies = corpora.max_labels_per_issue(
        read_table(spark, data_dir, "issue_labels")
    )
    return expand_copies(
        assigned,
        "corpus",
        "issue_id",
        "side",
        "tuning_side",
        "fold",
        most_copies=max_copies,
    )


def random_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the summary table 80/20 by row. Suitable for tables with null or duplicate ids."""
    return split_rows(
        read_table(spark, data_dir, "issue_summaries").select("issue_id", "summary")
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's row count and proportion per corpus. Unexpected hand labels appear as separate classes."""
    counts = corpora.class_counts(
        corpora.explode_by_corpus(read_corpus(spark, data_dir)), ["corpus"]
    )
    return counts.withColumn(
        "share",
        col("row_count") / F.sum("row_count").over(Window.partitionBy("corpus")),
    )


def preview_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of each corpus by id, class and summary, with stems, to spot-check preprocessing."""
    df = corpora.explode_by_corpus(read_corpus(spark, data_dir)).drop("origin")
    sort_keys = ["issue_id", "classified", "summary"]
    top_rows = top_n_copies_per_group(
        df, ["corpus"], sort_keys, max(PREVIEW_ROWS.values()), "row_no"
    )
    limit = when(col("corpus") == corpora.OLD, PREVIEW_ROWS[corpora.OLD]).otherwise(
        PREVIEW_ROWS[corpora.COMPLETE]
    )
    preview = corpora.stem_corpus(top_rows.filter(col("row_no") <= limit))
    return preview.select(
        "corpus", "row_no", *sort_keys, array_join("stems", " ").alias("stems")
    )


JOBS = (
    build_corpus,
    corpus_from_csv_files,
    preprocess_corpus,
    split_corpus,
    random_split_rows,
    class_counts,
    preview_corpus,
)

"""Jobs that validate, load, merge and export CSV sheets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from bugsift.functions.counting import total
from bugsift.operators.corpus import count_copies
from bugsift.operators.merges import merge_labels, init_label_table
from bugsift.operators.ordering import index_rows
from bugsift.operators.relational import drop_incomplete, incomplete_rows, union_all
from bugsift.plans.inputs import read_uploaded_sheets
from bugsift.runtime import run_concurrently
from bugsift.sources.csv_files import read_summary_sheets, write_summary_sheets
from bugsift.sources.sheet_files import SheetFiles
from bugsift.sources.store import Table
from bugsift.sources.tables import read_table
from bugsift.sources.uploads import LAYOUTS, Sheets, record_shapes
from bugsift.sources.workspace import resolve_output_dir

REJECTED_FILES = "rejected_files"


def write_rejected_files(sheets: Sheets, output_dir: str) -> None:
    """Overwrite ``rejected_files`` with the list of sheets that are empty or have an invalid header."""
    Table(sheets.spark, f"{output_dir}/{REJECTED_FILES}").replace(sheets.rejected())


def _filter_new_sheets(table: Table, sheets: Sheets) -> Sheets:
    return (
        sheets.without(table.read().select("upload_id").distinct())
        if table.exists()
        else sheets
    )


def load_sheets(sheets: Sheets, output_dir: str) -> DataFrame:
    """Append new sheets to the table for their kind, or to ``rejected_files``, and return all loaded records.

    The load is idempotent: each table skips uploads it already contains, so an interrupted run is safe to retry.
    """

    def load_table(name: str) -> DataFrame:
        table = Table(sheets.spark, f"{output_dir}/{name}")
        pending = _filter_new_sheets(table, sheets)
        return table.append(
            pending.rejected()
            if name == REJECTED_FILES
            else pending.records(name, balanced=True)
        ).read()

    tables = run_concurrently(sheets.spark, load_table, [*LAYOUTS, REJECTED_FILES])
    records = union_all(
        *(df.withColumn("kind", lit(kind)) for kind, df in zip(LAYOUTS, tables))
    )
    return records.select(
        "upload_id",
        "kind",
        "row_index",
        "issue_id",
        "summary",
        "classified",
        "issue_type",
    )


def load_csv_folders(
    spark: SparkSession, folders: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Run ``load_sheets`` on CSV files. ``folders`` maps any of ``labels``, ``summaries`` and ``hand`` to a path."""
    return load_sheets(SheetFiles.at(spark, folders), output_dir)


def load_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each uploaded sheet exactly once into the ``labels``, ``summaries`` or ``hand`` table."""
    return load_sheets(
        read_uploaded_sheets(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def validate_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's validation status, with data quality counts for valid uploads.

    The counts cover records with too few or too many fields, and missing or duplicate ids.
    Loading tolerates these errors, so use this report to notify the uploader.
    """
    extra = col("extra_fields")
    has_id = col("issue_id").isNotNull()
    counts_by_id = (
        record_shapes(read_table(spark, data_dir, "csv_uploads"))
        .groupBy("upload_id", "verdict", "issue_id")
        .agg(
            count(extra).alias("records"),
            count_if(extra < 0).alias("short"),
            count_if(extra > 0).alias("long"),
        )
    )
    count_exprs = {
        "records": col("records"),
        "short_records": col("short"),
        "long_records": col("long"),
        "missing_ids": when(~has_id, col("records")),
        "repeated_ids": when(has_id, col("records") - 1),
    }
    is_valid = col("verdict") == "ok"
    return counts_by_id.groupBy("upload_id", "verdict").agg(
        *(when(is_valid, total(expr)).alias(name) for name, expr in count_exprs.items())
    )


def write_summary_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the summary table to ``sheets`` with a new contiguous row index, and read the files back.

    The index is ordered by id, then summary. CSV cannot distinguish empty strings from nulls, so both become null.
    """
    summaries = read_table(spark, data_dir, "issue_summaries").replace("", None)
    path = f"{resolve_output_dir(spark, output_dir)}/sheets"
    write_summary_sheets(
        index_rows(
            count_copies(summaries, "issue_id", "summary"), ["issue_id", "summary"]
        ),
        path,
    )
    return read_summary_sheets(spark, path)


def apply_label_sheets(labels: DataFrame, sheets: Sheets, output_dir: str) -> DataFrame:
    """Upsert label sheets into the ``labels`` table, initializing it from the given labels if it does not exist.

    Records missing an id or class are appended to ``rejected_records``, once per upload.
    """
    table, rejects = (
        Table(sheets.spark, f"{output_dir}/{name}")
        for name in ("labels", "rejected_records")
    )
    if not table.exists():
        table.replace(init_label_table(labels))
    required_cols = ("issue_id", "classified")
    rejects.append(
        incomplete_rows(
            _filter_new_sheets(rejects, sheets).records("labels"), required_cols
        )
    )
    merged = table.replace(
        merge_labels(
            table.read(), drop_incomplete(sheets.records("labels"), required_cols)
        )
    ).read()
    return merged.select("issue_id", "classified", "issue_type", "upload_id", "action")


def merge_label_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the auditors' uploads into the label table, keeping the latest record for each issue."""
    labels = read_table(spark, data_dir, "issue_labels")
    return apply_label_sheets(
        labels,
        read_uploaded_sheets(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


JOBS = (load_csv_uploads, validate_csv_uploads, write_summary_csv, merge_label_uploads)

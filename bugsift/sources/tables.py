"""Input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugsift.operators.relational import content_fingerprint
from bugsift.sources.paths import literal

SCHEMAS = {
    "issue_pages": "fetch_id bigint, url string, status int, html string, fetched_at timestamp, stored_at timestamp",
    "issue_labels": "issue_id string, classified string, issue_type string",
    "issue_summaries": "issue_id string, summary string, row_index string",
    "hand_labelled": "issue_id string, summary string, classified string, row_index string",
    "issue_ranges": "range_id bigint, project string, first_no bigint, end_no bigint",
    "csv_uploads": "upload_id bigint, kind string, file_name string, uploaded_at timestamp, content string",
}

# By default a file stream skips files a week older than the newest, but late-arriving files must be processed.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(literal(table_path(data_dir, name)))


def files_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a table's files do. Lists the files without reading their contents."""
    files_df = spark.read.format("binaryFile").load(
        literal(table_path(data_dir, name)), recursiveFileLookup=True
    )
    return content_fingerprint(files_df.drop("content"))

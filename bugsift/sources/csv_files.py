"""Read and write the CSV dialect used by the label and summary sheets.

Sheets have a header, escape quotes inside quoted fields by doubling them, treat backslashes as literals
and preserve leading and trailing whitespace. Empty fields are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, when

from bugsift.functions.issues import project_of
from bugsift.sources.paths import literal
from bugsift.sources.store import Table

DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV sheets. Without a schema, all columns are strings and take their names from the header.

    Multiline fields are enabled, so each file is read by one task. Pass ``multiLine=False`` to make files splittable.
    """
    read_options = {**DIALECT, "header": True, "multiLine": True, **options}
    return spark.read.options(**read_options).csv(paths, schema=schema)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Overwrite the CSV sheets at ``path`` and return the directory containing the new files."""
    writer = df.write.options(**DIALECT, header=True, emptyValue="", lineSep="\n")
    with Table(df.sparkSession, path).writing() as output_dir:
        writer.save(output_dir, format="csv", partitionBy=partition_by)
    return output_dir


def _sheet_layout(summaries: DataFrame, *extra_cols: str) -> DataFrame:
    return summaries.select("row_index", "issue_id", "summary", *extra_cols).toDF(
        "", "ID", "SUMMARY", *extra_cols
    )


def write_summary_sheets(summaries: DataFrame, path: str) -> str:
    """Write ``row_index``, ``issue_id`` and ``summary`` as CSV with the header ``,ID,SUMMARY``."""
    return write_csv(_sheet_layout(summaries), path)


def write_project_sheets(summaries: DataFrame, path: str) -> str:
    """Write summary sheets partitioned by project, with one file per Spark partition containing that project.

    If a malformed id yields a project that is not a safe directory name, its MD5 hash is used instead.
    """
    project = project_of(col("issue_id"))
    dir_name = when(project.rlike(r"\A\w{1,64}\z"), project).otherwise(
        concat(lit("odd-"), md5(project))
    )
    sort_cols = [
        "project",
        *(name for name in ("range_id", "row_index") if name in summaries.columns),
    ]
    sorted_df = summaries.withColumn("project", dir_name).sortWithinPartitions(
        *sort_cols
    )
    return write_csv(_sheet_layout(sorted_df, "project"), path, partition_by="project")


def read_summary_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read the most recently committed summary sheets at ``path``."""
    schema = "row_index bigint, issue_id string, summary string"
    folders = list(map(literal, Table(spark, path).folders()))
    return read_csv(spark, folders, schema, lineSep="\n", recursiveFileLookup=True)

"""Tests that compare jobs with their SQL equivalents, run in DuckDB on the sample tables."""

from datetime import UTC, datetime

import duckdb
import pytest

from bugsift.jobs import discover_jobs
from bugsift.plans import corpus_sql, features_sql, harvest_sql, labels_sql, text_sql
from bugsift.sources.tables import SCHEMAS, table_path
from bugsift.streaming import backfill_sql
from tests.support import assert_rows, submit_selected_jobs

JOBS = discover_jobs()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        text_sql,
        corpus_sql,
        features_sql,
        labels_sql,
        harvest_sql,
        backfill_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}


def run_statement(tables, job_name):
    """Run a job's SQL in DuckDB and return the column names and rows, with timestamps marked as UTC."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(table_path(tables.folder, table)).create_view(table)
        rows = conn.execute(STATEMENTS[job_name]).fetchall()
        columns = [column[0] for column in conn.description]
    return columns, [
        [
            cell.replace(tzinfo=UTC) if isinstance(cell, datetime) else cell
            for cell in row
        ]
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(request, spark, sample_tables):
    return submit_selected_jobs(
        request, lambda name: JOBS[name](spark, sample_tables.folder).toArrow()
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(results, sample_tables, name):
    expected_columns, expected_rows = run_statement(sample_tables, name)
    assert results[name].result().column_names == expected_columns
    assert_rows(results[name].result(), expected_rows)

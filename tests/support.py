"""Test helpers for writing small input tables and comparing job output with expected rows."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from bugsift.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


class Tables:
    """A directory of input tables. ``tables[name]`` returns a table's rows as tuples."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)

    @cache
    def __getitem__(self, name: str) -> list[tuple]:
        return to_tuples(pq.read_table(table_path(self.folder, name)))


def stored_tables(name: str) -> Tables:
    """Return the named sample dataset under ``TEST_DATA_DIR``."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Tables(os.path.join(root, name))


def arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows: Sequence[tuple]) -> Tables:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), table_path(str(folder), name)
        )
    return Tables(folder)


def _sort_key(row: tuple) -> tuple:
    rounded_values = [
        round(float(value), 7) for value in row if isinstance(value, (float, Decimal))
    ]
    return [
        (value is None, str(value))
        for value in row
        if not isinstance(value, (float, Decimal))
    ], rounded_values


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, (float, Decimal)) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that a result has exactly the expected rows, including duplicates, in any order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(to_tuples(table), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{table.column_names}: {left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_schema(actual: pa.Table, expected: str) -> None:
    """Assert that column names, types and order match a DDL string such as ``"term string, n bigint"``."""
    fields = from_arrow_schema(actual.schema)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in fields)
        == expected
    )


def max_partition_rows(rows: DataFrame) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def submit_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_job`` concurrently with the ``name`` parameter of each selected test in the module.

    On small tables, query planning dominates a job's runtime, so running sequentially would leave the cores idle.
    """
    cases = [
        item.callspec
        for item in request.session.items
        if item.path == request.path and hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_job, name)
            for case in cases
            if (name := case.params.get("name"))
        }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

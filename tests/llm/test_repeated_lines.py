"""Tests for line deduplication against a sequential reference implementation."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit

from bugsift.llm.repeated_lines import remove_repeated_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    colliding_columns_preserved,
    numbered,
    table,
    with_colliding_columns,
)
from tests.support import assert_rows

COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def remove_repeats_sequentially(rows: list[tuple], width: int = 3) -> list[tuple]:
    seen, cleaned_rows = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and re.search(r"\S", "".join(window), re.ASCII):
                removed_indices.update(range(start, start + width))
            seen.add(window)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        cleaned_rows.append(
            (
                doc_id,
                None if text is None else cleaned_text,
                len(lines),
                len(removed_indices),
            )
        )
    return cleaned_rows


@pytest.mark.parametrize("width", [1, 3])
def test_removes_duplicate_windows_after_first_occurrence(spark, width):
    rng = random.Random(width)
    lines = ["", " ", "a", "a\r", "A", "b", "ab", "é", "c d"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    long_text = "\n".join(f"line {index % 40_000}" for index in range(50_000))
    rows = numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            *texts,
            *["hot\nhot\nhot\nhot"] * 80,
            "ab\n\nc",
            "a\nb\nc",
            "\nab\nc",
            long_text,
        ]
    )
    cleaned_df = remove_repeated_lines(
        with_colliding_columns(table(spark, rows)).withColumn("n_lines", lit("old")),
        width,
    )
    assert_rows(cleaned_df.select(*COLUMNS), remove_repeats_sequentially(rows, width))
    assert colliding_columns_preserved(cleaned_df)


def test_handles_duplicate_and_null_ids(spark):
    text = "x\ny\nz"
    rows = [
        (None, text),
        (None, None),
        (1, text),
        (1, text),
        (2, "a"),
        (2, f"{text}\nend"),
    ]
    expected = [
        (None, text, 3, 0),
        (None, None, 0, 0),
        (1, text, 3, 0),
        (2, "end", 4, 3),
    ]
    assert_rows(remove_repeated_lines(table(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).isEmpty()


def test_physical_plan_has_no_python_operators(spark, capsys):
    remove_repeated_lines(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)

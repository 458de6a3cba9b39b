"""Helpers for building small test datasets. All text, pages and labels are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id",
    "key",
    "group",
    "start",
    "hash",
    "count",
    "copies",
    "label",
    "digest",
    "first",
    "row",
    "length",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "\n\n\n\n",
    "naïve\xa0\u2003 漢字 🙂",
    "nul\x00 it's  two",
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [float("nan")] * 16,
    [float("-inf")] + [1.0] * 15,
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def colliding_columns_preserved(df: DataFrame, *excluded_columns: str) -> bool:
    names = [name for name in COLLIDING_COLUMNS if name not in excluded_columns]
    return df.select(*names).distinct().collect() == [("mine",) * len(names)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], edit_count: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), edit_count):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return edited_words


def numbered(values: Sequence, seed: int = 0) -> list[tuple]:
    """Assign each value a unique random ID, including negative IDs and IDs that exceed 32 bits."""
    ids = random.Random(seed).sample(
        range(-len(values), 3 * len(values) + 1), len(values)
    )
    return [
        (row_id << 33 if row_id % 7 == 1 else row_id, value)
        for row_id, value in zip(ids, values)
    ]


def float_lists(matrix: np.ndarray) -> list[list[float]]:
    return matrix.astype(np.float32).tolist()


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    members = {node_id: {node_id} for node_id in ids}
    for left, right in edges:
        if members[left] is not members[right]:
            merged = members[left] | members[right]
            members.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in members.items()}

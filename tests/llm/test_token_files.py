"""Tests for Simple-8b encoding and token file round trips."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from bugsift.llm import simple8b
from bugsift.llm.support.ragged import RaggedArray
from bugsift.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_words,
    numbered,
    table,
    with_colliding_columns,
)

runs = st.lists(
    st.tuples(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        st.integers(1, 300),
    )
)


def expand_runs(value_runs: list[tuple[int, int]]) -> np.ndarray:
    return np.array(
        [value for value, count in value_runs for _ in range(count)], np.uint32
    )


def pack_sequentially(values: list[int]) -> list[int]:
    words = []
    while values:
        layouts = enumerate(
            zip(simple8b.VALUES_PER_WORD.tolist(), simple8b.BITS_PER_VALUE.tolist())
        )
        selector, count, bits = next(
            (s, n, b)
            for s, (n, b) in layouts
            if n <= len(values) and max(values[:n]) < 2**b
        )
        words.append(
            selector << 60
            | sum(value << slot * bits for slot, value in enumerate(values[:count]))
        )
        values = values[count:]
    return words


@settings(deadline=None, database=None)
@given(runs, runs)
def test_packed_words_match_sequential_greedy_encoder(first_runs, second_runs):
    blocks = [expand_runs(first_runs), expand_runs(second_runs)]
    words = simple8b.pack(
        RaggedArray(np.concatenate(blocks), np.cumsum([0, *map(len, blocks)]))
    )
    assert words.to_lists().to_pylist() == [
        pack_sequentially(block.tolist()) for block in blocks
    ]


@settings(deadline=None, database=None)
@given(runs)
def test_encode_decode_round_trip(value_runs):
    ids = expand_runs(
        [
            *value_runs,
            (simple8b.ESCAPE_THRESHOLD - 1, 1),
            (simple8b.ESCAPE_THRESHOLD, 250),
            (2**32 - 1, 1),
            (0, 1),
        ]
    )
    assert np.array_equal(simple8b.decode(simple8b.encode(ids), len(ids)), ids)


def test_escaping_rare_large_ids_reduces_encoded_size():
    ids = np.tile(np.array([1, 2, 1, 2, 1, 2, 1, 2, 1, 50_000], np.uint32), 100)
    assert len(simple8b.encode(ids).values) < 0.5 * len(pack_sequentially(ids.tolist()))


def test_files_contain_all_rows_in_id_order(spark, tmp_path, encoder, plain_ids):
    rng = random.Random(0)
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *(
                " ".join(random_words(rng, count))
                for count in (*range(0, 900, 40), 250_000)
            ),
        ]
    )
    rows += [rows[0], rows[9], (rows[9][0], "another text"), (None, "no id")]
    output_dir = tmp_path / "run [1]"
    manifest = write_token_files(
        with_colliding_columns(table(spark, rows)), str(output_dir), encoder, files=4
    ).collect()

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids = [plain_ids(text) for _, text in rows]
    expected = zip(
        (row[0] for row in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == list(expected)
    file_sizes = {file.name: file.stat().st_size for file in output_dir.glob("*.s8b")}
    assert {row.file: row.bytes for row in manifest} == file_sizes and len(
        file_sizes
    ) == 4


def test_token_file_supports_range_reads_and_detects_truncation(
    spark, tmp_path, encoder, plain_ids
):
    text = " ".join(random_words(random.Random(0), 2000))
    (entry,) = write_token_files(
        table(spark, [(1, text)]), str(tmp_path), encoder
    ).collect()
    data = (tmp_path / entry.file).read_bytes()
    ids = plain_ids(text)
    for start, end in [(0, 1), (1023, 1025), (1024, 2048), (3000, len(ids)), (5, 5)]:
        assert (
            TokenFile(pa.BufferReader(data)).ids(start, end).tolist() == ids[start:end]
        )
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(data[:-3]))


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path, encoder):
    assert write_token_files(table(spark, []), str(tmp_path), encoder).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(table(spark, [(1, "text")]), str(tmp_path), encoder)
    assert not list(tmp_path.glob("*.s8b"))

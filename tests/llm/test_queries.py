"""Tests for queries on the sample tables against reference SQL, the tokenizer, brute force and held-out labels."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql import Row

from bugsift.llm import queries, queries_sql
from bugsift.llm.bin_completion import best_fit_decreasing
from bugsift.sources.tables import table_path
from tests.llm.test_mixing import assert_valid_mix
from tests.llm.test_neighbours import recall_of
from tests.support import assert_rows, assert_schema, submit_selected_jobs

LEADING_COLUMNS = {
    "token_files": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "neighbour_search": "query_id bigint, rank int, vec_id bigint, score double",
    "near_dedup": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "packed_sequences": (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    "warc_archives": (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    ),
    "passage_dedup": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "embedding_dedup": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "line_dedup": "doc_id bigint, n_lines bigint, n_removed bigint, text string",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def results(request, spark, sample_tables):
    return submit_selected_jobs(
        request,
        lambda name: getattr(queries, name)(spark, sample_tables.folder).toArrow(),
    )


@pytest.fixture
def leading(results, name):
    columns = results[name].result().select(range(LEADING_COLUMNS[name].count(",") + 1))
    assert_schema(columns, LEADING_COLUMNS[name])
    return columns


@pytest.fixture
def rows(results, leading, name):
    return [Row(**row) for row in results[name].result().to_pylist()]


@pytest.fixture(scope="module")
def token_ids(sample_tables, plain_ids):
    return {
        doc_id: plain_ids(text)
        for doc_id, text, *_ in sorted(sample_tables["documents"])
    }


@pytest.mark.parametrize(
    "name", [name for name in LEADING_COLUMNS if hasattr(queries_sql, name.upper())]
)
def test_query_matches_sql(leading, sample_tables, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "embeddings"):
            connection.read_parquet(
                table_path(sample_tables.folder, table_name)
            ).create_view(table_name)
        assert_rows(
            leading, connection.execute(getattr(queries_sql, name.upper())).fetchall()
        )
        assert [column[0] for column in connection.description] == leading.column_names


@pytest.mark.parametrize("name", ["token_files"])
def test_token_files_match_tokenizer_output(leading, token_ids):
    lengths = list(map(len, token_ids.values()))
    assert_rows(
        leading,
        zip(
            token_ids,
            accumulate(lengths, initial=0),
            lengths,
            map(checksum, token_ids.values()),
        ),
    )


@pytest.mark.parametrize("name", ["packed_sequences"])
def test_packing_is_complete_contiguous_and_no_worse_than_best_fit(rows, token_ids):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) == sum(map(len, token_ids.values()))
    assert len(sequence_lengths) <= len(
        best_fit_decreasing(np.bincount([row.length for row in rows]).tolist(), 1024)
    )


@pytest.mark.parametrize("name", ["neighbour_search"])
def test_neighbour_search_recall_is_at_least_90_percent(rows, sample_tables):
    vectors = {row[0]: row[1] for row in sample_tables["embeddings"]}
    assert (
        recall_of(rows, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
        >= 0.9
    )


@pytest.mark.parametrize("name", ["source_mix"])
def test_source_mix_meets_targets(rows, sample_tables):
    assert sorted(row.doc_id for row in rows) == sorted(
        row[0] for row in sample_tables["documents"]
    )
    assert_valid_mix(rows)


@pytest.mark.parametrize("name", ["toxicity_scores"])
def test_held_out_toxicity_predictions_have_high_recall_and_few_false_positives(
    rows, sample_tables
):
    labels = {row[0]: row[2] for row in sample_tables["labels"]}
    predictions_by_label = defaultdict(list)
    assert len(rows) == len(sample_tables["documents"])
    for row in rows:
        assert (row.held_out, row.predicted) == (
            zlib.crc32(str(row.doc_id).encode()) % 3 == 1,
            row.score >= 0.7,
        )
        if row.held_out:
            predictions_by_label[labels.get(row.doc_id)].append(row.predicted)
    assert (
        np.mean(predictions_by_label[1]) >= 0.8
        and np.mean(predictions_by_label[0]) <= 0.02
    )

"""Tests for the helpers shared across operators."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations, pairwise, product
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from bugsift.llm.support import tokenizer
from bugsift.llm.support.blocks import JoinSide, block_join
from bugsift.llm.support.components import (
    connected_components,
    local_connected_components,
)
from bugsift.llm.support.files import new_file
from bugsift.llm.support.linking import build_spanning_edges
from bugsift.llm.support.rows import deduplicate_by_id
from bugsift.llm.support.scratch import SHUFFLE_CLEANUP, ScratchDir
from bugsift.llm.support.tokenizer import TokenEncoder
from bugsift.llm.support.words import WordBatch
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    components,
    table,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000.<1é漢🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    " the",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def used_encoder():
    return TokenEncoder()


@settings(max_examples=300, deadline=None, database=None)
@given(texts=tricky_texts)
def test_cached_word_encoding_matches_full_text_encoding(
    used_encoder, plain_ids, texts
):
    assert used_encoder.encode(
        pa.array(texts, pa.string())
    ).to_lists().to_pylist() == list(map(plain_ids, texts))


def test_full_word_cache_stops_growing_and_encodes_correctly(monkeypatch, plain_ids):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 3)
    encoder = TokenEncoder()
    for text in ("a b c d", "d c e f", "g a e"):
        assert encoder.encode(pa.array([text])).values.tolist() == plain_ids(text)
    assert len(encoder._memory.words) == 4


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference_tokenizer = Tokenizer.from_file(path)
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        TokenEncoder(path, end_id=7)
        .encode(pa.array(EDGE_CASE_TEXTS))
        .to_lists()
        .to_pylist()
        == expected
    )


@settings(deadline=None, database=None)
@given(texts=tricky_texts)
def test_words_split_on_ascii_whitespace_only(texts):
    assert WordBatch.of(pa.array(texts, pa.string())).joined().to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]


def test_deduplicate_by_id_keeps_max_content_and_all_null_id_rows(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (None, "x"),
        (None, "x"),
    ]
    deduped_df = deduplicate_by_id(
        with_colliding_columns(table(spark, rows)), "doc_id", "text"
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "b"), (2, None), (None, "x"), (None, "x")],
    )


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_huge):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    expected = components(range(400), edges)
    assert local_connected_components(400, *np.array(edges).T).tolist() == list(
        expected.values()
    )
    with ScratchDir(spark) as scratch:
        components_df = connected_components(
            table(spark, edges * 2, "a long, b long"), scratch
        )
        assert_rows(
            components_df,
            [(node, root) for node, root in expected.items() if node != root],
        )


def test_block_join_bounds_block_size_and_emits_each_pair_once(spark):
    left = [("hot", row_id) for row_id in range(60)] + [("cold", 60), ("left only", 61)]
    right = [("hot", row_id) for row_id in range(40)] + [
        ("cold", 40),
        ("right only", 41),
    ]

    def cross_join(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        id_pairs = product(left_block["id"].to_pylist(), right_block["id"].to_pylist())
        return pa.Table.from_pylist(
            [
                {"a": a, "b": b, "size": max(len(left_block), len(right_block))}
                for a, b in id_pairs
            ]
        )

    sides = (
        JoinSide(table(spark, rows, "group string, id long"), lit(0.1))
        for rows in (left, right)
    )
    with ScratchDir(spark) as scratch:
        joined_rows = block_join(
            *sides, cross_join, "a long, b long, size long", scratch
        ).collect()
    assert Counter(row[:2] for row in joined_rows) == Counter(
        (a, b) for (g, a), (h, b) in product(left, right) if g == h
    )
    assert max(row.size for row in joined_rows) <= 20


def test_spanning_edges_preserve_components_when_blocks_span_arrow_batches(spark):
    rng = random.Random(2)
    positions = [rng.randrange(1200) for _ in range(400)]
    groups = [
        range(150),
        *(rng.sample(range(400), rng.randint(1, 12)) for _ in range(150)),
    ]
    members = [
        (group, node, node % 3, positions[node])
        for group, ids in enumerate(groups)
        for node in ids
    ]

    def make_similarity_predicate(payloads: pa.Array):
        return (
            lambda left, right: abs(
                payloads.to_numpy()[left] - payloads.to_numpy()[right]
            )
            <= 5
        )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        with ScratchDir(spark) as scratch:
            members_df = table(
                spark, members, "group long, id long, centrality long, payload long"
            )
            edges = build_spanning_edges(
                members_df, lit(1 / 32), make_similarity_predicate, scratch
            ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    similar_pairs = [
        (a, b)
        for ids in groups
        for a, b in combinations(ids, 2)
        if abs(positions[a] - positions[b]) <= 5
    ]
    assert components(range(400), edges) == components(range(400), similar_pairs)


def test_scratch_dir_removes_only_its_own_tables_and_restores_session_config(spark):
    with ScratchDir(spark) as outer_scratch:
        outer_df = outer_scratch.table(spark.range(3))
        with ScratchDir(spark) as inner_scratch:
            files = [
                Path(urlsplit(uri).path)
                for uri in inner_scratch.table(spark.range(3)).inputFiles()
            ]
            assert files and all(file.exists() for file in files)
        assert not any(file.exists() for file in files) and outer_df.count() == 3
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None


def test_new_file_commits_only_on_success(tmp_path):
    path = tmp_path / "a b%20[c]" / "data"
    with pytest.raises(OSError), new_file(f"file:{path}") as stream:
        stream.write(b"half")
        raise OSError("the executor is lost")
    assert not path.exists()
    for _ in range(2):
        with new_file(f"file:{path}") as stream:
            stream.write(b"whole")
    assert path.read_bytes() == b"whole"

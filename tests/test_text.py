"""Tests for text cleaning, tokenization, stemming and title extraction, using fixed cases and random text."""

import random

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import array_remove, col, split, struct

from bugsift.functions.porter import stem
from bugsift.functions.text import CLEANING_STEPS, clean_text, strip_bracketed
from bugsift.functions.titles import (
    decode_entities,
    extract_first_raw_title,
    extract_raw_titles,
    extract_title_summary,
)
from bugsift.functions.tokens import STOP_WORDS, stem_words, stem_summary, tokenize
from tests.brute_force import text as brute_force
from tests.support import settings

STEMS = """
    caresses caress, ponies poni, ties ti, cats cat, feed feed, agreed agre, plastered plaster, bled bled,
    motoring motor, sing sing, conflated conflat, troubled troubl, sized size, hopping hop, falling fall,
    hissing hiss, filing file, happy happi, sky sky, relational relat, rational ration, connections connect,
    generalizations gener, oscillators oscil, agreement agreement, possibly possibli, analogy analogi,
    always alwai, using us, controll control, roll roll, cease ceas, rate rate, adoption adopt, is i, cafés café
"""


@pytest.fixture
def column(spark):
    return col("text")


def evaluate(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression).collect()]


def random_texts(count):
    fragments = [
        *"[]\"'-.,/\\+<>_ \t\n\r\v\f\xa0\x85 7",
        "asf",
        "ASF ",
        " jira",
        "The",
        "it's",
        "crashes",
        "É",
        "🔥",
        "42",
    ]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


def test_clean_text_returns_expected_output(spark, column):
    cases = {
        "[UI] Crash in v2 [win] on save": " on save",
        'Can\'t open "my-file"': "can t open my file",
        "log4j >= 1.2": "log j > ",
        "x [a\nb] y": "x y",
        "Slow - ASF JIRA": "slow ",
        "ASF, JIRA": "asf jira",
        "123": " ",
        "": "",
        None: None,
    }
    assert evaluate(spark, cases, clean_text(column)) == list(cases.values())


def test_fused_cleaning_matches_sequential_steps(spark, column):
    sequential_expr = column
    texts = random_texts(4000)
    for step in CLEANING_STEPS:
        sequential_expr = step(sequential_expr)
    expected = list(map(brute_force.clean, texts))
    assert (
        evaluate(spark, texts, clean_text(column))
        == evaluate(spark, texts, sequential_expr)
        == expected
    )


def test_tokenize_matches_mllib_tokenizer(spark, column):
    texts_df = spark.createDataFrame(
        [(text,) for text in ["", " ", " a  b ", *random_texts(2000)]], "text string"
    )
    tokenized_df = Tokenizer(inputCol="text", outputCol="expected").transform(texts_df)
    assert (
        tokenized_df.filter(~tokenize(column).eqNullSafe(col("expected"))).collect()
        == []
    )


def test_stop_words_exclude_negations():
    assert len(set(STOP_WORDS)) == 63
    assert not {"not", "no", "is", "to", "when", "should"} & set(STOP_WORDS)


@pytest.mark.parametrize(
    ("word", "expected"),
    [*(pair.split() for pair in STEMS.split(",")), ("s", ""), ("", "")],
)
def test_stem(word, expected):
    assert stem(word) == expected


def test_stem_matches_porter_reference_on_random_words():
    rules = f"{brute_force.STEP_2} {brute_force.STEP_3} {brute_force.STEP_4} sses ies s eed ed ing y e ll"
    suffixes = rules.replace(">", " ").split()
    rng = random.Random(2)
    for _ in range(30_000):
        letters = rng.choices("aeybltswzé", k=rng.randint(0, 5))
        word = "".join(letters + rng.choices(suffixes, k=rng.randint(0, 2)))
        assert stem(word) == brute_force.porter(word), word


def test_stem_summary_matches_reference_across_small_arrow_batches(spark, column):
    texts = [None, *random_texts(1500)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert evaluate(spark, texts, stem_summary(column)) == [
            list(brute_force.stems(text)) for text in texts
        ]


def test_stem_words_preserves_null_and_empty_arrays(spark, column):
    words = array_remove(split(column, " "), "")
    assert evaluate(spark, [None, "", "ponies cats ponies"], stem_words(words)) == [
        None,
        [],
        ["poni", "cat", "poni"],
    ]


def test_very_long_texts_are_not_truncated(spark, column):
    text = "[" * 300_000 + " crashes " * 50_000 + "finally"
    assert evaluate(
        spark, [text], strip_bracketed(strip_bracketed(column), greedy=False)
    ) == [text]
    assert evaluate(spark, [text], stem_summary(column))[0][1:] == [
        "crash"
    ] * 50_000 + ["final"]


def test_extract_title_summary_with_and_without_chop_last(spark, column):
    cases = {
        "[ABC-8] [ui] Fix - ASF JIRA": (" [ui] Fix ", " [ui] Fix "),
        "Log in - ASF JIRA": ("Log in ", "Log in "),
        "a - ASF [x]": ("", ""),
        "Plain🔥": ("Plain🔥", "Plain"),
        "[A]": ("", ""),
        "": ("", ""),
        None: (None, None),
    }
    summary_variants = struct(
        extract_title_summary(column), extract_title_summary(column, chop_last=True)
    )
    assert evaluate(spark, cases, summary_variants) == list(cases.values())


def test_title_extraction_handles_malformed_html(spark, column):
    # These pages are synthetic and intentionally truncated.
    cases = {
        "<!-- never closed <title>x</title>": [],
        "<script>never closed <title>x</title>": [],
        '<a href="never closed <title>x</title>': [],
        "<title": [],
        "<title lang=en": [],
        "<title>open": ["open"],
        "<!--><title>a</title><scripts><title>b</title>": ["a", "b"],
        "<p it's><title>a</titles></title\n>": ["a</titles>"],
        "<b>" * 200_000 + "<title>deep</title>": ["deep"],
        None: None,
    }
    assert evaluate(spark, cases, extract_raw_titles(column)) == list(cases.values())
    expected_first_titles = [titles[0] if titles else None for titles in cases.values()]
    assert (
        evaluate(spark, cases, extract_first_raw_title(column)) == expected_first_titles
    )


def test_entities_are_decoded_once(spark, column):
    cases = {
        "&amp;lt;": "&lt;",
        "R&D &": "R&D &",
        "&#0065;&#x42;&Auml;": "ABÄ",
        None: None,
    }
    cases["&#" + "9" * 5000 + ";"] = "\N{REPLACEMENT CHARACTER}"
    assert evaluate(spark, cases, decode_entities(column)) == list(cases.values())

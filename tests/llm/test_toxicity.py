"""Tests for the CNN classifier on held-out texts and for threshold calibration. The "insults" are made-up words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from bugsift.llm import text_cnn, toxicity
from bugsift.llm.support.ragged import RaggedArray
from bugsift.llm.text_cnn import CnnConfig, LayerWeights, TextCnn
from bugsift.llm.toxicity import (
    calibrate_thresholds,
    fit_classifier,
    flag_toxic,
    score_toxicity,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    colliding_columns_preserved,
    random_words,
    table,
    with_colliding_columns,
)
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def random_text_with_phrases(rng: random.Random, *phrases: str) -> str:
    words = random_words(rng, rng.randint(10, 120), vocabulary=300)
    for phrase in phrases:
        words.insert(rng.randint(0, len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    insults = ["grubwort", "Snarkle!", "(blathering)", "blatherer,"]
    return [
        (
            n,
            random_text_with_phrases(rng, *rng.choices(insults, k=2 * (n % 5 == 0))),
            int(n % 5 == 0),
        )
        for n in range(900)
    ]


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    layers = LayerWeights(
        *(rng.normal(size=shape) for shape in [(3, 4, 5), (4,), (4, 2), (1,)])
    )
    embeddings = np.vstack([0.2 * rng.normal(size=(30, 5)), np.zeros(5)])
    model = TextCnn((4,), np.arange(30), embeddings, layers)
    labels = np.array([1, 0, 1])
    texts = RaggedArray(rng.integers(30, size=(40, 2)), np.array([0, 12, 25, 40]))

    def compute_loss() -> float:
        padded = model.padded(texts, 30)
        probabilities = model.probabilities(
            model.pool(embeddings[padded.values].sum(axis=1), padded.offsets)[1]
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    layer_grads, row_indices, row_grads = text_cnn.compute_gradients(
        model, texts, labels
    )
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    for weights, gradient in zip(
        [*layers, embeddings[:-1]], [*layer_grads, embedding_grads[:-1]]
    ):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_wide_filters_learn_word_order():
    rng = random.Random(0)
    labels = np.arange(1200) % 2
    texts = pa.array(
        [
            random_text_with_phrases(rng, *["mud eater" if label else "eater mud"] * 2)
            for label in labels
        ]
    )
    model = text_cnn.train(texts[:1000], labels[:1000], CnnConfig())
    assert ((model.score(texts[1000:]) >= 0.5) == labels[1000:]).mean() >= 0.95


def test_classifies_held_out_texts_without_truncation(spark, rows):
    padding = " ".join(random_words(random.Random(1), 500_000, vocabulary=300))
    extra_rows = [
        (1000, f"{padding} GRUBWORT snarkle", 1),
        (1001, padding, 0),
        (None, "blatherskite blathered", 1),
        rows[0],
    ]
    extra_rows += [
        (2000 + index, text, 0) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_colliding_columns(
        table(spark, rows + extra_rows, "doc_id long, text string, truth int")
    )
    labels = [(doc_id, label) for doc_id, _, label in rows[:600]]
    labels += [(0, 0), (1, None), (None, 1), (77_777, 1), (2000, 0)]
    scored_df = score_toxicity(
        docs_df.withColumn("score", lit("old")),
        fit_classifier(docs_df, table(spark, labels, LABEL_SCHEMA)),
    )
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows + extra_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if (row.score >= 0.7) != row.truth] == []
    assert len(
        {row.score for row in scored_rows if not row.text}
    ) == 1 and colliding_columns_preserved(scored_df)


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, rows, monkeypatch
):
    def collect_sample(sample_df, _):
        return sample_df.orderBy("label", "place").select("text", "label").collect()

    monkeypatch.setattr(toxicity, "_train_in_a_task", collect_sample)
    docs_df = table(spark, rows, "doc_id long, text string, toxic int")
    sample = fit_classifier(docs_df, docs_df, sample_texts=50)
    assert [label for _, label in sample] == [0] * 50 + [1] * 50
    assert fit_classifier(docs_df.repartition(5), docs_df, sample_texts=50) == sample
    assert (
        15_000
        < sum(
            len(text)
            for text, _ in fit_classifier(docs_df, docs_df, sample_bytes=10_000)
        )
        <= 20_000
    )


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, toxic):
    docs_df = table(spark, [(1, "some words"), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_classifier(docs_df, table(spark, labels, LABEL_SCHEMA))
    )
    assert [row.score > 0.5 for row in scored_df.collect()] == [toxic] * 2


def test_thresholds_are_calibrated_per_language(spark):
    scores = {
        "low": (0.105, 0.305),
        "high": (0.855, 1.0),
        "wide": (0.0, 0.95),
        None: (0.205, 0.505),
    }
    scores["rare"] = (0.8, 0.9)
    cases = [
        (lang, class_scores[toxic], toxic)
        for lang, class_scores in scores.items()
        for toxic in (0, 1)
    ]
    repeated_cases = [
        case for case in cases for _ in range(19 if case[0] == "rare" else 20)
    ] + [("unlabelled", 0.7, None)]
    schema = "doc_id long, lang string, score double, toxic int"
    scored_df = table(
        spark, [(doc_id, *case) for doc_id, case in enumerate(repeated_cases)], schema
    )
    flagged_df = flag_toxic(
        with_colliding_columns(scored_df), calibrate_thresholds(scored_df, scored_df)
    )
    expected = {
        "low": 0.3,
        "high": 0.86,
        "wide": 0.7,
        None: 0.5,
        "rare": 0.7,
        "unlabelled": 0.7,
    }
    assert_rows(flagged_df.select("lang", "threshold").distinct(), expected.items())
    assert_rows(
        flagged_df.filter("NOT int(rejected) <=> toxic").select("lang").distinct(),
        [("rare",), ("unlabelled",)],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [], "doc_id long, text string, lang string")
    labels_df = table(spark, [], LABEL_SCHEMA)
    scored_df = score_toxicity(docs_df, fit_classifier(docs_df, labels_df))
    assert flag_toxic(scored_df, calibrate_thresholds(scored_df, labels_df)).isEmpty()

"""Scoring documents for toxicity with a convolutional network, and rejecting them by language."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from bugsift.llm import text_cnn
from bugsift.llm.support.ragged import slice_text_batches
from bugsift.llm.support.rows import Lookup, broadcast_if_few
from bugsift.llm.support.sharing import share
from bugsift.llm.text_cnn import CnnConfig, LayerWeights, TextCnn
from bugsift.operators.ordering import top_n_per_group
from bugsift.operators.relational import broadcast_if_small
from bugsift.operators.skew import spread
from bugsift.sources.workspace import checkpoint

SAMPLE_TEXTS = 3000
SAMPLE_BYTES = 12 << 20
DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 100
LEAST_EXAMPLES = 20
RECALL_WEIGHT = 2.0


def _resolve_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """A 0 or 1 per labelled ``doc_id``. Null labels do not count, and of conflicting ones toxic wins."""
    label = (col(label_column).cast("double") > 0).cast("int")
    given = labels.select(col(id_column).alias("doc_id"), label.alias("label")).dropna()
    return given.groupBy("doc_id").agg(F.max("label").alias("label"))


def _sanitize_text(text_column: str) -> Column:
    return make_valid_utf8(coalesce(col(text_column).cast("string"), lit("")))


def _sample_per_class(labelled: DataFrame, count: int, seed: int) -> DataFrame:
    """The ``count`` ids of each class that have the lowest hashes, each with its ``place``.

    The classes are counted first, so only a little more than the sample is ever ranked.
    """
    labelled = checkpoint(labelled)
    sizes = dict(labelled.groupBy("label").count().collect())
    enough = count + 6 * math.sqrt(count) + 10
    shares = lit([enough / sizes.get(label, 1) for label in (0, 1)])
    draw = xxhash64("doc_id", lit(seed)) / 2.0**64 + 0.5
    place = row_number().over(Window.partitionBy("label").orderBy(draw, "doc_id"))
    return (
        labelled.filter(draw <= shares[col("label")])
        .withColumn("place", place)
        .filter(col("place") <= count)
    )


def _train_in_a_task(sample: DataFrame, settings: CnnConfig) -> TextCnn:
    """Only the weights come back. Training here would leave its memory with the application for good."""

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("place", "ascending")])
        network = text_cnn.train(
            rows["text"].combine_chunks(), rows["label"].to_numpy(), settings
        )
        return pa.table(
            {
                "weights": [
                    pickle.dumps([network.hashes, network.embeddings, *network.layers])
                ]
            }
        )

    if not (
        trained := sample.groupBy(lit("all"))
        .applyInArrow(train, "weights binary")
        .collect()
    ):
        return text_cnn.train(
            pa.array([], pa.string()), np.empty(0, np.int64), settings
        )
    hashes, embeddings, *layers = pickle.loads(trained[0].weights)
    return TextCnn(settings.prefixes, hashes, embeddings, LayerWeights(*layers))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: CnnConfig = CnnConfig(),
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> TextCnn:
    """Train a network on a bounded sample of the labelled documents, from their whole texts alone.

    Each class gives at most ``sample_texts`` texts and ``sample_bytes``, of which no text may take over a
    sixteenth. The sample is drawn by a hash of the id, so the network does not depend on partitioning.

    Rows with a null id or label are unlabelled. Rows that share an id are one example, with the greatest
    text and label. With one class only, every text will score as that class, and with none as clean.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"), _sanitize_text(text_column).alias("text")
    )
    labelled = _resolve_labels(labels, id_column, label_column).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    drawn = broadcast_if_small(
        _sample_per_class(labelled, sample_texts, settings.seed), 2 * sample_texts
    )
    sample = (
        texts.join(drawn, "doc_id")
        .groupBy("label", "place")
        .agg(F.max("text").alias("text"))
        .filter(octet_length("text") <= sample_bytes // 16)
        .withColumn(
            "bytes",
            F.sum(octet_length("text")).over(
                Window.partitionBy("label").orderBy("place")
            ),
        )
        .filter(col("bytes") <= sample_bytes)
    )
    return _train_in_a_task(sample, settings)


def score_toxicity(
    docs: DataFrame, network: TextCnn, text_column: str = "text"
) -> DataFrame:
    """``docs`` plus a ``score`` from 0 to 1 for each whole text, which replaces a column of that name.

    A null text scores like an empty one. Every row is scored, whatever its id, and nothing is shuffled.
    """
    shared = share(docs.sparkSession, network)

    def score(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.empty(0), *(shared.value.score(rows["text"]) for rows in slices)]
            )
        )

    # Unless it is marked so, a filter on the score is pushed down and scores each text a second time.
    scorer = arrow_udf(score, "double").asNondeterministic()
    return spread(docs).withColumn("score", scorer(_sanitize_text(text_column)))


def _language(language_column: str) -> Column:
    return coalesce(col(language_column).cast("string"), lit(""))


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    recall_weight: float = RECALL_WEIGHT,
    least_examples: int = LEAST_EXAMPLES,
    id_column: str = "doc_id",
    language_column: str = "lang",
    label_column: str = "toxic",
) -> DataFrame:
    """Per ``language``, the ``threshold`` with the best ``f_score`` on all its labelled documents.

    The F-score counts recall ``recall_weight`` times as much as precision. Thresholds go in steps of
    0.01, and of equally good ones the nearest to ``DEFAULT_THRESHOLD`` wins. A language with fewer than
    ``least_examples`` of either class gets no row. A null language counts as the empty string.
    """
    step = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1)).alias(
        "step"
    )
    counts = (
        scored.select(
            col(id_column).alias("doc_id"),
            _language(language_column).alias("language"),
            step,
        )
        .join(_resolve_labels(labels, id_column, label_column), "doc_id")
        .groupBy("language", "step", "label")
        .count()
    )

    def total(condition: str) -> Column:
        return F.sum(when(expr(condition), col("count")).otherwise(0))

    toxic = total("label = 1")
    caught = total("label = 1 AND step >= cut")
    f_score = try_divide(
        (1 + recall_weight**2) * caught, recall_weight**2 * toxic + total("step >= cut")
    )
    choices = (
        counts.withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("language", (col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            f_score.alias("f_score"), least(toxic, total("label = 0")).alias("examples")
        )
        .filter(col("examples") >= least_examples)
    )
    order = desc("f_score"), F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"
    return checkpoint(
        top_n_per_group(choices, ["language"], order, 1).select(
            "language", "threshold", "f_score"
        )
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, language_column: str = "lang"
) -> DataFrame:
    """Add the ``threshold`` of each row's language, or else the default, and whether it is ``rejected``.

    A score equal to the threshold is rejected. The two columns replace any of the same name.
    """
    found = Lookup(
        scored,
        _language(language_column),
        broadcast_if_few(thresholds.select("language", "threshold")),
    )
    threshold = coalesce(found["threshold"], lit(DEFAULT_THRESHOLD))
    return found.with_columns(
        {"threshold": threshold, "rejected": col("score") >= threshold}
    )

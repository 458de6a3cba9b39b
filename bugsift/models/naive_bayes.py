"""Multinomial naive Bayes implemented with aggregations and joins.

Sums per term and class are sufficient statistics for the model, so a single pass covers any number of
folds, smoothing values and feature types. The weights stay in a DataFrame.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    struct,
    try_divide,
    unwrap_udt,
    when,
)

from bugsift.models.study import Fit, DataSubset, Study, Target, assign_subsets
from bugsift.operators.expansion import expand_copies
from bugsift.operators.relational import union_all
from bugsift.operators.splits import TRAIN
from bugsift.operators.vectors import COUNTS, L1
from bugsift.operators.vocabulary import sum_term_weights
from bugsift.runtime import run_concurrently
from bugsift.sources.paths import literal
from bugsift.sources.workspace import checkpoint

CLASSES = ("bug", "nug")
WEIGHT_SCHEMA = "model int, term string, log_weight_bug double, log_weight_nug double"
HEADER_SCHEMA = "model bigint, features string, smoothing double, bugs bigint, nugs bigint, max_terms bigint"

# Compare scores at six decimals so that floating-point summation order cannot break a tie.
ROUNDING_DECIMALS = 6

# Maximum number of models scored in one join. Each gets its own set of TERM_SUMS columns.
MAX_MODELS_PER_BATCH = 12
TERM_SUMS = ("known_stems", "log_weight_bug", "log_weight_nug")


class ModelMetadata(NamedTuple):
    """A model's settings and per-class training document counts."""

    features: str
    smoothing: float
    bugs: int
    nugs: int
    max_terms: int

    def log_prior(self, class_name: str) -> float:
        """Return the smoothed log prior of the class ``bug`` or ``nug``."""
        numerator = (self.bugs if class_name == "bug" else self.nugs) + self.smoothing
        return (
            math.log(numerator / (self.bugs + self.nugs + 2 * self.smoothing))
            if numerator
            else -math.inf
        )


def log_weight(
    term_count: Column,
    class_total: Column,
    num_terms: Column,
    smoothing: Column | float = 1.0,
) -> Column:
    """Return a term's smoothed log probability given a class, or negative infinity if the probability is zero."""
    return coalesce(
        log(try_divide(term_count + smoothing, class_total + smoothing * num_terms)),
        lit(-math.inf),
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add the rounded ``score`` and ``margin`` (null unless finite) and the ``prediction``. Ties predict non-bug."""
    bug, nug = col("score_bug"), col("score_nug")
    is_finite = least(bug, nug) > -math.inf
    rounded = scored.withColumns(
        {
            "score": when(is_finite, F.round(bug, ROUNDING_DECIMALS)),
            "margin": when(is_finite, F.round(bug - nug, ROUNDING_DECIMALS)),
        }
    )
    return rounded.withColumn("prediction", when(col("margin") > 0, 1).otherwise(0))


def lookup_by_model(values: Sequence[object]) -> Column:
    """Return the element of ``values`` at each row's ``model`` index."""
    return lit(list(values))[col("model")]


def _batch_targets(targets: Sequence[Target]) -> list[list[Target]]:
    """Group targets that score the same documents into batches of at most ``MAX_MODELS_PER_BATCH``."""
    by_subset = defaultdict(list)
    for target in targets:
        by_subset[target.rows].append(target)
    return [
        group[i : i + MAX_MODELS_PER_BATCH]
        for group in by_subset.values()
        for i in range(0, len(group), MAX_MODELS_PER_BATCH)
    ]


@dataclass(frozen=True)
class BayesModels:
    """Fitted naive Bayes models. ``weights`` has one row per term and ``model`` (an index into ``headers``)."""

    headers: Sequence[ModelMetadata]
    weights: DataFrame

    @classmethod
    def from_term_mass(
        cls, counts: DataFrame, metadata: Sequence[ModelMetadata]
    ) -> BayesModels:
        """Fit models from the sums of ``bug_count`` and ``nug_count`` per ``model`` and ``term_index``.

        Every term in a model's vocabulary must have at least one row with a non-null ``term``.
        """
        sums = (F.sum(f"{name}_count").alias(f"{name}_count") for name in CLASSES)
        totals = (
            counts.repartition("model")
            .groupBy("model", "term_index")
            .agg(F.max("term").alias("term"), *sums)
        )
        model_window = Window.partitionBy("model")
        smoothing = lookup_by_model([meta.smoothing for meta in metadata])

        def compute_weight(class_name: str) -> Column:
            count = col(f"{class_name}_count")
            return log_weight(
                count,
                F.sum(count).over(model_window),
                F.count("*").over(model_window),
                smoothing,
            )

        weights = (compute_weight(name).alias(f"log_weight_{name}") for name in CLASSES)
        return cls(metadata, totals.select("model", "term", *weights))

    def log_prior(self, class_name: str) -> Column:
        """Return the log prior of the class ``bug`` or ``nug`` for each row's ``model``."""
        return lookup_by_model([meta.log_prior(class_name) for meta in self.headers])

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace ``stems`` with ``known_stems``, ``score_bug``, ``score_nug`` and the prediction columns.

        Each row is scored by the model in its ``model`` column, or by every model if that column is
        absent. Duplicate rows are merged and their ``copies`` summed.
        """
        if "model" not in documents.columns:
            documents = documents.withColumn(
                "model", explode(lit(list(range(len(self.headers)))))
            )
        sums = sum_term_weights(
            documents,
            self.weights,
            ["model"],
            sum(meta.max_terms for meta in self.headers),
        )
        return self._decide(sums)

    def _decide(self, sums: DataFrame) -> DataFrame:
        is_normalized = lookup_by_model([meta.features == L1 for meta in self.headers])
        norm = when(is_normalized, greatest("known_stems", lit(1))).otherwise(1)
        scores = {
            f"score_{name}": self.log_prior(name) + col(f"log_weight_{name}") / norm
            for name in CLASSES
        }
        return with_prediction(
            sums.withColumns(scores).drop("log_weight_bug", "log_weight_nug")
        )

    def _side_by_side(
        self, batches: Sequence[Sequence[Target]], batch_size: int
    ) -> DataFrame:
        """Pivot weights to one row per batch (``bundle``) and term, with ``TERM_SUMS`` columns for each model slot."""
        positions = [[] for _ in self.headers]
        position = col("seat")
        for batch_id, batch in enumerate(batches):
            for slot, target in enumerate(batch):
                positions[target.model].append(batch_id * batch_size + slot)
        exploded = self.weights.select(
            "*",
            lit(1).alias("known_stems"),
            explode(lookup_by_model(positions)).alias("seat"),
        )
        return exploded.groupBy(
            (position / batch_size).cast("int").alias("bundle"), "term"
        ).agg(
            *(
                F.max(when(position % batch_size == slot, col(name))).alias(
                    f"{name}_{slot}"
                )
                for slot in range(batch_size)
                for name in TERM_SUMS
            )
        )

    def predict(
        self, study: Study, targets: Sequence[Target], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Score all targets in one pass. Models that score the same documents share a single token join."""
        batches = _batch_targets(targets)
        batch_id = col("bundle")
        slot = col("slot")
        sizes = list(map(len, batches))
        passthrough_cols = ["bundle", "label", "copies", *keep]
        documents = assign_subsets(
            study.documents,
            dict(enumerate(batch[0].rows for batch in batches)),
            "bundle",
        )
        weights = self._side_by_side(batches, max(sizes))
        max_weight_rows = sum(
            self.headers[target.model].max_terms for target in targets
        )
        sums = sum_term_weights(
            documents.select(*passthrough_cols, "stems"),
            weights,
            ["bundle"],
            max_weight_rows,
        )
        slots = (
            struct(*(col(f"{name}_{i}").alias(name) for name in TERM_SUMS))
            for i in range(max(sizes))
        )
        unpivoted = posexplode(F.slice(array(*slots), 1, lit(sizes)[batch_id])).alias(
            "slot", "sums"
        )
        experiment = lit(
            [[target.experiment for target in batch] for batch in batches]
        )[batch_id][slot].alias("experiment")
        model = lit([[target.model for target in batch] for batch in batches])[
            batch_id
        ][slot].alias("model")
        scored = self._decide(
            sums.select(*passthrough_cols, unpivoted).select(
                *passthrough_cols, experiment, model, "sums.*"
            )
        )
        return scored.select(
            "experiment", "label", "copies", "score", "margin", "prediction", *keep
        )

    def apply(self, documents: DataFrame, terms: Sequence[str]) -> DataFrame:
        """Score stemmed documents with the first model. ``terms`` is unused because the weights are keyed by term."""
        return expand_copies(
            checkpoint(self.score(documents.withColumn("model", lit(0))))
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the models as the Parquet tables ``weights`` and ``headers``."""
        metadata = [
            {"model": model, **meta._asdict()}
            for model, meta in enumerate(self.headers)
        ]
        tables = {
            "weights": self.weights,
            "headers": spark.createDataFrame(pa.Table.from_pylist(metadata)),
        }
        run_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
        )


def _aggregate_term_mass(study: Study, specs: dict[int, Fit]) -> DataFrame:
    """Sum feature values per split cell, label and term, then assign the sums to the models trained on that cell."""
    counts = unwrap_udt(COUNTS)
    weights = unwrap_udt(L1)
    entries = arrays_zip(counts["indices"], counts["values"], weights["values"])
    cell_totals = (
        study.vectors.filter(col("side") == TRAIN)
        .select(
            *study.cell_columns,
            "label",
            "copies",
            inline(entries).alias("term_index", COUNTS, L1),
        )
        .groupBy(*study.cell_columns, "label", "term_index")
        .agg(
            *(
                F.sum(col(feature_col) * col("copies")).alias(feature_col)
                for feature_col in (COUNTS, L1)
            )
        )
    )
    l1_models = [model for model, spec in specs.items() if spec.features == L1]
    term_total = when(col("model").isin(l1_models), col(L1)).otherwise(col(COUNTS))
    bug_count, nug_count = (when(col("label") == label, term_total) for label in (1, 0))
    assigned = assign_subsets(
        cell_totals, {model: spec.rows for model, spec in specs.items()}, "model"
    )
    return assigned.select(
        "model",
        "term_index",
        bug_count.alias("bug_count"),
        nug_count.alias("nug_count"),
    )


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes with additive ``smoothing`` of both term counts and class counts."""

    smoothing: float = 1.0
    name: ClassVar[str] = "naive_bayes"

    def __post_init__(self) -> None:
        if self.smoothing < 0:
            raise ValueError(f"smoothing must not be negative: {self}")

    @staticmethod
    def fit_all(study: Study, specs: Sequence[Fit]) -> BayesModels:
        """Fit all models in at most one pass, reusing the vocabulary's term counts for full training splits."""
        specs_to_aggregate = {
            model: spec
            for model, spec in enumerate(specs)
            if (spec.features, spec.rows) != (COUNTS, DataSubset(spec.rows.corpus))
        }
        corpora = posexplode(lit([spec.rows.corpus for spec in specs])).alias(
            "model", "model_corpus"
        )
        terms = study.vocabulary.select("*", corpora).filter(
            col("corpus") == col("model_corpus")
        )
        use_vocab_counts = (~col("model").isin(list(specs_to_aggregate))).cast("int")
        counts = terms.withColumns(
            {name: col(name) * use_vocab_counts for name in ("bug_count", "nug_count")}
        )
        if specs_to_aggregate:
            counts = union_all(counts, _aggregate_term_mass(study, specs_to_aggregate))
        sizes = [study.size(spec.rows) for spec in specs]
        metadata = [
            ModelMetadata(
                spec.features,
                float(spec.learner.smoothing),
                size.bugs,
                size.nugs,
                study.max_terms,
            )
            for spec, size in zip(specs, sizes)
        ]
        return BayesModels.from_term_mass(counts, metadata)

    @staticmethod
    def shared_work(spec: Fit) -> str:
        """Return a constant grouping key, since all naive Bayes models share one training pass."""
        return NaiveBayes.name

    @staticmethod
    def read(spark: SparkSession, folder: str, spec: Fit) -> BayesModels:
        """Load the models saved by ``BayesModels.write``."""
        rows = sorted(
            spark.read.schema(HEADER_SCHEMA)
            .parquet(literal(f"{folder}/headers"))
            .collect()
        )
        weights = spark.read.schema(WEIGHT_SCHEMA).parquet(literal(f"{folder}/weights"))
        return BayesModels([ModelMetadata(*row[1:]) for row in rows], weights)

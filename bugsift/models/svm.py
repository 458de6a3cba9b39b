"""Linear support vector machines on sparse vectors, fitted by MLlib or, for large vocabularies, by ``wide_svm``."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, unwrap_udt

from bugsift.models import wide_svm
from bugsift.models.study import Fit, DataSubset, SubsetSize, Study, Target
from bugsift.models.term_sums import BLOCK_SCHEMA, pack
from bugsift.operators.relational import union_all
from bugsift.operators.vectors import FEATURES, feature_vectors
from bugsift.runtime import run_concurrently
from bugsift.sources.paths import exists, literal
from bugsift.sources.workspace import cached_objects, checkpoint

# Up to this many terms a gradient is at most 64 KB, and MLlib is cheaper because its passes avoid Python.
MAX_MLLIB_TERMS = 8192

# Every solver step is a Spark job, so use few partitions for small training sets.
MIN_ROWS_PER_TASK = 100_000
PACKED_ROWS_PER_TASK = 500_000

# Declaring both classes lets MLlib fit a training set that contains only one.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _partition_deterministically(
    study: Study, subset: DataSubset, features: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Repartition a subset's vectors evenly and sort them so that row order depends only on content.

    The solver amplifies rounding differences, so any other order would let unrelated rows affect the model.
    """
    keys = ("issue_id", "text_key", "label", "copies")
    df = study.vectors.filter(subset.condition()).select(*keys, *features)
    sorted_df = df.repartition(
        1 + study.size(subset).rows // rows_per_task, *keys
    ).sortWithinPartitions(*keys)
    return sorted_df.select("label", "copies", *features)


def _build_training_set(study: Study, subset: DataSubset) -> DataFrame:
    return checkpoint(
        _partition_deterministically(
            study, subset, FEATURES, MIN_ROWS_PER_TASK
        ).withMetadata("label", BINARY_LABEL_METADATA)
    )


def _build_packed_training_set(
    study: Study, subset: DataSubset, features: str
) -> DataFrame:
    df = _partition_deterministically(
        study, subset, [features], PACKED_ROWS_PER_TASK
    ).withColumn("vector", unwrap_udt(features))
    return checkpoint(
        df.select("label", "copies", "vector.indices", "vector.values").mapInArrow(
            pack, BLOCK_SCHEMA
        )
    )


def _penalty_scale(size: SubsetSize) -> float:
    """Return the penalty scale factor that makes a row weighted by ``copies`` equivalent to that many rows.

    The penalty grows with each feature's variance, and MLlib's weighted variance uses a
    denominator slightly different from the document count minus one.
    """
    if size.rows < 2:
        return 1.0
    return (size.documents - size.squared_copies / size.documents) / (
        size.documents - 1
    )


def _is_wide(study: Study, spec: Fit) -> bool:
    return len(study.terms(spec.rows.corpus)) > MAX_MLLIB_TERMS


def _fit_narrow(study: Study, spec: Fit) -> LinearSVCModel:
    estimator = LinearSVC(
        regParam=spec.learner.reg_param * _penalty_scale(study.size(spec.rows)),
        maxIter=spec.learner.max_iter,
        featuresCol=spec.features,
        weightCol="copies",
    )
    return estimator.fit(
        study.once(("svm", spec.rows), lambda: _build_training_set(study, spec.rows))
    )


def _as_mllib_model(weights: np.ndarray, intercept: float) -> LinearSVCModel:
    java_class = "org.apache.spark.ml.classification.LinearSVCModel"
    uid = f"LinearSVC_{uuid.uuid4().hex[:12]}"
    return LinearSVCModel(
        LinearSVCModel._new_java_obj(java_class, uid, DenseVector(weights), intercept)
    )


def _fit_wide(study: Study, specs: Sequence[Fit]) -> list[LinearSVCModel]:
    """Fit models that share the same training subset and features."""
    subset = specs[0].rows
    features = specs[0].features
    size = study.size(subset)
    max_iters_by_penalty = defaultdict(set)
    param_grid = [
        (spec.learner.reg_param * _penalty_scale(size), spec.learner.max_iter)
        for spec in specs
    ]
    for penalty, max_iter in param_grid:
        if min(penalty, max_iter) < 0:
            raise ValueError(
                f"expected no negative penalty or iteration limit, got {penalty} and {max_iter}"
            )
        max_iters_by_penalty[penalty].add(max_iter)
    packed_df = study.once(
        ("svm", subset, features),
        lambda: _build_packed_training_set(study, subset, features),
    )
    with cached_objects(packed_df.rdd.map(lambda row: row.block)) as blocks:
        models = wide_svm.train(
            study.spark,
            blocks,
            size,
            len(study.terms(subset.corpus)),
            max_iters_by_penalty,
        )
    return [
        _as_mllib_model(*models[params]).setFeaturesCol(features)
        for params in param_grid
    ]


@dataclass(frozen=True)
class LinearSvm:
    """Minimizes the mean hinge loss plus ``reg_param`` / 2 times the squared standardized weights."""

    reg_param: float = 0.0
    max_iter: int = 100
    name: ClassVar[str] = "linear_svm"

    @staticmethod
    def fit_all(study: Study, specs: Sequence[Fit]) -> SvmModels:
        """Fit the models concurrently.

        Models with the same subset share a training set and, for large vocabularies, training passes.
        """
        groups = defaultdict(list)
        fitted = [None] * len(specs)
        for index, spec in enumerate(specs):
            if study.size(spec.rows).documents:
                groups[
                    (spec.rows, spec.features) if _is_wide(study, spec) else index
                ].append(index)

        def fit_group(indices: Sequence[int]) -> None:
            group = [specs[index] for index in indices]
            models = (
                _fit_wide(study, group)
                if _is_wide(study, group[0])
                else [_fit_narrow(study, *group)]
            )
            for index, model in zip(indices, models):
                fitted[index] = model.setRawPredictionCol(
                    f"raw_{index}"
                ).setPredictionCol(f"prediction_{index}")

        run_concurrently(study.spark, fit_group, groups.values())
        return SvmModels(specs, fitted)

    @staticmethod
    def shared_work(spec: Fit) -> Fit:
        """Return the spec with ``max_iter`` zeroed, as a grouping key for models from one optimizer run."""
        return replace(spec, learner=replace(spec.learner, max_iter=0))

    @staticmethod
    def read(spark: SparkSession, folder: str, spec: Fit) -> SvmModels:
        """Load a model saved in MLlib's native format."""
        path = f"{folder}/svm"
        return SvmModels(
            [spec],
            [LinearSVCModel.load(literal(path)) if exists(spark, path) else None],
        )


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumns(
        {"score": col("margin"), "prediction": (col("margin") > 0).cast("int")}
    )


@dataclass(frozen=True)
class SvmModels:
    """Fitted SVM models. A model with no training documents is None and scores every document with margin 0."""

    fits: Sequence[Fit]
    fitted: Sequence[LinearSVCModel | None]

    def predict(
        self, study: Study, targets: Sequence[Target], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Score the targets with one scan per distinct subset."""
        targets_by_subset = defaultdict(list)
        for target in targets:
            targets_by_subset[target.rows].append(target)
        scored_dfs = []
        for subset, group in targets_by_subset.items():
            df, margins = study.vectors.filter(subset.condition()), {}
            for model_index in {
                target.model for target in group if self.fitted[target.model]
            }:
                df = self.fitted[model_index].transform(df)
                margins[model_index] = vector_to_array(col(f"raw_{model_index}"))[1]
            experiment_ids = lit([target.experiment for target in group])
            scores = arrays_zip(
                experiment_ids,
                array(*(margins.get(target.model, lit(0.0)) for target in group)),
            )
            scored_dfs.append(
                df.select(
                    inline(scores).alias("experiment", "margin"),
                    "label",
                    "copies",
                    *keep,
                )
            )
        return _with_prediction(union_all(*scored_dfs))

    def apply(self, documents: DataFrame, terms: Sequence[str]) -> DataFrame:
        """Score any stemmed documents with the first model."""
        if not self.fitted[0]:
            return _with_prediction(documents.withColumn("margin", lit(0.0)))
        scored_df = self.fitted[0].transform(feature_vectors(documents, terms))
        return _with_prediction(
            scored_df.select(
                *documents.columns, vector_to_array(col("raw_0"))[1].alias("margin")
            )
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the first model in MLlib's native format."""
        if self.fitted[0]:
            self.fitted[0].save(f"{folder}/svm")

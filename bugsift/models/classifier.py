"""Train, save and load a model of any family with its vocabulary, and use it to classify new issues."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from bugsift.models.forest import RandomForest
from bugsift.models.naive_bayes import NaiveBayes
from bugsift.models.study import Fit, FittedModels, Study
from bugsift.models.svm import LinearSvm
from bugsift.operators.corpus import stem_corpus
from bugsift.operators.vocabulary import collect_terms
from bugsift.sources.paths import literal, read_text_file, write_text_file
from bugsift.sources.store import Table

LEARNERS = {learner.name: learner for learner in (NaiveBayes, RandomForest, LinearSvm)}
PREDICTION_COLUMNS = ("score", "margin", "prediction")


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its vocabulary, loaded from storage."""

    fit: Fit
    terms: Sequence[str]
    models: FittedModels

    @classmethod
    def train(cls, study: Study, spec: Fit, path: str) -> Classifier:
        """Fit a model, overwrite ``path`` with the model and its vocabulary, and load the saved copy."""
        models = spec.learner.fit_all(study, [spec])
        settings = {
            "model": spec.learner.name,
            "parameters": asdict(spec.learner),
            "features": spec.features,
        }
        with Table(study.spark, path).writing() as folder:
            study.vocabulary.filter(col("corpus") == spec.rows.corpus).write.parquet(
                f"{folder}/vocabulary"
            )
            models.write(study.spark, folder)
            write_text_file(
                study.spark, f"{folder}/settings.json", json.dumps(settings)
            )
        return cls.load(study.spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the latest classifier saved at ``path``."""
        if not (folders := Table(spark, path).folders()):
            raise FileNotFoundError(f"no classifier has been saved at {path}")
        settings = json.loads(read_text_file(spark, f"{folders[-1]}/settings.json"))
        spec = Fit(
            LEARNERS[settings["model"]](**settings["parameters"]), settings["features"]
        )
        terms = collect_terms(
            spark.read.parquet(literal(f"{folders[-1]}/vocabulary")), "corpus"
        )
        return cls(
            spec,
            next(iter(terms.values()), []),
            spec.learner.read(spark, folders[-1], spec),
        )

    def score_stemmed(self, documents: DataFrame) -> DataFrame:
        """Score documents that already have a ``stems`` column. See ``score``."""
        passthrough_cols = documents.drop("stems", *PREDICTION_COLUMNS).columns
        model_input = documents.select(
            struct(*passthrough_cols).alias("carried"), "stems"
        )
        return self.models.apply(model_input, self.terms).select(
            "carried.*", *PREDICTION_COLUMNS
        )

    def score(self, issues: DataFrame) -> DataFrame:
        """Add ``score``, ``margin`` and a 0/1 ``prediction`` to each row based on its ``summary``.

        A positive margin indicates a bug. Rows with no in-vocabulary terms are also scored.
        """
        return self.score_stemmed(stem_corpus(issues))

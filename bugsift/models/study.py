"""Shared preprocessed documents and the types used to define experiments."""

from __future__ import annotations

import operator
import re
import threading
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, NamedTuple, Protocol, TypeVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    when,
    xxhash64,
)

from bugsift.functions.counting import weighted_count_if
from bugsift.functions.tokens import text_key
from bugsift.operators.corpus import COMPLETE, stem_corpus, with_label
from bugsift.operators.relational import union_all
from bugsift.operators.splits import (
    FOLDS,
    TEST,
    TRAIN,
    fold_column,
    split_corpora,
    with_tuning_split,
)
from bugsift.operators.vectors import COUNTS, FEATURES, count_vectors, normalize_vectors
from bugsift.operators.vocabulary import (
    MAX_TERMS,
    MIN_DOCUMENTS,
    collect_terms,
    fit_vocabulary,
)
from bugsift.sources.workspace import cached, checkpoint

Stage = TypeVar("Stage")

CELL_COLUMN = re.compile(r"corpus|side|tuning_side|fold(_of_\d+)?")


@dataclass(frozen=True)
class DataSubset:
    """A corpus's train or test split, optionally filtered to a tuning split and some of ``fold_count`` folds."""

    corpus: str = COMPLETE
    side: str = TRAIN
    tuning_side: str | None = None
    folds: tuple[int, ...] | None = None
    fold_count: int = FOLDS

    def _allowed(self) -> dict[str, tuple]:
        columns = ("corpus", "side", "tuning_side", fold_column(self.fold_count))
        values = (
            (self.corpus,),
            (self.side,),
            self.tuning_side and (self.tuning_side,),
            self.folds,
        )
        return {
            name: allowed
            for name, allowed in zip(columns, values)
            if allowed is not None
        }

    def condition(self) -> Column:
        """Return the filter condition that selects this subset."""
        return reduce(
            operator.and_,
            (col(name).isin(*allowed) for name, allowed in self._allowed().items()),
        )

    def holds(self, row: Row) -> bool:
        """Return whether a collected row belongs to this subset."""
        return all(row[name] in allowed for name, allowed in self._allowed().items())


class Target(NamedTuple):
    """A request to score a subset with the model at a given index, tagged with an experiment ID."""

    experiment: int
    model: int
    rows: DataSubset


class FittedModels(Protocol):
    """Fitted models of one family, accessed by index."""

    def predict(
        self, study: Study, targets: Sequence[Target], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``experiment``, ``label``, ``copies``, ``score``, ``margin``, ``prediction`` and ``keep`` columns."""

    def apply(self, documents: DataFrame, terms: Sequence[str]) -> DataFrame:
        """Add the first model's ``score``, ``margin`` and ``prediction`` to any DataFrame with ``stems``."""

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save at least the first model to a folder."""


class Learner(Protocol):
    """The hyperparameters of one classifier family, as a frozen dataclass."""

    name: ClassVar[str]

    @staticmethod
    def fit_all(study: Study, specs: Sequence[Fit]) -> FittedModels:
        """Fit several models together, sharing as much work as the family allows."""

    @staticmethod
    def shared_work(spec: Fit) -> Hashable:
        """Return a grouping key for fits that share training passes and therefore finish together."""

    @staticmethod
    def read(spark: SparkSession, folder: str, spec: Fit) -> FittedModels:
        """Load the model that ``FittedModels.write`` saved for ``spec``."""


@dataclass(frozen=True)
class Fit:
    """A model to fit: its hyperparameters, feature type and training subset."""

    learner: Learner
    features: str = COUNTS
    rows: DataSubset = DataSubset()

    def __post_init__(self) -> None:
        if self.features not in FEATURES:
            raise ValueError(
                f"expected features from {FEATURES}, got {self.features!r}"
            )

    def tested_on(self, held_out: DataSubset | None = None) -> Experiment:
        """Return an experiment that evaluates this model, by default on its corpus's test split."""
        return Experiment(self, held_out or DataSubset(self.rows.corpus, TEST))


@dataclass(frozen=True)
class Experiment:
    """A model to fit and the held-out subset to evaluate it on."""

    fit: Fit
    held_out: DataSubset

    def __post_init__(self) -> None:
        if self.held_out.corpus != self.fit.rows.corpus:
            raise ValueError(
                "each corpus has its own split and vocabulary, so a model is measured on its own corpus"
            )


class SubsetSize(NamedTuple):
    """A subset's document count per class, row count and sum of squared ``copies``."""

    bugs: int
    nugs: int
    rows: int
    squared_copies: float

    @property
    def documents(self) -> int:
        return self.bugs + self.nugs


def assign_subsets(
    df: DataFrame, subsets: Mapping[int, DataSubset], id_col: str
) -> DataFrame:
    """Emit each row once per subset that contains it, with the subset's ID in ``id_col``."""
    subset_ids = defaultdict(list)
    for subset_id, subset in subsets.items():
        subset_ids[subset].append(subset_id)
    conditions = [subset.condition() for subset in subset_ids]
    id_arrays = [
        when(cond, lit(ids)).otherwise(array())
        for cond, ids in zip(conditions, subset_ids.values())
    ]
    return df.filter(reduce(operator.or_, conditions)).withColumn(
        id_col, explode(concat(*id_arrays))
    )


class Study:
    """Stemmed and split documents, with lazily computed sizes, vocabularies and vectors.

    Use as a context manager: the text is processed once and cached until exit. Checkpoint or write
    any result that must outlive the ``with`` block before leaving it.
    """

    def __init__(
        self,
        documents: DataFrame,
        corpora: Sequence[str] = (COMPLETE,),
        min_df: int = MIN_DOCUMENTS,
        max_terms: int = MAX_TERMS,
    ):
        """``documents`` must include ``issue_id``, ``label``, ``copies``, ``stems``, ``corpus`` and ``side``."""
        self.spark = documents.sparkSession
        self.documents = documents
        self.corpora = corpora
        self.cell_columns = list(filter(CELL_COLUMN.fullmatch, documents.columns))
        self.min_df = min_df
        self.max_terms = max_terms
        self._cache = cached(documents)
        self._stages: dict[Hashable, object] = {}
        self._building: dict[Hashable, threading.Lock] = {}

    @classmethod
    def of_corpus(
        cls,
        corpus: DataFrame,
        corpora: Sequence[str] = (COMPLETE,),
        keep: Sequence[str] = (),
        tuning: bool = False,
        fold_counts: Sequence[int] = (FOLDS,),
        **vocab_limits: int,
    ) -> Study:
        """Stem and split a corpus. ``keep`` lists extra columns to cache; ``tuning`` adds tuning splits and folds."""
        split_df = split_corpora(stem_corpus(with_label(corpus)), corpora)
        documents = split_df.select(
            "issue_id", "label", "copies", "stems", "corpus", "side", *keep
        )
        return cls(
            with_tuning_split(documents, fold_counts) if tuning else documents,
            corpora,
            **vocab_limits,
        )

    def __enter__(self) -> Study:
        self.documents = self._cache.__enter__().withColumn(
            "text_key", text_key(col("stems"))
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cache.__exit__(None, None, None)

    def once(self, key: Hashable, build: Callable[[], Stage]) -> Stage:
        """Return the memoized result for ``key``, calling ``build`` on first use. Thread-safe."""
        with self._building.setdefault(key, threading.Lock()):
            if key not in self._stages:
                self._stages[key] = build()
            return self._stages[key]

    def size(self, subset: DataSubset) -> SubsetSize:
        """Return the size of a subset. The first call counts all splits and folds in one aggregation."""

        def collect_counts() -> list[Row]:
            counts_df = self.documents.groupBy(*self.cell_columns).agg(
                weighted_count_if(col("label") == 1).alias("bugs"),
                weighted_count_if(col("label") == 0).alias("nugs"),
                count("*").alias("rows"),
                F.sum(F.pow("copies", 2)).alias("squared_copies"),
            )
            return counts_df.collect()

        counts = [
            row for row in self.once("cells", collect_counts) if subset.holds(row)
        ]
        return SubsetSize(
            *(sum(row[name] for row in counts) for name in SubsetSize._fields)
        )

    @property
    def fingerprint(self) -> str:
        """A digest that changes when the documents or vocabulary limits change."""

        def compute_digest() -> str:
            row_hash = xxhash64(
                "issue_id", "label", "copies", "stems", *self.cell_columns
            ).cast("decimal(20,0)")
            return f"{self.documents.agg(F.sum(row_hash)).first()[0]}/{self.min_df}/{self.max_terms}"

        return self.once("fingerprint", compute_digest)

    def rows(self, subset: DataSubset) -> DataFrame:
        """Return the documents in a subset."""
        return self.documents.filter(subset.condition())

    @property
    def vocabulary(self) -> DataFrame:
        """Each corpus's vocabulary, fitted on its training split only."""

        def build_vocabulary() -> DataFrame:
            train_df = self.documents.filter(col("side") == TRAIN)
            return checkpoint(
                fit_vocabulary(
                    train_df, ["corpus"], self.min_df, max_size=self.max_terms
                )
            )

        return self.once("vocabulary", build_vocabulary)

    def terms(self, corpus: str) -> list[str]:
        """Return a corpus's vocabulary as a list ordered by term index."""
        return self.once("terms", lambda: collect_terms(self.vocabulary, "corpus"))[
            corpus
        ]

    @property
    def vectors(self) -> DataFrame:
        """All documents with the vectors ``counts`` and ``l1`` over their corpus's vocabulary."""

        def vectorize() -> DataFrame:
            corpus = col("corpus")
            dfs = [
                count_vectors(self.documents.filter(corpus == name), self.terms(name))
                for name in self.corpora
            ]
            return normalize_vectors(union_all(*dfs))

        return self.once("vectors", vectorize)

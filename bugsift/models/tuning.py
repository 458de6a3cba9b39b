"""Grid search with k-fold cross-validation."""

from __future__ import annotations

import itertools
import operator
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_or, col, lit, when

from bugsift.models.experiments import AREAS, PR_AREAS, evaluate_for_metrics
from bugsift.models.study import Experiment, Fit, Learner, DataSubset, Study
from bugsift.operators.metrics import RATIOS
from bugsift.operators.splits import CHECK, FOLDS, TEST
from bugsift.sources.workspace import checkpoint

METRICS = (*AREAS, *PR_AREAS)


def build_param_grid(
    learner: Learner, **params: Sequence[object]
) -> tuple[Learner, ...]:
    """Build one learner per parameter combination, varying the last parameter fastest. Unknown names raise."""
    return tuple(
        replace(learner, **dict(zip(params, values)))
        for values in itertools.product(*params.values())
    )


@dataclass(frozen=True)
class GridSearch:
    """A grid search that compares candidates by their mean ``metric`` across cross-validation ``folds``.

    ``metric`` must be one of ``METRICS``, and the study must be opened with ``folds`` in its
    ``fold_counts``. Means are rounded to ``tie_decimals`` if set, and ties go to the earlier candidate.
    """

    candidates: tuple[Learner, ...]
    features: str
    rows: DataSubset
    tie_decimals: int | None = None
    metric: str = "auc"
    folds: int = FOLDS

    def __post_init__(self) -> None:
        if self.metric not in METRICS or self.folds < 2:
            raise ValueError(
                f"expected two folds or more and one of {METRICS}, got {self.folds} and {self.metric!r}"
            )

    def experiments(self) -> list[Experiment]:
        """Build one experiment per candidate and fold, validating on that fold and training on the rest."""
        experiments = []
        subset = replace(self.rows, fold_count=self.folds)
        for learner, fold in itertools.product(self.candidates, range(self.folds)):
            train_subset = replace(
                subset, folds=tuple(i for i in range(self.folds) if i != fold)
            )
            experiments.append(
                Fit(learner, self.features, train_subset).tested_on(
                    replace(subset, folds=(fold,))
                )
            )
        return experiments

    def numbered(self, results: DataFrame) -> DataFrame:
        """Add a ``candidate`` column with the 1-based grid index of each result's learner."""
        learner_keys = lit([repr(learner) for learner in self.candidates])
        return results.withColumn(
            "candidate", array_position(learner_keys, col("learner")).cast("int")
        )

    def winner(self, results: DataFrame) -> Fit | None:
        """Return a spec to refit the best candidate on all folds, or None if none has the metric in every fold."""
        score_by_key = dict(results.select("experiment_key", self.metric).collect())
        fold_scores = defaultdict(list)
        for experiment in self.experiments():
            fold_scores[experiment.fit.learner].append(score_by_key[repr(experiment)])
        means = {
            learner: reduce(operator.add, scores) / len(scores)
            for learner, scores in fold_scores.items()
            if None not in scores
        }
        if self.tie_decimals is not None:
            means = {
                learner: round(mean, self.tie_decimals)
                for learner, mean in means.items()
            }
        return (
            Fit(max(means, key=means.get), self.features, self.rows) if means else None
        )

    def run(self, study: Study) -> Fit | None:
        """Evaluate every candidate on every fold and return the best, as selected by ``winner``."""
        return self.winner(
            evaluate_for_metrics(study, self.experiments(), [self.metric])
        )


def _build_report(
    study: Study, search: GridSearch, best_fit: Fit | None, results: DataFrame
) -> DataFrame:
    def holdout_metric(name: str, held_out: str) -> Column:
        return F.max(when(col("held_out") == held_out, col(name)))

    metric = search.metric
    fold_scores = [
        holdout_metric(metric, f"fold{fold}") for fold in range(search.folds)
    ]
    param_cols = [
        name for name in asdict(search.candidates[0]) if name in results.columns
    ]
    return (
        search.numbered(results)
        .groupBy("candidate", *param_cols)
        .agg(
            lit(study.size(search.rows).documents).cast("long").alias("cv_rows"),
            *(
                score.alias(f"{metric}_fold{fold}")
                for fold, score in enumerate(fold_scores)
            ),
            (sum(fold_scores) / search.folds).alias(f"mean_{metric}"),
            bool_or(col("learner") == repr(best_fit and best_fit.learner)).alias(
                "is_best"
            ),
            holdout_metric(metric, CHECK).alias(f"check_{metric}"),
            holdout_metric(metric, TEST).alias(f"test_{metric}"),
            *(holdout_metric(name, TEST).alias(name) for name in RATIOS),
        )
    )


def cross_validate(
    study: Study, searches: Sequence[GridSearch], holdout_sets: Sequence[DataSubset]
) -> list[DataFrame]:
    """Run grid searches, fitting shared models once, and return one report per search with a row per candidate.

    Each row has the parameters, ``cv_rows``, ``is_best`` and the metric columns, e.g. ``auc_fold0``,
    ``auc_fold1``, ... and ``mean_auc``. The best candidate is refitted on all folds and evaluated on
    ``holdout_sets``: held-out tuning rows give ``check_auc``, and the test set gives ``test_auc`` and ``RATIOS``.
    """

    def evaluate_distinct(
        experiment_groups: Sequence[Sequence[Experiment]],
    ) -> DataFrame:
        distinct_experiments = list(dict.fromkeys(itertools.chain(*experiment_groups)))
        return checkpoint(
            evaluate_for_metrics(
                study, distinct_experiments, [search.metric for search in searches]
            )
        )

    results = evaluate_distinct([search.experiments() for search in searches])
    best_fits = [search.winner(results) for search in searches]
    holdout_groups = [
        [fit.tested_on(subset) for subset in holdout_sets] if fit else []
        for fit in best_fits
    ]
    if any(holdout_groups):
        results = results.unionByName(evaluate_distinct(holdout_groups))
    reports = []
    for search, best_fit, holdout_experiments in zip(
        searches, best_fits, holdout_groups
    ):
        in_search = col("experiment_key").isin(
            list(map(repr, [*search.experiments(), *holdout_experiments]))
        )
        reports.append(
            _build_report(study, search, best_fit, results.filter(in_search))
        )
    return reports

"""Run experiments: fit each distinct model once, score the held-out documents and compute metrics."""

from __future__ import annotations

import threading
from collections import defaultdict, deque
from collections.abc import Collection, Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from bugsift.models.study import Experiment, DataSubset, Study, Target
from bugsift.operators.metrics import RATIOS, metrics_report, pr_areas, with_ratios
from bugsift.operators.relational import broadcast_if_small, union_all
from bugsift.runtime import run_concurrently
from bugsift.sources.store import Table
from bugsift.sources.workspace import checkpoint

AREAS = {"auc": "score", "auc_margin": "margin"}
PR_AREAS = {"pr_area": "score", "pr_area_margin": "margin"}
PARAMETERS = (
    "smoothing",
    "num_trees",
    "max_depth",
    "max_bins",
    "reg_param",
    "max_iter",
)

# Schema of the experiment metadata in each result row. Hyperparameters of other model families are null.
DESCRIPTION = pa.schema(
    {
        "experiment": pa.int32(),
        "experiment_key": pa.string(),
        "model": pa.string(),
        "learner": pa.string(),
        "corpus": pa.string(),
        "features": pa.string(),
        "held_out": pa.string(),
        "smoothing": pa.float64(),
        "num_trees": pa.int32(),
        "max_depth": pa.int32(),
        "max_bins": pa.int32(),
        "reg_param": pa.float64(),
        "max_iter": pa.int32(),
        "train_rows": pa.int64(),
        "test_rows": pa.int64(),
        "test_bugs": pa.int64(),
    }
)


def _part_name(subset: DataSubset) -> str:
    return (
        "fold" + "".join(map(str, subset.folds))
        if subset.folds
        else subset.tuning_side or subset.side
    )


def describe_experiments(
    study: Study, experiments: Sequence[Experiment], metrics_df: DataFrame
) -> DataFrame:
    """Return one row of ``DESCRIPTION`` metadata per experiment, left-joined to its row in ``metrics_df``."""
    rows = [
        {
            "experiment": index,
            "experiment_key": repr(experiment),
            "model": experiment.fit.learner.name,
            "learner": repr(experiment.fit.learner),
            "corpus": experiment.fit.rows.corpus,
            "features": experiment.fit.features,
            "held_out": _part_name(experiment.held_out),
            **asdict(experiment.fit.learner),
            "train_rows": study.size(experiment.fit.rows).documents,
            "test_rows": study.size(experiment.held_out).documents,
            "test_bugs": study.size(experiment.held_out).bugs,
        }
        for index, experiment in enumerate(experiments)
    ]
    metadata_df = study.spark.createDataFrame(pa.Table.from_pylist(rows, DESCRIPTION))
    return metadata_df.join(
        broadcast_if_small(metrics_df, len(experiments)), "experiment", "left"
    )


def predict(
    study: Study, experiments: Sequence[Experiment], keep: Sequence[str] = ()
) -> DataFrame:
    """Score held-out documents, retaining the ``keep`` columns. ``experiment`` is an index into ``experiments``."""

    def predict_family(family: type) -> DataFrame:
        members = {
            index: exp
            for index, exp in enumerate(experiments)
            if isinstance(exp.fit.learner, family)
        }
        specs = list(dict.fromkeys(exp.fit for exp in members.values()))
        targets = [
            Target(index, specs.index(exp.fit), exp.held_out)
            for index, exp in members.items()
        ]
        return family.fit_all(study, specs).predict(study, targets, keep)

    families = dict.fromkeys(type(exp.fit.learner) for exp in experiments)
    return union_all(*run_concurrently(study.spark, predict_family, families))


def _build_report(
    study: Study,
    experiments: Sequence[Experiment],
    predictions: DataFrame,
    with_pr_areas: bool,
) -> DataFrame:
    predictions = checkpoint(predictions) if with_pr_areas else predictions
    metrics_df, masked_cols = metrics_report(predictions, ["experiment"], AREAS), RATIOS
    if with_pr_areas:
        metrics_df = metrics_df.join(
            pr_areas(predictions, ["experiment"], PR_AREAS), "experiment"
        )
        masked_cols += tuple(PR_AREAS)
    report = with_ratios(describe_experiments(study, experiments, metrics_df))
    is_valid = coalesce("all_scored", lit(True))
    return report.withColumns(
        {name: when(is_valid, col(name)) for name in masked_cols}
    ).drop("all_scored", "experiment")


def evaluate_experiments(
    study: Study, experiments: Sequence[Experiment], with_pr_areas: bool = False
) -> DataFrame:
    """Return one row per experiment with metadata, confusion counts, ratios, ROC AUC and optionally PR AUC.

    Ratios and AUCs are null if any score is non-finite, which can happen without smoothing.
    """
    return _build_report(study, experiments, predict(study, experiments), with_pr_areas)


def evaluate_for_metrics(
    study: Study, experiments: Sequence[Experiment], metrics: Collection[str]
) -> DataFrame:
    """Like ``evaluate_experiments``, but rank documents only by the score columns that ``metrics`` require."""
    score_cols = AREAS | PR_AREAS
    unused_cols = set(score_cols.values()) - {score_cols[metric] for metric in metrics}
    constant_scores = {
        column: when(col(column).isNotNull(), 0.0) for column in unused_cols
    }
    predictions = predict(study, experiments).withColumns(constant_scores)
    report = _build_report(
        study, experiments, predictions, any(metric in PR_AREAS for metric in metrics)
    )
    return report.drop(
        *(name for name, column in score_cols.items() if column in unused_cols)
    )


def _load_results(
    study: Study, experiments: Sequence[Experiment], results: Table
) -> DataFrame:
    """Load the experiments' stored results, excluding those with a different data fingerprint."""
    is_requested = col("experiment_key").isin(list(map(repr, experiments)))
    return results.read().filter(
        is_requested & (col("fingerprint") == study.fingerprint)
    )


def get_pending_experiments(
    study: Study, experiments: Sequence[Experiment], results: Table
) -> list[Experiment]:
    """Return the distinct experiments that have no stored result for this study's data."""
    rows = (
        _load_results(study, experiments, results).select("experiment_key").collect()
        if results.exists()
        else []
    )
    completed_keys = {row.experiment_key for row in rows}
    return [
        experiment
        for experiment in dict.fromkeys(experiments)
        if repr(experiment) not in completed_keys
    ]


def _append_results(
    study: Study,
    scored_groups: Sequence[tuple[Sequence[Experiment], DataFrame]],
    results: Table,
) -> None:
    experiments, predictions = [], []
    for group, scores in scored_groups:
        predictions.append(
            scores.withColumn("experiment", col("experiment") + len(experiments))
        )
        experiments += group
    report = _build_report(
        study, experiments, union_all(*predictions), with_pr_areas=False
    )
    results.append(report.withColumn("fingerprint", lit(study.fingerprint)).coalesce(1))


def evaluate_resumably(
    study: Study,
    experiments: Sequence[Experiment],
    results: Table,
    *,
    budget: int | None = None,
) -> DataFrame:
    """Like ``evaluate_experiments``, but skip experiments already in ``results`` and save the rest as they finish.

    Experiments that share training passes finish as a group, and groups run concurrently. Groups that
    finish during a write are batched into the next write. At most ``budget`` experiments are run; a
    later call resumes with the rest.
    """
    groups = defaultdict(list)
    write_queue = deque()
    write_lock = threading.Lock()
    for experiment in get_pending_experiments(study, experiments, results)[:budget]:
        groups[experiment.fit.learner.shared_work(experiment.fit)].append(experiment)

    def run_group(group: Sequence[Experiment]) -> None:
        write_queue.append((group, predict(study, group)))
        with write_lock:
            if batch := [write_queue.popleft() for _ in range(len(write_queue))]:
                _append_results(study, batch, results)

    run_concurrently(study.spark, run_group, groups.values())
    return _load_results(study, experiments, results)

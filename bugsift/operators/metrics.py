"""Confusion counts, classification metrics, and exact ROC and precision-recall curves.

Inputs have a 0/1 ``label``, a 0/1 ``prediction`` and a ``copies`` weight. The positive class is 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    desc,
    floor,
    lit,
    posexplode,
    rint,
    try_divide,
    when,
)

from bugsift.functions.counting import weighted_count_if, total
from bugsift.functions.ratios import accuracy, f1_score, precision, safe_divide, recall
from bugsift.operators.ordering import running_totals

OUTCOMES = ("tp", "tn", "fp", "fn")
RATIOS = ("bug_precision", "bug_recall", "f1", "accuracy")

# Scores are rounded to nine decimals and bucketed into bands of 0.001, so a band has at most a million values.
RANK_DECIMALS = 9
BANDS_PER_UNIT = 1000


def outcome() -> Column:
    """Classify a prediction as ``TP``, ``TN``, ``FP`` or ``FN``."""
    is_correct = col("label") == col("prediction")
    pred_positive = col("prediction") == 1
    return (
        when(is_correct & pred_positive, "TP")
        .when(is_correct, "TN")
        .when(pred_positive, "FP")
        .otherwise("FN")
    )


def filter_outcome(predictions: DataFrame, *outcomes: str) -> DataFrame:
    """Add an ``outcome`` column and keep the rows that match one of ``outcomes``."""
    return predictions.withColumn("outcome", outcome()).filter(
        col("outcome").isin(*outcomes)
    )


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``tn``, ``fp`` and ``fn`` for each group in one pass."""
    grouped = predictions.withColumn("outcome", outcome()).groupBy(*by)
    return grouped.agg(
        *(
            weighted_count_if(col("outcome") == name.upper()).alias(name)
            for name in OUTCOMES
        )
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and accuracy to confusion counts. Null counts are filled with 0."""
    tp, tn, fp, fn = map(col, OUTCOMES)
    return (
        counts.fillna(0, list(OUTCOMES))
        .withColumns({"bug_precision": precision(tp, fp), "bug_recall": recall(tp, fn)})
        .withColumn("f1", f1_score(col("bug_precision"), col("bug_recall")))
        .withColumn("accuracy", accuracy(tp, fp, tn, fn))
    )


def round_score(score: Column) -> Column:
    """Round to ``RANK_DECIMALS``, using the slower decimal-based ``round`` only for near-halfway or large values."""
    scaled = score * 10.0**RANK_DECIMALS
    can_use_rint = (F.abs(scaled) < 1e13) & (F.abs(scaled - rint(scaled)) < 0.49)
    return when(can_use_rint, rint(scaled) / 10.0**RANK_DECIMALS + 0.0).otherwise(
        F.round(score, RANK_DECIMALS)
    )


def _merge_ranked_partials(
    partials: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial AUC aggregates, adding the pairs in which a positive outranks a negative in a lower partial."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(
        F.sum(col("tn") + col("fp")).over(preceding_window).cast("double"), lit(0.0)
    )
    ranked = partials.withColumn(
        "wins", col("wins") + (col("tp") + col("fn")) * negatives_below
    )
    sums = [F.sum(name).alias(name) for name in (*OUTCOMES, "wins")]
    return ranked.groupBy(*keys).agg(*sums, bool_and("all_scored").alias("all_scored"))


def metrics_report(
    predictions: DataFrame, by: Sequence[str], areas: Mapping[str, str]
) -> DataFrame:
    """Compute each group's confusion counts, classification metrics and ROC AUCs in one scan.

    ``areas`` maps each output AUC column to its score column. AUC is the fraction of (bug, non-bug)
    pairs in which the bug scores higher, with ties counting half. It is null if a class is absent or
    a score is null; ``all_scored`` is false in the latter case. Pairs are counted without being
    materialized: first per score, then per score band, then across bands.
    """
    scores = posexplode(
        array(*(round_score(col(score_col)) for score_col in areas.values()))
    )
    unpivoted = predictions.select(
        *by, "label", "prediction", "copies", scores.alias("ranking", "value")
    )
    pair_count = (col("tp") + col("fn")).cast("double") * (col("tn") + col("fp"))
    score_counts = confusion_counts(unpivoted, [*by, "ranking", "value"]).withColumns(
        {
            "wins": pair_count / 2,
            "all_scored": col("value").isNotNull(),
            "band": floor(col("value") * BANDS_PER_UNIT),
        }
    )
    band_counts = _merge_ranked_partials(
        score_counts, [*by, "ranking", "band"], "value"
    )
    totals = _merge_ranked_partials(
        band_counts.repartition(*by) if by else band_counts, [*by, "ranking"], "band"
    )
    auc = when(col("all_scored"), try_divide("wins", pair_count))
    report = totals.groupBy(*by, *OUTCOMES).agg(
        bool_and("all_scored").alias("all_scored"),
        *(
            F.max(when(col("ranking") == i, auc)).alias(name)
            for i, name in enumerate(areas)
        ),
    )
    return with_ratios(report)


def threshold_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``bugs`` and ``nugs`` at each distinct ``threshold``, and cumulative ``tp`` and ``fp`` at or above it."""
    counts = predictions.groupBy(*by, "threshold").agg(
        weighted_count_if(col("label") == 1).alias("bugs"),
        weighted_count_if(col("label") == 0).alias("nugs"),
    )
    return running_totals(counts, [desc("threshold")], {"tp": "bugs", "fp": "nugs"}, by)


def pr_areas(
    predictions: DataFrame, by: Sequence[str], areas: Mapping[str, str]
) -> DataFrame:
    """Compute each group's precision-recall AUCs, which are null if the group has no positives.

    ``areas`` maps each output AUC column to its score column. Each curve has one point per distinct
    score, starts at the precision of its first point, and is integrated with the trapezoidal rule.
    """
    scores = posexplode(array(*areas.values())).alias("ranking", "threshold")
    points = threshold_counts(
        predictions.select(*by, "label", "copies", scores), [*by, "ranking"]
    )
    tp, fp, pos, neg = map(col, ("tp", "fp", "bugs", "nugs"))
    curr_prec = precision(tp, fp)
    prev_prec = when(tp + fp == pos + neg, curr_prec).otherwise(
        precision(tp - pos, fp - neg)
    )

    def compute_auc(curve_index: int) -> Column:
        in_curve = col("ranking") == curve_index
        return try_divide(
            F.sum(when(in_curve, pos * (curr_prec + prev_prec) / 2)),
            total(when(in_curve, pos)),
        )

    return points.groupBy(*by).agg(
        *(compute_auc(i).alias(name) for i, name in enumerate(areas))
    )


def roc_points(
    predictions: DataFrame, positive_count: int, negative_count: int
) -> DataFrame:
    """Compute recall, false-positive rate, precision and F1 at every distinct ``threshold`` of one model."""
    tp, fp = col("tp"), col("fp")
    points = threshold_counts(predictions).select(
        "threshold",
        "tp",
        "fp",
        safe_divide(tp, lit(positive_count)).alias("bug_recall"),
        safe_divide(fp, lit(negative_count)).alias("fp_rate"),
        precision(tp, fp).alias("bug_precision"),
    )
    return points.withColumn("f1", f1_score(col("bug_precision"), col("bug_recall")))

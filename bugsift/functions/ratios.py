"""Classification metrics from confusion matrix counts. Results are unrounded, and 0 when the denominator is 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precision(tp: Column, fp: Column) -> Column:
    """Return the fraction of predicted bugs that are actual bugs."""
    return safe_divide(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    """Return the fraction of actual bugs that were predicted as bugs."""
    return safe_divide(tp, tp + fn)


def f1_score(bug_precision: Column, bug_recall: Column) -> Column:
    """Return the harmonic mean of precision and recall."""
    return safe_divide(2 * bug_precision * bug_recall, bug_precision + bug_recall)


def accuracy(tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
    """Return the fraction of predictions that are correct."""
    return safe_divide(tp + tn, tp + tn + fp + fn)

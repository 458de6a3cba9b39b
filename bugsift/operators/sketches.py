"""Approximate statistics from small, mergeable sketches of rows weighted by ``copies``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    try_divide,
    when,
)

from bugsift.functions.counting import weighted_count_if
from bugsift.operators.relational import broadcast_if_small
from bugsift.runtime import register_pickle_by_value
from bugsift.sources.workspace import checkpoint

register_pickle_by_value(__name__)

# AUC error allowed from binning scores. Downsampling to STEPS_PER_CLASS steps per class adds up to 0.001 more.
MAX_BINNING_ERROR = 0.002
STEPS_PER_CLASS = 250

# Candidate resolutions, in bins per unit of asinh(score). The first one that meets the error bound is used.
CELL_DENSITIES = (1e4, 1e7, 1e10, 1e13)

TERM_COUNTS = pa.schema({"term": pa.string(), "copies": pa.int64()})


def weighted_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the weighted nearest-rank percentile for each group and ``pct``, with the group's total ``documents``.

    This builds a histogram, so ``value_col`` should have low cardinality, e.g. document lengths.
    """
    histogram = df.groupBy(*by, value_col).agg(F.sum("copies").alias("copies"))
    window = Window.partitionBy(*by)
    sums = {
        "documents": F.sum("copies").over(window),
        "so_far": F.sum("copies").over(window.orderBy(value_col)),
    }
    cumulative = histogram.withColumns(sums).withColumn(
        "pct", explode(lit(list(percentiles)))
    )
    candidates = cumulative.filter(
        100.0 * col("so_far") >= col("pct") * col("documents").cast("double")
    )
    return candidates.groupBy(*by, "pct", "documents").agg(
        F.min(value_col).alias(value_col)
    )


def _prune_term_counts(counts: pa.Table, capacity: int) -> pa.Table:
    """Sum counts per term, then decrement them equally to keep at most ``capacity`` terms (Misra and Gries, 1982)."""
    summed = counts.group_by("term", use_threads=False).aggregate([("copies", "sum")])
    ranked = summed.sort_by([("copies_sum", "descending")])
    decrement = ranked["copies_sum"][capacity] if len(ranked) > capacity else 0
    return pa.table(
        [ranked["term"], pc.subtract(ranked["copies_sum"], decrement)],
        schema=TERM_COUNTS,
    )[:capacity]


def _summarize_terms(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's frequent-term sketch per label, plus a null-term row with the label's total stem count."""
    sketches, totals = {}, {}
    for batch in batches:
        for label in pc.unique(batch["label"]).to_pylist():
            label_batch = batch.filter(pc.equal(batch["label"], label))
            copies = label_batch["copies"].take(
                pc.list_parent_indices(label_batch["stems"])
            )
            counts = pa.table(
                [pc.list_flatten(label_batch["stems"]), copies], schema=TERM_COUNTS
            )
            sketches[label] = _prune_term_counts(
                pa.concat_tables([sketches.get(label, counts[:0]), counts]), capacity
            )
            totals[label] = totals.get(label, 0) + pc.sum(copies, min_count=0).as_py()
    for label, sketch in sketches.items():
        counts = pa.concat_tables(
            [sketch, pa.table([[None], [totals[label]]], schema=TERM_COUNTS)]
        )
        yield from counts.append_column(
            "label", pa.repeat(pa.scalar(label, pa.int32()), len(counts))
        ).to_batches()


def frequent_terms(documents: DataFrame, capacity: int) -> DataFrame:
    """Return a ``count_estimate`` for each sketched ``term`` per ``label``, with the label's exact ``total_stems``.

    Estimates undercount by at most ``total_stems / capacity``.
    """
    sketches = documents.select("label", "copies", "stems").mapInArrow(
        lambda batches: _summarize_terms(batches, capacity),
        "term string, copies bigint, label int",
    )
    merged = checkpoint(
        sketches.groupBy("label", "term").agg(F.sum("copies").alias("count_estimate"))
    )
    totals = merged.filter("term IS NULL").select(
        "label", col("count_estimate").alias("total_stems")
    )
    return merged.filter("term IS NOT NULL").join(
        broadcast_if_small(totals, 2), "label"
    )


def _score_histogram(scores: DataFrame, curve_keys: Sequence[str]) -> DataFrame:
    """Build a normalized score histogram per curve and class, refining the bins to meet ``MAX_BINNING_ERROR``."""
    curve_window = Window.partitionBy(*curve_keys)
    for resolution in CELL_DENSITIES:
        bins = scores.groupBy(
            *curve_keys, floor(asinh("value") * resolution).alias("cell")
        ).agg(
            weighted_count_if(col("label") == 1).alias("bugs"),
            weighted_count_if(col("label") == 0).alias("nugs"),
            (F.min("value") < F.max("value")).alias("pooled"),
        )
        fractions = {
            name: try_divide(name, F.sum(name).over(curve_window))
            for name in ("bugs", "nugs")
        }
        histogram = checkpoint(bins.withColumns(fractions))
        errors = (
            histogram.filter("pooled")
            .groupBy(*curve_keys)
            .agg(expr("sum(bugs * nugs) / 2 AS error"))
        )
        if errors.filter(col("error") > MAX_BINNING_ERROR).isEmpty():
            break
    return histogram


def approx_roc_auc(
    predictions: DataFrame, by: Sequence[str], areas: Mapping[str, str]
) -> DataFrame:
    """Approximate each group's ROC AUCs from a score histogram, avoiding a full sort.

    ``areas`` maps each output AUC column to its score column. AUC is null if a class is absent.
    """
    scores = posexplode(array(*areas.values())).alias("ranking", "value")
    curve_keys = [*by, "ranking"]
    histogram = _score_histogram(
        predictions.select(*by, "label", "copies", scores), curve_keys
    )

    window = Window.partitionBy(*curve_keys).orderBy("cell")
    cdf_bounds = [
        F.sum(name).over(window) - offset
        for name in ("bugs", "nugs")
        for offset in (col(name), 0)
    ]
    quantized = histogram.withColumn(
        "step", array(*(floor(bound * STEPS_PER_CLASS) for bound in cdf_bounds))
    )
    sums = (F.sum(name).alias(name) for name in ("bugs", "nugs"))
    points = quantized.groupBy(*curve_keys, "step").agg(
        F.min("cell").alias("cell"), *sums
    )
    contributions = points.withColumn(
        "wins", col("bugs") * (F.sum("nugs").over(window) - col("nugs") / 2)
    )

    def compute_auc(curve_index: int) -> Column:
        return F.round(F.sum(when(col("ranking") == curve_index, col("wins"))), 9)

    return contributions.groupBy(*by).agg(
        *(compute_auc(i).alias(name) for i, name in enumerate(areas))
    )

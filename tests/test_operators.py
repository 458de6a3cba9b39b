"""Tests for the expansion, ordering and metrics operators across multiple partitions."""

import itertools
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from bugsift.operators.corpus import validate_class_counts
from bugsift.operators.expansion import expand_copies
from bugsift.operators.metrics import (
    confusion_counts,
    metrics_report,
    pr_areas,
    with_ratios,
)
from bugsift.operators.ordering import (
    index_rows,
    running_totals,
    top_n_copies_per_group,
    top_n_per_group,
)
from bugsift.operators.pages import issue_id_range
from tests.support import assert_rows, max_partition_rows, settings

PREDICTION_SCHEMA = (
    "part string, label int, prediction int, score double, copies bigint"
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_large_id_range_is_fully_expanded_across_partitions(spark):
    ranges_df = spark.createDataFrame(
        [(1, "AB", -3, 799_998)], ["range_id", "project", "first_no", "end_no"]
    )
    issues_df = issue_id_range(ranges_df)
    stats_df = issues_df.agg(count("*"), count_distinct("issue_id"), F.max("row_index"))
    assert stats_df.first() == (800_001, 800_001, 800_000)
    assert max_partition_rows(issues_df) < 200_000


def test_row_with_high_copy_count_is_expanded_across_partitions(spark):
    counts = [("hot", 800_001), ("edge", 10_000), ("over", 10_001), ("single", 1)]
    expanded_df = expand_copies(
        spark.createDataFrame(counts, "name string, copies bigint"), "name"
    )
    assert_rows(expanded_df.groupBy("name").count(), counts)
    assert max_partition_rows(expanded_df) < 200_000


def test_running_totals_span_range_partitions_and_reset_per_group(spark):
    rng = random.Random(3)
    sizes = {"hot": 700, "few": 3, None: 60}
    groups = {
        name: [rng.randint(-3, 9) for _ in range(size)] for name, size in sizes.items()
    }
    rows = [
        (name, -position, amount)
        for name, amounts in groups.items()
        for position, amount in enumerate(amounts)
    ]
    amounts_df = spark.createDataFrame(rows, "name string, at int, amount int")
    totals_df = running_totals(amounts_df, [desc("at")], {"sum": "amount"}, ["name"])
    expected_totals = itertools.chain.from_iterable(
        map(itertools.accumulate, groups.values())
    )
    assert_rows(totals_df, [(*row, total) for row, total in zip(rows, expected_totals)])


def test_row_index_is_contiguous_and_ordered_with_skewed_copy_counts(spark):
    counts = [(f"{i:03d}", 25_000 if i == 40 else i % 3 + 1) for i in range(100)]
    indexed_df = index_rows(
        spark.createDataFrame(counts, "name string, copies bigint"), ["name"]
    )
    assert_rows(
        indexed_df.select("row_index", "name"),
        enumerate(name for name, copies in counts for _ in range(copies)),
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group(spark, limit):
    df = spark.range(200_000).select((col("id") < 2).alias("small"), "id")
    expected = [
        (True, 1, 1),
        (True, 0, 2),
        *((False, 200_000 - rank, rank) for rank in range(1, limit + 1)),
    ]
    assert_rows(top_n_per_group(df, ["small"], [desc("id")], limit), expected)


def test_top_n_ranks_each_copy_separately(spark):
    df = spark.createDataFrame(
        [(0, "a", 2), (0, "b", 10**15), (0, "c", 1)],
        "part int, name string, copies bigint",
    )
    assert_rows(
        top_n_copies_per_group(df, ["part"], ["name"], 4),
        [(0, "a", 1), (0, "a", 2), (0, "b", 3), (0, "b", 4)],
    )


def test_ratios_are_zero_when_denominator_is_zero(spark):
    rows = [
        ("a", 1, 1, 0.0, 3),
        ("a", 0, 0, 0.0, 4),
        ("a", 0, 1, 0.0, 1),
        ("a", 1, 0, 0.0, 2),
        ("b", 0, 0, 0.0, 3),
    ]
    predictions_df = spark.createDataFrame(rows, PREDICTION_SCHEMA)
    expected = [
        ("a", 3, 4, 1, 2, 0.75, 0.6, 2 / 3, 0.7),
        ("b", 0, 3, 0, 0, 0.0, 0.0, 0.0, 1.0),
    ]
    assert_rows(with_ratios(confusion_counts(predictions_df, ["part"])), expected)
    assert_rows(
        with_ratios(confusion_counts(predictions_df.limit(0))),
        [(0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)],
    )


def test_roc_auc_edge_cases(spark):
    cases = {
        "tie": ([(1, 0.9, 1), (1, 0.5, 1), (0, 0.5, 1), (0, 0.1, 1)], 0.875),
        "one class": ([(1, 0.9, 1), (1, 0.5, 1)], None),
        "unscored": ([(1, 0.9, 1), (0, 0.5, 1), (0, None, 1)], None),
        "signed zero": ([(1, 0.0, 1), (0, -0.0, 1)], 0.5),
        "more pairs than a bigint holds": (
            [(1, 2.0, 10**12), (0, 1.0, 3 * 10**12), (0, 3.0, 10**12)],
            0.75,
        ),
    }
    rows = [
        (name, label, 0, score, copies)
        for name, (scored, _) in cases.items()
        for label, score, copies in scored
    ]
    report_df = metrics_report(
        spark.createDataFrame(rows, PREDICTION_SCHEMA), ["part"], {"auc": "score"}
    )
    assert_rows(
        report_df.select("part", "auc"),
        [(name, auc) for name, (_, auc) in cases.items()],
    )


def test_roc_and_pr_auc_match_mllib(spark):
    rng = random.Random(4)
    scores = [
        (label, round(rng.gauss(label, 2) * 100) / 10_000) for label in (0, 1) * 800
    ]
    rows = [("a", label, 0, score, rng.randint(1, 3)) for label, score in scores]
    predictions_df = spark.createDataFrame(rows, PREDICTION_SCHEMA)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="copies", numBins=0
    )
    for report_fn, metric in (
        (metrics_report, "areaUnderROC"),
        (pr_areas, "areaUnderPR"),
    ):
        expected = evaluator.setMetricName(metric).evaluate(predictions_df)
        assert report_fn(
            predictions_df, ["part"], {"area": "score"}
        ).first().area == pytest.approx(expected, abs=1e-12)


def test_class_count_validation_fails_on_dropped_row(spark):
    df = spark.createDataFrame(
        [("BUG", 2), ("NUG", 1), ("NUG", 3)], "classified string, copies bigint"
    )
    with pytest.raises(ValueError, match="'NUG' changed by -1"):
        validate_class_counts(df, df.filter("copies > 1"))

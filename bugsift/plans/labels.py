"""Jobs that profile the labels and check their quality before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    substring_index,
    when,
)

from bugsift.functions.counting import weighted_count_if, total
from bugsift.functions.issues import (
    BUG,
    binarize_label,
    encode_label,
    is_valid_issue_id,
)
from bugsift.operators.corpus import AUDITED, HAND, HAND_COLUMNS, with_label
from bugsift.operators.metrics import (
    OUTCOMES,
    confusion_counts,
    filter_outcome,
    with_ratios,
)
from bugsift.operators.ordering import running_totals
from bugsift.operators.relational import (
    incomplete_rows,
    table_shape,
    union_all,
    with_overall_row,
)
from bugsift.plans.inputs import CORPUS_TABLES, read_corpus, with_project
from bugsift.sources.tables import read_table

# Maximum digits in an issue number that is guaranteed to fit in a bigint.
MAX_NUMBER_DIGITS = 18


def collapse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize each label row's class to bug or non-bug, as both a string and a 0/1 label."""
    classified = col("classified")
    return read_table(spark, data_dir, "issue_labels").select(
        "issue_id",
        classified,
        binarize_label(classified).alias("binary_class"),
        encode_label(classified).alias("label"),
    )


def incomplete_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hand-labelled rows excluded from the corpus, listing their missing fields so they can be filled in."""
    return incomplete_rows(
        read_table(spark, data_dir, "hand_labelled").select(*HAND_COLUMNS), HAND_COLUMNS
    )


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and distinct ids in each of the corpus's three source tables."""
    return table_shape(
        {name: read_table(spark, data_dir, name) for name in CORPUS_TABLES}, "issue_id"
    )


def _reporter_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = with_label(read_table(spark, data_dir, "issue_labels"))
    return labels.withColumns(
        {"prediction": encode_label(col("issue_type")), "copies": lit(1)}
    )


def misfiled_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audited non-bugs filed as bugs (FP) and the audited bugs filed as another type (FN)."""
    misclassified = filter_outcome(_reporter_predictions(spark, data_dir), "FP", "FN")
    return misclassified.select("issue_id", "classified", "issue_type", "outcome")


def tracker_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline metrics by scoring reported issue types against audited labels, per project and overall."""
    predictions = with_project(
        _reporter_predictions(spark, data_dir).filter(col("issue_id").isNotNull())
    )
    overall_aggs = (total(name).alias(name) for name in OUTCOMES)
    return with_ratios(
        with_overall_row(confusion_counts(predictions, ["project"]), *overall_aggs)
    )


def class_by_tracker_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reported issue types and audited classes, with each cell's share of its type and class totals."""
    labels = read_table(spark, data_dir, "issue_labels").fillna("(none)")
    crosstab = labels.groupBy("issue_type", "classified").agg(
        count("*").alias("row_count")
    )
    partition_keys = {"share_of_type": "issue_type", "share_of_class": "classified"}
    return crosstab.withColumns(
        {
            name: col("row_count") / F.sum("row_count").over(Window.partitionBy(key))
            for name, key in partition_keys.items()
        }
    )


def reconcile_labels_and_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched ids, unmatched ids and output rows per project for an inner join of labels and summaries.

    The join cardinality is computed from per-id counts without running the join.
    """
    ids = union_all(
        read_table(spark, data_dir, "issue_labels").select(
            "issue_id", lit(1).alias("labels")
        ),
        read_table(spark, data_dir, "issue_summaries").select(
            "issue_id", lit(1).alias("summaries")
        ),
    ).filter(col("issue_id").isNotNull())
    counts_per_id = ids.groupBy("issue_id").agg(
        count("labels").alias("labels"), count("summaries").alias("summaries")
    )
    label_count = col("labels")
    summary_count = col("summaries")
    return (
        with_project(counts_per_id)
        .groupBy("project")
        .agg(
            F.sum(label_count).alias("label_rows"),
            F.sum(summary_count).alias("summary_rows"),
            count_if((label_count > 0) & (summary_count > 0)).alias("matched_ids"),
            count_if(summary_count == 0).alias("label_only_ids"),
            count_if(label_count == 0).alias("summary_only_ids"),
            F.sum(label_count * summary_count).alias("joined_rows"),
        )
    )


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues labelled as both bug and non-bug in the corpus, with the origins of their rows."""
    is_audited = col("origin") == AUDITED
    grouped_by_issue = with_label(read_corpus(spark, data_dir)).groupBy("issue_id")
    label_counts = grouped_by_issue.agg(
        weighted_count_if(col("label") == 1).alias("bug_rows"),
        weighted_count_if(col("label") == 0).alias("nug_rows"),
        when(bool_and(is_audited), AUDITED)
        .when(bool_or(is_audited), "both")
        .otherwise(HAND)
        .alias("origins"),
    )
    return label_counts.filter((col("bug_rows") > 0) & (col("nug_rows") > 0))


def hand_label_runs(
    spark: SparkSession, data_dir: str, min_issues: int = 20
) -> DataFrame:
    """Find long runs of issues hand-labelled BUG within each project, in issue number order.

    Such a run usually indicates a spreadsheet fill-down. Runs are detected with the gaps-and-islands
    pattern: bugs with the same running count of non-bugs belong to the same run.
    """
    issue_id = col("issue_id")
    hand_labels = read_table(spark, data_dir, "hand_labelled")
    valid_labels = hand_labels.filter(
        col("classified").isNotNull() & is_valid_issue_id(issue_id, MAX_NUMBER_DIGITS)
    )
    issues = (
        with_project(valid_labels)
        .groupBy(
            "project", substring_index(issue_id, "-", -1).cast("long").alias("number")
        )
        .agg(bool_or(col("classified") != BUG).cast("int").alias("breaks"))
    )
    bugs = running_totals(issues, ["number"], {"run": "breaks"}, by=["project"]).filter(
        col("breaks") == 0
    )
    runs = bugs.groupBy("project", "run").agg(
        F.min("number").alias("first_no"),
        F.max("number").alias("last_no"),
        count("*").alias("issues"),
    )
    return runs.filter(col("issues") >= min_issues).drop("run")


JOBS = (
    collapse_labels,
    incomplete_hand_labels,
    table_shapes,
    misfiled_issues,
    tracker_type_metrics,
    class_by_tracker_type,
    reconcile_labels_and_summaries,
    conflicting_labels,
    hand_label_runs,
)

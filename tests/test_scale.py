"""Scalability tests for jobs running on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from bugsift.jobs import discover_jobs
from bugsift.operators import relational, skew, vocabulary
from bugsift.operators.pages import found_summaries
from bugsift.operators.skew import find_hot_keys, lookup_join, spread
from bugsift.operators.vocabulary import join_terms
from bugsift.plans.corpus import class_counts, split_corpus
from bugsift.plans.evaluation import evaluate_naive_bayes
from bugsift.plans.inputs import read_requested_issues
from bugsift.sources.tables import read_table
from tests.brute_force import corpus
from tests.support import assert_rows, max_partition_rows, settings, write_tables
from tests.test_exact_jobs import EXPECTED

JOBS = discover_jobs()
NO_AUTO_OPTIMIZATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_avoids_partition_skew_on_hot_key(spark, how):
    skewed_df = spark.range(0, 240_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN '5' WHEN id % 3 = 1 THEN NULL ELSE string(id) END AS key",
        "id",
    )
    lookup_df = spark.range(120_000).selectExpr("string(id) AS key", "-id AS value")
    assert find_hot_keys(skewed_df, "key") == ["5"]
    with settings(spark, NO_AUTO_OPTIMIZATION_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, "key", ["5"], how)
        assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 35_000
        )


def test_spread_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(0, 100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.parametrize(
    "name",
    [
        "corpus_from_csv_files",
        "harvest_new_issues",
        "merge_label_uploads",
        "old_model_on_hand_labels",
        "stream_join_labels",
    ],
)
def test_results_are_independent_of_hot_key_selection(spark, tables, monkeypatch, name):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(skew, "shuffle_width", lambda _: 10_000)
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": "1000", **NO_AUTO_OPTIMIZATION_CONF},
    ):
        assert_rows(JOBS[name](spark, tables.folder), EXPECTED[name](tables))


def test_large_join_fanout_is_counted_without_materializing_pairs(spark, tmp_path):
    labels = [("AB-1", "BUG", None)] * 90_000 + [("AB-1", "RFE", None)] * 10_000
    tables = write_tables(
        tmp_path,
        issue_labels=labels,
        issue_summaries=[("AB-1", "crash on save", None)] * 50_000,
    )
    old_counts_df = class_counts(spark, tables.folder).filter("corpus = 'old'")
    assert_rows(
        old_counts_df,
        [("old", "BUG", 4_500_000_000, 0.9), ("old", "NUG", 500_000_000, 0.1)],
    )
    for row in evaluate_naive_bayes(spark, tables.folder).collect():
        assert row.train_rows + row.tp + row.tn + row.fp + row.fn == 5_000_000_000
    class_sizes = {1: 4_500_000_000, 0: 500_000_000}
    terms = [
        (label, term, size, 2 * size)
        for label, size in class_sizes.items()
        for term in ("crash", "save")
    ]
    assert_rows(JOBS["approx_frequent_terms"](spark, tables.folder), terms)
    lengths = [
        ("audited", label, pct, size, 2)
        for label, size in class_sizes.items()
        for pct in (25, 50, 75, 90, 99)
    ]
    assert_rows(JOBS["approx_length_quantiles"](spark, tables.folder), lengths)


def test_approx_auc_handles_large_join_fanout_without_materializing_pairs(
    spark, tmp_path
):
    test_id = next(
        f"AB-{n}"
        for n in range(99)
        if corpus.train_test_split([corpus.Document(f"AB-{n}", "", "", "")], 1234)[1]
    )
    labels = [(test_id, "BUG", None)] * 90_000 + [(test_id, "RFE", None)] * 10_000
    tables = write_tables(
        tmp_path,
        issue_labels=labels,
        issue_summaries=[(test_id, "crash on save", None)] * 50_000,
    )
    auc_df = (
        JOBS["approx_auc"](spark, tables.folder)
        .filter("corpus = 'complete'")
        .drop("corpus", "features")
    )
    assert_rows(auc_df, [(5_000_000_000, 4_500_000_000, 0.5, 0.5)] * 2)


def test_many_to_many_join_output_is_balanced_across_partitions(spark, tmp_path):
    summaries = [("AB-1", f"crash {i}", None) for i in range(2000)]
    tables = write_tables(
        tmp_path, issue_labels=[("AB-1", "BUG", None)] * 2000, issue_summaries=summaries
    )
    corpus_df = split_corpus(spark, tables.folder)
    assert (
        corpus_df.count() == 8_000_000
        and max_partition_rows(corpus_df) <= 2 * 8_000_000 / 8
    )


def test_unskewed_input_uses_single_join(spark, sample_tables, capsys):
    plan = explain_plan(split_corpus(spark, sample_tables.folder), capsys)
    assert (
        len(re.findall(r"\) \w+Join", plan)) == 1
        and len(re.findall(r"\) Scan parquet", plan)) == 3
    )


def test_join_terms_avoids_partition_skew_on_hot_term(spark, monkeypatch):
    tokens_df = spark.range(0, 240_000, numPartitions=8).selectExpr(
        "0 AS model", "string(if(id % 3 = 0, 0, id)) AS term"
    )
    weights_df = spark.range(200_000).selectExpr(
        "0 AS model", "string(id) AS term", "id + 1 AS weight"
    )
    agg_exprs = count("*"), F.sum("weight")
    expected = (
        tokens_df.join(weights_df, ["model", "term"], "left").agg(*agg_exprs).collect()
    )
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 1000)
    with settings(spark, NO_AUTO_OPTIMIZATION_CONF):
        joined_df = join_terms(tokens_df, weights_df, ["model"], 200_000)
        assert (
            joined_df.agg(*agg_exprs).collect() == expected
            and max_partition_rows(joined_df) < 25_000
        )


@pytest.mark.parametrize(
    "name",
    [
        "lookup_issue_pages",
        "harvest_coverage",
        "extract_page_titles",
        "cut_title_summaries",
    ],
)
def test_page_html_is_parsed_at_most_once_and_never_shuffled(
    spark, tables, capsys, name
):
    plan = explain_plan(JOBS[name](spark, tables.folder), capsys)
    exchange_inputs = re.findall(r"\) (?:Broadcast)?Exchange\nInput.*", plan)
    assert exchange_inputs and not any(
        "html#" in columns for columns in exchange_inputs
    )
    assert plan.count("regexp_extract_all") <= 1


@pytest.mark.parametrize(
    "name", ["fit_vocabulary", "top_terms_per_project", "approx_vocabulary_size"]
)
def test_each_text_table_is_stemmed_once(spark, tables, capsys, monkeypatch, name):
    monkeypatch.setattr(vocabulary, "checkpoint", lambda df: df)
    plan = explain_plan(JOBS[name](spark, tables.folder), capsys)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == plan.count("lower(") == 2
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin|issue_type|row_index", plan
    )


def test_ids_expanded_from_small_table_of_large_ranges_are_not_broadcast(
    spark, tmp_path, capsys
):
    folder = write_tables(tmp_path, issue_ranges=[(1, "AB", 0, 10**10)]).folder
    ids_df = read_requested_issues(spark, folder).select("issue_id").distinct()
    assert "Broadcast" not in explain_plan(
        found_summaries(ids_df, read_table(spark, folder, "issue_pages")), capsys
    )


def test_job_unpersists_cached_dataframes(spark, tables):
    spark.catalog.clearCache()
    JOBS["most_telling_terms"](spark, tables.folder)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()

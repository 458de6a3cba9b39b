"""Jobs that compute approximate statistics using mergeable, bounded-size sketches.

Every sketch is weighted by ``copies``, so duplicate texts are stemmed and scored only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    size,
)

from bugsift.functions.counting import weighted_count_if, total
from bugsift.models.experiments import describe_experiments, predict
from bugsift.operators.corpus import CORPORA
from bugsift.operators.relational import with_overall_row
from bugsift.operators.sketches import (
    frequent_terms,
    approx_roc_auc,
    weighted_percentiles,
)
from bugsift.plans.design import BAYES_EXPERIMENTS
from bugsift.plans.inputs import open_study, read_stemmed_corpus
from bugsift.sources.workspace import checkpoint

LENGTH_PERCENTILES = (25, 50, 75, 90, 99)

# 2 ** 14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Tracking 10,000 terms bounds each count's error at 0.01% of all stems. The threshold is halfway between
# the frequency that must be reported (0.5%) and the frequency that must be excluded (0.4%).
TRACKED_TERMS = 10_000
FREQUENT_TERM_THRESHOLD = 0.0045


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each naive Bayes model's ROC AUC to within 0.003, using curves of up to about 1,000 points."""
    auc_columns = {"auc_estimate": "score", "auc_margin_estimate": "margin"}
    with open_study(spark, data_dir, CORPORA) as study:
        metrics = approx_roc_auc(
            predict(study, BAYES_EXPERIMENTS), ["experiment"], auc_columns
        )
        report = describe_experiments(study, BAYES_EXPERIMENTS, metrics)
        return checkpoint(
            report.select("corpus", "features", "test_rows", "test_bugs", *auc_columns)
        )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stem count per project and overall, to size the feature space before fitting."""
    occurrences = posexplode_outer("stems").alias("position", "term")
    stems = read_stemmed_corpus(spark, data_dir).select(
        "project", "copies", occurrences
    )
    project_stats = stems.groupBy("project").agg(
        weighted_count_if(coalesce("position", lit(0)) == 0).alias("documents"),
        weighted_count_if(col("term").isNotNull()).alias("stems"),
        hll_sketch_agg("term", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    sum_exprs = (total(name).alias(name) for name in ("documents", "stems"))
    overall_exprs = [*sum_exprs, hll_union_agg("sketch").alias("sketch")]
    estimate = coalesce(hll_sketch_estimate("sketch"), lit(0))
    return (
        with_overall_row(project_stats, *overall_exprs)
        .withColumn("distinct_estimate", estimate)
        .drop("sketch")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate stop words: stems that account for about 0.5% or more of the bug or non-bug text."""
    terms = frequent_terms(read_stemmed_corpus(spark, data_dir), TRACKED_TERMS)
    return terms.filter(
        col("count_estimate") >= FREQUENT_TERM_THRESHOLD * col("total_stems")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the stem count per summary, by origin and label.

    Raw naive Bayes scores decrease with length, so a length difference between classes is a reason to normalize.
    """
    lengths = read_stemmed_corpus(spark, data_dir).withColumn(
        "stem_count", size("stems")
    )
    return weighted_percentiles(
        lengths, ["origin", "label"], "stem_count", LENGTH_PERCENTILES
    )


JOBS = (
    approx_auc,
    approx_vocabulary_size,
    approx_frequent_terms,
    approx_length_quantiles,
)

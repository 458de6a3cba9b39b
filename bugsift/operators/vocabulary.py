"""Term statistics and vocabularies for documents with ``stems`` and ``copies`` columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    asc,
    broadcast,
    col,
    desc,
    inline,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from bugsift.functions.counting import weighted_count_if, total
from bugsift.functions.tokens import text_key
from bugsift.operators.relational import fits_broadcast
from bugsift.operators.skew import find_hot_keys, lookup_join
from bugsift.sources.workspace import checkpoint

MIN_DOCUMENTS = 2
MAX_TERMS = 262_144


def vocabulary_order() -> list[Column]:
    """Return the vocabulary sort order: descending frequency, with ties broken by code point."""
    return [desc("total_count"), asc("term")]


def term_statistics(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``doc_count`` and ``total_count`` per term, plus ``bug_count`` and ``nug_count`` for labelled data.

    After sorting a document's stems, a term's first occurrence is the one that differs from the previous
    stem. This lets document and occurrence counts share a single partial aggregation.
    """
    stems = col("stems")
    adjacent_pairs = arrays_zip(
        stems.alias("term"), array_prepend(stems, None).alias("previous")
    )
    occurrences = documents.withColumn("stems", sort_array(stems)).select(
        "*", inline(adjacent_pairs)
    )
    agg_exprs = [
        weighted_count_if(~col("term").eqNullSafe(col("previous"))).alias("doc_count"),
        total("copies").alias("total_count"),
    ]
    if "label" in documents.columns:
        agg_exprs += [weighted_count_if(col("label") == 1).alias("bug_count")]
        agg_exprs += [weighted_count_if(col("label") == 0).alias("nug_count")]
    return (
        occurrences.filter(col("term").isNotNull()).groupBy(*by, "term").agg(*agg_exprs)
    )


def _prefilter_by_frequency(
    terms: DataFrame, by: Sequence[str], max_size: int
) -> DataFrame:
    """Keep terms at least as frequent as their group's ``max_size``-th term, using a histogram of the counts.

    Each group gets its own vocabulary, so there are few groups and their cutoffs can be broadcast.
    """
    grouped = terms.withColumn(
        "group", struct(*by, col("term").isNull().alias("is_null"))
    )
    histogram = grouped.groupBy("group", "total_count").count()
    num_preceding = F.sum("count").over(
        Window.partitionBy("group").orderBy(desc("total_count"))
    ) - col("count")
    top_bins = histogram.withColumn("ahead", num_preceding).filter(
        col("ahead") < max_size
    )
    cutoffs = top_bins.groupBy("group").agg(F.min("total_count").alias("cutoff"))
    return (
        grouped.join(broadcast(cutoffs), "group")
        .filter("total_count >= cutoff")
        .select(*terms.columns)
    )


def select_vocabulary(
    term_stats: DataFrame,
    by: Sequence[str] = (),
    min_df: Column | int = MIN_DOCUMENTS,
    max_df: Column | int | None = None,
    max_size: int = MAX_TERMS,
) -> DataFrame:
    """Select the ``max_size`` most frequent terms within the document frequency bounds and add ``term_index``."""
    eligible = term_stats.filter(col("doc_count") >= min_df)
    if max_df is not None:
        eligible = eligible.filter(col("doc_count") <= max_df)
    eligible = checkpoint(eligible)
    if eligible.count() > max_size:
        eligible = _prefilter_by_frequency(eligible, by, max_size)
    term_index = (
        row_number().over(Window.partitionBy(*by).orderBy(*vocabulary_order())) - 1
    )
    return eligible.withColumn("term_index", term_index).filter(
        col("term_index") < max_size
    )


def fit_vocabulary(
    documents: DataFrame,
    by: Sequence[str] = (),
    min_df: int = MIN_DOCUMENTS,
    max_df: int | None = None,
    max_size: int = MAX_TERMS,
) -> DataFrame:
    """Build a vocabulary with term statistics for each group of documents."""
    return select_vocabulary(
        term_statistics(documents, by), by, min_df, max_df, max_size
    )


def unseen_terms(
    test_vocabulary: DataFrame, train_vocabulary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the test vocabulary rows whose term is not in the training vocabulary."""
    return test_vocabulary.join(train_vocabulary, [*by, "term"], "left_anti")


def collect_terms(vocabulary: DataFrame, by: str) -> dict[str, list[str]]:
    """Collect each group's terms to the driver in index order. Safe only because vocabulary size is bounded."""
    table = vocabulary.select(by, "term_index", "term").toArrow().sort_by("term_index")
    terms = defaultdict(list)
    for group, term in zip(table[by].to_pylist(), table["term"].to_pylist()):
        terms[group].append(term)
    return terms


def drop_unseen_tokens(documents: DataFrame, oov_terms: Sequence[str]) -> DataFrame:
    """Remove ``oov_terms`` from ``stems``, preserving order and duplicates, and count removals in ``dropped``."""
    remover = StopWordsRemover(
        inputCol="stems",
        outputCol="kept",
        stopWords=list(oov_terms),
        caseSensitive=True,
    )
    column_updates = {"stems": col("kept"), "dropped": size("stems") - size("kept")}
    return remover.transform(documents).withColumns(column_updates).drop("kept")


def join_terms(
    tokens: DataFrame,
    weights: DataFrame,
    by: Sequence[str],
    max_weight_rows: int,
    rows_per_term: int = 1,
) -> DataFrame:
    """Left-join ``tokens`` to their term ``weights``, which must have at most ``max_weight_rows`` rows.

    If ``weights`` is too large to broadcast, only the hot keys are broadcast and the rest use a shuffle join.
    """
    join_keys = [*by, "term"]
    if fits_broadcast(max_weight_rows):
        return tokens.join(broadcast(weights), join_keys, "left")
    composite_key = when(col("term").isNotNull(), to_json(struct(*join_keys)))
    keyed = tokens.withColumn("key", composite_key)
    lookup = weights.withColumn("key", composite_key).drop(*join_keys)
    return lookup_join(
        keyed, lookup, "key", find_hot_keys(keyed, "key"), "left", rows_per_term
    ).drop("key")


def sum_term_weights(
    documents: DataFrame, weights: DataFrame, by: Sequence[str], max_weight_rows: int
) -> DataFrame:
    """Replace ``stems`` with the per-document sum of each weight column and the match count, ``known_stems``.

    ``max_weight_rows`` must be a guaranteed upper bound on the row count of ``weights``. No document id is
    needed: exploded stems are re-aggregated by ``text_key`` before the shuffle, and rows that match on
    every column are deduplicated, with their ``copies`` summed.
    """
    weight_columns = weights.drop(*by, "term").columns
    keyed = documents.withColumn("text_key", text_key(col("stems")))
    copies = col("copies") if "copies" in documents.columns else lit(1)
    exploded = keyed.select("*", posexplode_outer("stems").alias("position", "term"))
    grouped = join_terms(exploded, weights, by, max_weight_rows).groupBy(
        *keyed.drop("stems", "copies").columns
    )
    total_copies = F.sum(when(col("position") > 0, 0).otherwise(copies))
    matched_count = total(when(col(weight_columns[0]).isNotNull(), copies))
    return grouped.agg(
        total_copies.alias("copies"),
        (matched_count / total_copies).cast("int").alias("known_stems"),
        *(
            (total(col(name) * copies) / total_copies).alias(name)
            for name in weight_columns
        ),
    )

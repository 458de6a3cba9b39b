"""Multiclass naive Bayes.

With add-one smoothing, a term adds ``ln(count + 1) - ln(class token count + vocabulary size)`` to a
class's score. The first part is zero unless the term occurs in the class, so only observed term-class
pairs are stored. The second depends only on the class, so the ranking of classes that share no term
with a document depends only on its number of in-vocabulary tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from bugsift.functions.counting import total
from bugsift.functions.tokens import text_key
from bugsift.models.naive_bayes import ROUNDING_DECIMALS
from bugsift.operators.corpus import class_counts
from bugsift.operators.relational import broadcast_if_small, sum_per_key, union_all
from bugsift.operators.vocabulary import (
    MAX_TERMS,
    join_terms,
    select_vocabulary,
    term_statistics,
)
from bugsift.sources.workspace import checkpoint


def _best_class(gain: Column) -> Column:
    """Build an aggregate that selects the top-scoring ``predicted`` class, breaking ties in code point order."""
    score = F.round(
        col("log_prior") - col("known") * col("cost") + gain, ROUNDING_DECIMALS
    )
    return F.min(when(score.isNotNull(), struct((-score).alias("loss"), "predicted")))


def predict_categories(
    train: DataFrame, test: DataFrame, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Train on the ``classified`` label and replace the test documents' ``stems`` with ``predicted``.

    Duplicate test rows are merged and their ``copies`` summed. The result is empty if there are no
    training documents.
    """
    counts = checkpoint(
        term_statistics(train, ["classified"]).withColumnRenamed(
            "classified", "predicted"
        )
    )
    term_totals = sum_per_key(
        counts.select("term", "doc_count", "total_count"), ["term"]
    )
    terms = checkpoint(
        select_vocabulary(term_totals, max_size=max_terms).select("term")
    )
    vocabulary = broadcast_if_small(terms, max_terms)
    class_term_counts = counts.join(vocabulary, "term").select(
        "term", "predicted", "total_count"
    )

    class_sizes = class_counts(train).withColumnRenamed("classified", "predicted")
    aggs = (
        total("row_count").alias("rows"),
        total("total_count").alias("mass"),
        count("term").alias("pairs"),
    )
    class_stats = checkpoint(
        union_all(class_sizes, class_term_counts).groupBy("predicted").agg(*aggs)
    )
    class_count, doc_count, pair_count = class_stats.agg(
        count("*"), total("rows"), total("pairs")
    ).first()
    class_params = class_stats.select(
        "predicted",
        log((col("rows") + 1) / max(doc_count + class_count, 1)).alias("log_prior"),
        log(greatest(col("mass") + terms.count(), lit(1))).alias("cost"),
    )

    key_cols = test.drop("stems", "copies").columns
    deduped = sum_per_key(test, [*key_cols, "stems"])
    stems = deduped.select(
        struct(*key_cols, "copies", text_key(col("stems"))).alias("text"),
        explode_outer("stems"),
    )
    flagged = stems.toDF("text", "term").join(
        vocabulary.withColumn("is_known", lit(1)), "term", "left"
    )
    tokens = checkpoint(
        flagged.withColumn("known", count("is_known").over(Window.partitionBy("text")))
    )

    # Safe to collect: n distinct lengths require at least about n * n / 2 stems, so there are few of them.
    lengths = [row.known for row in tokens.select("known").distinct().collect()]
    params_by_length = class_params.withColumn(
        "known", explode(lit(lengths).cast("array<bigint>"))
    )
    fallbacks = params_by_length.groupBy("known").agg(
        _best_class(lit(0.0)).alias("fallback")
    )

    gains = (
        join_terms(tokens, class_term_counts, [], pair_count, rows_per_term=class_count)
        .groupBy("text", "known", "predicted")
        .agg(F.sum(log1p("total_count")).alias("gain"))
        .join(broadcast_if_small(class_params, class_count), "predicted", "left")
    )
    best = gains.groupBy("text", "known").agg(_best_class(col("gain")).alias("best"))
    candidates = best.join(broadcast_if_small(fallbacks, len(lengths)), "known")
    predicted = least("best", "fallback")["predicted"].alias("predicted")
    return candidates.select("text.*", predicted).select(
        *key_cols, "copies", "predicted"
    )

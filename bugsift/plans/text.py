"""Jobs for inspecting each text preprocessing stage separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    posexplode,
    size,
    struct,
)

from bugsift.functions.counting import weighted_count_if
from bugsift.functions.text import (
    CLEANING_STEPS,
    clean_text,
    split_hyphens,
    strip_bracketed,
    strip_digits,
    strip_id_tags,
)
from bugsift.functions.tokens import (
    MIN_STEM_LENGTH,
    drop_short_tokens,
    remove_stop_words as without_stop_words,
    stem_words,
    tokenize_summary,
    tokenize,
)
from bugsift.operators.corpus import with_label
from bugsift.operators.skew import spread
from bugsift.plans.inputs import read_corpus
from bugsift.sources.tables import read_table


def _read_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "issue_summaries"))


def _with_words(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn("tokens", tokenize_summary(col("summary")))
    return tokenized.withColumn("words", without_stop_words(col("tokens")))


def clean_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each summary and remove tags, quotes, punctuation, digits and the tracker name."""
    return _read_summaries(spark, data_dir).select(
        "issue_id", clean_text(col("summary")).alias("cleaned")
    )


def strip_issue_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three ways of removing bracketed tags to show the text lost by greedy matching.

    ``greedy`` also removes the words between tags, ``each_tag`` preserves them, and ``id_tags_only``
    removes only tags that contain an issue id.
    """
    summary = col("summary")
    return _read_summaries(spark, data_dir).select(
        "issue_id",
        strip_bracketed(summary).alias("greedy"),
        strip_bracketed(summary, greedy=False).alias("each_tag"),
        strip_id_tags(strip_digits(split_hyphens(summary))).alias("id_tags_only"),
    )


def cleaning_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the summaries changed and characters removed by each successive cleaning step.

    Use this to identify steps that have little effect or remove much more text than intended.
    """
    texts = _read_summaries(spark, data_dir).select(col("summary").alias("text_0"))
    effects = []
    for step_no, step in enumerate(CLEANING_STEPS, start=1):
        before = col(f"text_{step_no - 1}")
        after = col(f"text_{step_no}")
        texts = texts.withColumn(f"text_{step_no}", step(before))
        effect = struct(
            lit(step_no).alias("step_no"),
            lit(step.__name__).alias("step"),
            count_if(before != after).alias("changed_summaries"),
            coalesce(F.sum(length(before) - length(after)), lit(0)).alias(
                "removed_chars"
            ),
        )
        effects.append(effect)
    return texts.agg(array(*effects).alias("effects")).select(inline("effects"))


def tokenize_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode cleaned summaries into one row per token, indexed from 0. A leading space yields an empty token."""
    tokens = posexplode(tokenize(col("cleaned")))
    return clean_summaries(spark, data_dir).select(
        "issue_id", tokens.alias("token_no", "token")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each summary and return the remaining words, space-separated, and the number removed."""
    return _with_words(_read_summaries(spark, data_dir)).select(
        "issue_id",
        array_join("words", " ").alias("words"),
        (size("tokens") - size("words")).alias("removed"),
    )


def stem_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct summary word with its stem, its frequency and whether the stem meets the minimum length."""
    exploded_words = explode(without_stop_words(tokenize_summary(col("summary"))))
    words = _read_summaries(spark, data_dir).select(exploded_words.alias("word"))
    word_counts = words.groupBy("word").agg(count("*").alias("occurrences"))
    stemmed = word_counts.withColumn("stem", stem_words(array("word"))[0])
    return stemmed.select(
        "word", "stem", (length("stem") >= MIN_STEM_LENGTH).alias("kept"), "occurrences"
    )


def preprocessing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens remaining after each stage and the documents left empty, by origin and label."""
    documents = _with_words(
        with_label(read_corpus(spark, data_dir, for_text_work=True))
    )
    stemmed = documents.withColumn("stems", drop_short_tokens(stem_words(col("words"))))

    def count_tokens(stage: str) -> Column:
        return F.sum(size(stage) * col("copies")).alias(stage)

    return stemmed.groupBy("origin", "label").agg(
        F.sum("copies").alias("documents"),
        weighted_count_if(col("summary").isNull()).alias("null_summaries"),
        *map(count_tokens, ("tokens", "words", "stems")),
        weighted_count_if(size("stems") == 0).alias("empty_documents"),
    )


JOBS = (
    clean_summaries,
    strip_issue_tags,
    cleaning_step_effects,
    tokenize_summaries,
    remove_stop_words,
    stem_terms,
    preprocessing_funnel,
)

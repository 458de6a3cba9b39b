"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages but the last
preserve their input columns and keep ``n_chars`` consistent with the text. Every stage accepts empty
input; see the operators' docstrings for other edge cases.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from bugsift.llm.mixing import apply_mix, plan_mix
from bugsift.llm.near_duplicates import drop_near_duplicates
from bugsift.llm.queries import SOURCE_WEIGHTS, packing_layout, read_table
from bugsift.llm.repeated_lines import remove_repeated_lines
from bugsift.llm.toxicity import (
    calibrate_thresholds,
    fit_classifier,
    flag_toxic,
    score_toxicity,
)
from bugsift.sources.store import Table
from bugsift.sources.workspace import checkpoint, resolve_output_dir


def _apply_with_passthrough(
    docs: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``input_cols``, passing other columns through in a struct to avoid name collisions."""
    aliases = {
        name: f"column_{index}"
        for index, name in enumerate(docs.columns)
        if name not in input_cols
    }
    renamed = docs.toDF(*(aliases.get(name, name) for name in docs.columns))
    result = transform(
        renamed.select(*input_cols, struct(*aliases.values()).alias("others"))
    )
    return (
        result.select(*input_cols, "others.*")
        .select(*renamed.columns)
        .toDF(*docs.columns)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``, using per-language thresholds."""
    labels = read_table(spark, sf_dir, "labels")

    def apply_toxicity_filter(df: DataFrame) -> DataFrame:
        scored = checkpoint(score_toxicity(df, fit_classifier(df, labels)))
        return flag_toxic(scored, calibrate_thresholds(scored, labels)).filter(
            "NOT rejected"
        )

    return _apply_with_passthrough(
        docs, ["doc_id", "text", "lang"], apply_toxicity_filter
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence. Drop documents whose lines are all removed."""
    keep_condition = "n_removed = 0 OR n_removed < n_lines"
    deduped = _apply_with_passthrough(
        docs,
        ["doc_id", "text"],
        lambda df: remove_repeated_lines(df).filter(keep_condition),
    )
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each cluster of near-duplicates, linked by 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document may appear up to three times with the same id."""
    return _apply_with_passthrough(
        docs,
        ["doc_id", "text", "source"],
        lambda df: apply_mix(plan_mix(df, SOURCE_WEIGHTS)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences and return each segment's position."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet, and return the final result.

    Pass the ``output_dir`` of an interrupted run to resume after its last completed stage.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{target_dir}/{name}")
        docs = (
            table if table.exists() else table.replace(stage(spark, docs, sf_dir))
        ).read()
    return docs

"""Mix data sources to target weights: full epochs first, then weighted sampling (Efraimidis and Spirakis, 2006)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    make_valid_utf8,
    nanvl,
    sequence,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from bugsift.llm.support.ragged import slice_text_batches
from bugsift.llm.support.rows import Lookup, can_broadcast
from bugsift.llm.support.scratch import ScratchDir
from bugsift.llm.support.words import count_words
from bugsift.operators.ordering import running_totals
from bugsift.operators.skew import find_hot_keys_from_counts, spread
from bugsift.sources.workspace import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]

MIN_QUALITY = 1e-6
NON_PROSE_PATTERN = r"[^\p{L} ]"

# These prefixes make source keys non-null and preserve name order, with the null source sorted last.
NAMED, NAMELESS = "0", "1"


def _count_with_arrow(
    text: Column, count_fn: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Apply ``count_fn`` to slices of texts in an Arrow UDF. ``regexp_count`` would allocate a string per match."""

    def count_slices(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.empty(0, np.int64), *(count_fn(batch["text"]) for batch in slices)]
            )
        )

    return arrow_udf(count_slices, "long")(make_valid_utf8(text.cast("string")))


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return _count_with_arrow(text, count_words)


def prose_ratio(text: Column) -> Column:
    """Return the fraction of characters that are letters or spaces, as a model-free quality weight."""
    non_prose_count = _count_with_arrow(
        text,
        lambda texts: pc.count_substring_regex(texts, NON_PROSE_PATTERN)
        .fill_null(0)
        .to_numpy(),
    )
    return 1 - try_divide(non_prose_count, length(text))


def _exponential_key(
    hash_columns: Sequence[Column], quality: Column, seed: int
) -> Column:
    """Return an exponential variate with rate ``quality``. Sorting ascending gives a weighted sample without replacement."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *hash_columns), 12) + 0.5
    ) / float(1 << 52)
    return -log(uniform) / greatest(
        nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY)
    )


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(value >= 0 for value in values):
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        entries = (
            (NAMELESS if name is None else NAMED + name, float(weight))
            for name, weight in weights.items()
        )
        weight_map = create_map(*map(lit, chain.from_iterable(entries)))
        return sources_df.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source"), lit(0.0))
        )
    ranked_df = running_totals(
        sources_df.withColumn("one", lit(1)), ["source"], {"rank": "one"}
    )
    weight_idx = ((col("rank") - 1) % len(values)).cast("int")
    return ranked_df.withColumn(
        "weight", lit([float(value) for value in values])[weight_idx]
    ).drop("one", "rank")


def _with_targets(sources_df: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, capping targets and redistributing the excess until none exceeds its cap."""
    weight = col("weight")
    size = col("source_size")
    cap = size * float(max_epochs)
    budget_per_weight = 0.0
    while True:
        is_capped = weight * budget_per_weight > cap
        agg_exprs = (
            F.sum(size),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = sources_df.agg(*agg_exprs).first()
        next_budget_per_weight = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_budget_per_weight <= budget_per_weight:
            break
        budget_per_weight = next_budget_per_weight
    target = least(weight * budget_per_weight, cap)
    return sources_df.withColumns(
        {"target": target, "epochs": coalesce(floor(try_divide(target, size)), lit(0))}
    )


def _build_source_lookup(
    df: DataFrame, source_key: Column, sources_df: DataFrame, num_sources: int
) -> Lookup:
    """Build a lookup that broadcasts a small sources table, or else broadcasts only hot keys and shuffles the rest."""
    if can_broadcast(num_sources):
        return Lookup(df, source_key, broadcast(sources_df))
    return Lookup(
        df, source_key, sources_df, find_hot_keys_from_counts(sources_df, "source")
    )


def _compute_sampling_cutoffs(
    sampling_keys_df: DataFrame, targets_df: DataFrame, num_sources: int
) -> DataFrame:
    """Return each source's partial-epoch cutoff: the largest key with at least half its document within the target."""
    key_sizes_df = sampling_keys_df.groupBy("source", "key").agg(
        F.sum("size").alias("size")
    )
    cumulative_df = running_totals(
        key_sizes_df, ["key"], {"through": "size"}, by=["source"]
    )
    lookup = _build_source_lookup(cumulative_df, col("source"), targets_df, num_sources)
    remaining_budget_df = lookup.with_columns(
        {"left": lookup["target"] - lookup["epochs"] * lookup["source_size"]}
    )
    sampled_df = remaining_budget_df.filter(
        col("through") - col("size") / 2 < col("left")
    )
    return sampled_df.groupBy("source").agg(F.max("key").alias("cutoff"))


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence cycled
    over the sources in code point order, nulls last. The budget is ``share`` times the total size and is
    allocated by weight. Each target is capped at ``max_epochs`` times its source's size, and the excess
    is redistributed to the other sources.

    Each source is repeated for as many full epochs as its target allows. The remainder is sampled without
    replacement, weighted by ``quality``, which brings the source within half a document of its target.
    ``size`` defaults to the word count and ``quality`` to ``prose_ratio``. Sampling is hash-based, so it is
    deterministic. Only keys and sizes are sorted, using range partitioning to split large sources; the
    text is not shuffled for the sort.

    Returns ``docs_df`` with ``size``, ``source_size``, ``target``, ``repeats`` and ``taken`` (size times
    repeats), overwriting existing columns with those names. A null text, or a null or negative size, counts
    as size 0. Documents with null or non-positive quality are sampled last. Rows are not deduplicated, and
    rows with the same source, id and text are sampled together. Empty input produces no rows.
    """
    docs_df = spread(docs_df)
    text = col(text_column)
    size = greatest(word_count(text) if size is None else size.cast("long"), lit(0))
    sampling_key = _exponential_key(
        [col(id_column), text], prose_ratio(text) if quality is None else quality, seed
    )
    source_key = coalesce(
        concat(lit(NAMED), col(source_column).cast("string")), lit(NAMELESS)
    )

    with ScratchDir(docs_df.sparkSession) as scratch:
        sampling_keys_df = scratch.table(
            docs_df.select(
                source_key.alias("source"),
                sampling_key.alias("key"),
                size.alias("size"),
            )
        )
        source_sizes_df = sampling_keys_df.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("copies")
        )
        sources_df = scratch.table(_with_source_weights(source_sizes_df, weights))
        targets_df = _with_targets(sources_df, share, max_epochs)
        num_sources = sources_df.count()
        plan_df = checkpoint(
            targets_df.join(
                _compute_sampling_cutoffs(sampling_keys_df, targets_df, num_sources),
                "source",
                "left",
            )
        )

    lookup = _build_source_lookup(docs_df, source_key, plan_df, num_sources)
    repeats = lookup["epochs"] + when(sampling_key <= lookup["cutoff"], 1).otherwise(0)
    plan_columns = {
        "size": size,
        "source_size": lookup["source_size"],
        "target": lookup["target"],
        "repeats": repeats,
    }
    return lookup.with_columns(plan_columns).withColumn(
        "taken", col("size") * col("repeats")
    )


def apply_mix(plan_df: DataFrame) -> DataFrame:
    """Explode each row of a mix plan into ``repeats`` rows, adding a zero-based ``epoch`` column."""
    epochs = when(col("repeats") > 0, sequence(lit(0), col("repeats") - 1))
    return plan_df.withColumn("epoch", explode(epochs))

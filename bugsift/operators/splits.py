"""Train/test splits, the tuning split within the training set, and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, rand, substring, when

from bugsift.operators.corpus import COMPLETE, CORPORA, OLD, explode_by_corpus

TRAIN, TEST = "train", "test"
FIT, CHECK = "fit", "check"

TRAIN_FRACTION = 0.8
FOLDS = 3

# Seeds for the train/test, tuning and fold assignments.
SPLIT_SEEDS = {COMPLETE: 1234, OLD: 4567}
TUNING_SEED = 4444
FOLD_SEED = 3


def hash_uniform(key: Column, seed: Column | int) -> Column:
    """Hash the key and seed to a deterministic, uniformly distributed value in [0, 1)."""
    digest = md5(concat(lit(seed).cast("string"), lit(":"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(1 << 32)


def split_rows(
    df: DataFrame,
    seed: Column | int = SPLIT_SEEDS[COMPLETE],
    key: str | None = None,
    fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add a ``side`` column: ``train`` for approximately ``fraction`` of the rows and ``test`` for the rest.

    If ``key`` is given, rows with the same key get the same split, regardless of the rest of the table.
    Otherwise rows are sampled independently, which is reproducible only with the same files and settings.
    """
    random_value = rand(seed) if key is None else hash_uniform(col(key), seed)
    return df.withColumn("side", when(random_value < fraction, TRAIN).otherwise(TEST))


def split_corpora(corpus: DataFrame, corpora: Sequence[str] = CORPORA) -> DataFrame:
    """Explode rows by corpus and assign each issue a train/test ``side`` within each corpus."""
    seed = when(col("corpus") == OLD, SPLIT_SEEDS[OLD]).otherwise(SPLIT_SEEDS[COMPLETE])
    return split_rows(explode_by_corpus(corpus, corpora), seed, key="issue_id")


def fold_index(num_folds: int) -> Column:
    """Return the zero-based fold index for training rows, and null for test rows."""
    return when(
        col("side") == TRAIN,
        (hash_uniform(col("issue_id"), FOLD_SEED) * num_folds).cast("int"),
    )


def fold_column(num_folds: int) -> str:
    """Return the name of the column in which a study stores ``fold_index(num_folds)``."""
    return "fold" if num_folds == FOLDS else f"fold_of_{num_folds}"


def with_tuning_split(
    df: DataFrame, fold_counts: Sequence[int] = (FOLDS,)
) -> DataFrame:
    """Add ``tuning_side`` and one fold column per fold count. All are null for test rows."""
    tuning_side = when(
        hash_uniform(col("issue_id"), TUNING_SEED) < TRAIN_FRACTION, FIT
    ).otherwise(CHECK)
    fold_columns = {
        fold_column(num_folds): fold_index(num_folds) for num_folds in fold_counts
    }
    return df.withColumns(
        {"tuning_side": when(col("side") == TRAIN, tuning_side), **fold_columns}
    )

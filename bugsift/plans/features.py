"""Jobs that fit vocabularies, build feature tables and report on both."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    col,
    inline_outer,
    lit,
    size,
    unwrap_udt,
)

from bugsift.functions.counting import weighted_count_if
from bugsift.functions.ratios import safe_divide
from bugsift.models.study import DataSubset
from bugsift.operators import vocabulary as vocabularies
from bugsift.operators.corpus import (
    AUDITED,
    COMPLETE,
    CORPORA,
    HAND,
    stem_corpus,
    with_label,
)
from bugsift.operators.expansion import expand_copies
from bugsift.operators.merges import merge_term_statistics
from bugsift.operators.ordering import top_n_per_group
from bugsift.operators.relational import (
    broadcast_if_small,
    content_fingerprint,
    sum_per_key,
    union_all,
)
from bugsift.operators.splits import TEST, TRAIN, split_corpora
from bugsift.operators.vectors import COUNTS, L1
from bugsift.plans.inputs import (
    open_study,
    read_corpus,
    read_stemmed_corpus,
    with_project,
)
from bugsift.runtime import run_concurrently
from bugsift.sources.paths import literal
from bugsift.sources.store import Table
from bugsift.sources.tables import files_fingerprint, read_table
from bugsift.sources.workspace import checkpoint, resolve_output_dir

VOCABULARY_COLUMNS = ("corpus", "term", "term_index", "doc_count", "total_count")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary per corpus from stems in at least two training documents, indexed by descending frequency."""
    train_documents = split_corpora(read_stemmed_corpus(spark, data_dir)).filter(
        col("side") == TRAIN
    )
    return vocabularies.fit_vocabulary(train_documents, ["corpus"]).select(
        *VOCABULARY_COLUMNS
    )


def _out_of_vocabulary_terms(documents: DataFrame) -> DataFrame:
    group_cols = ["corpus", "side"]
    is_train = col("side") == TRAIN
    term_stats = checkpoint(
        vocabularies.term_statistics(documents.drop("label"), group_cols)
    )
    split_vocabularies = vocabularies.select_vocabulary(term_stats, group_cols)
    oov_terms = vocabularies.unseen_terms(
        split_vocabularies.filter(~is_train),
        split_vocabularies.filter(is_train),
        ["corpus"],
    )
    train_doc_counts = term_stats.filter(is_train).select(
        "corpus", "term", col("doc_count").alias("train_docs")
    )
    return (
        oov_terms.select("corpus", "term", col("doc_count").alias("test_docs"))
        .join(train_doc_counts, ["corpus", "term"], "left")
        .fillna(0)
    )


def unseen_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that qualify as features in a corpus's test split but not in its training split."""
    return _out_of_vocabulary_terms(split_corpora(read_stemmed_corpus(spark, data_dir)))


def drop_unseen_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each corpus's ``unseen_terms`` from its test documents and count the stems dropped per document."""
    with open_study(spark, data_dir, CORPORA) as study:
        test_vocabulary = vocabularies.fit_vocabulary(
            study.documents.filter(col("side") == TEST), ["corpus"]
        )
        oov_terms = vocabularies.unseen_terms(
            test_vocabulary, study.vocabulary, ["corpus"]
        )
        oov_by_corpus = vocabularies.collect_terms(oov_terms, "corpus")
        filtered_splits = [
            vocabularies.drop_unseen_tokens(
                study.rows(DataSubset(name, TEST)), oov_by_corpus[name]
            )
            for name in CORPORA
        ]
        filtered_documents = union_all(*filtered_splits).withColumn(
            "stems", array_join("stems", " ")
        )
        return expand_copies(
            checkpoint(
                filtered_documents.select(
                    "corpus", "issue_id", "stems", "dropped", "copies"
                )
            )
        )


def build_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature tables for both corpora and return one row per document and term.

    ``vocabulary`` is partitioned by corpus. ``features`` is partitioned by corpus and side, and has one
    row per document with its label, its summary and the MLlib vectors ``counts`` and ``l1``. A document
    with no in-vocabulary terms is returned as one row with a null term.
    """
    output_path = resolve_output_dir(spark, output_dir)
    vocabulary_table = Table(spark, f"{output_path}/vocabulary")
    features_table = Table(spark, f"{output_path}/features")
    with open_study(spark, data_dir, CORPORA, keep=["summary"]) as study:
        vocabulary_table.replace(
            study.vocabulary.select(*VOCABULARY_COLUMNS), partition_by=["corpus"]
        )
        documents = expand_copies(
            study.vectors, "corpus", "side", "issue_id", "label", "summary", COUNTS, L1
        )
        features_table.replace(documents, partition_by=["corpus", "side"])
    counts = unwrap_udt(COUNTS)
    weights = unwrap_udt(L1)
    vector_entries = arrays_zip(
        counts["indices"].alias("term_index"),
        counts["values"].cast("array<int>").alias("term_count"),
        weights["values"].alias("l1_weight"),
    )
    term_lookup = broadcast_if_small(
        vocabulary_table.read().select("corpus", "term_index", "term"),
        len(CORPORA) * study.max_terms,
    )
    return (
        features_table.read()
        .select("corpus", "side", "issue_id", "label", inline_outer(vector_entries))
        .join(term_lookup, ["corpus", "term_index"], "left")
        .select(
            "corpus",
            "side",
            "issue_id",
            "label",
            "term",
            "term_index",
            "term_count",
            "l1_weight",
        )
    )


def _materialize_statistics(
    spark: SparkSession, path: str, version: str, load_corpus: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Return term statistics and per-class document counts, materializing them once per input version."""
    table = Table(spark, path)
    names = ("terms", "classes")
    if not table.is_at(version):
        train_documents = split_corpora(with_label(load_corpus()), [COMPLETE]).filter(
            col("side") == TRAIN
        )
        term_stats = vocabularies.term_statistics(stem_corpus(train_documents))
        class_counts = train_documents.groupBy("label").agg(
            F.sum("copies").alias("documents")
        )
        with table.writing(version) as version_dir:
            for name, df in zip(names, (term_stats, class_counts)):
                df.write.parquet(f"{version_dir}/{name}")
    return [
        spark.read.parquet(literal(f"{table.folders()[0]}/{name}")) for name in names
    ]


def update_model_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write naive Bayes sufficient statistics for the audited training rows and merge in the hand-labelled ones.

    Partial aggregates for each origin are stored under ``shares`` and merged into ``term_statistics`` and
    ``class_documents``. A rerun recomputes the hand-labelled aggregates if their source rows changed, and
    rereads the audited text only if its files changed. ``action`` records how the hand-labelled rows
    affected a term, and ``newly_eligible`` whether they made it frequent enough to be a feature.
    """
    output_path = resolve_output_dir(spark, output_dir)
    versions = {
        AUDITED: "_".join(
            files_fingerprint(spark, data_dir, name)
            for name in ("issue_labels", "issue_summaries")
        ),
        HAND: content_fingerprint(read_table(spark, data_dir, "hand_labelled")),
    }

    def materialize_origin_stats(origin: str) -> list[DataFrame]:
        def load_corpus() -> DataFrame:
            return read_corpus(spark, data_dir, for_text_work=True).filter(
                col("origin") == origin
            )

        return _materialize_statistics(
            spark, f"{output_path}/shares/{origin}", versions[origin], load_corpus
        )

    term_stats, class_counts = zip(
        *run_concurrently(spark, materialize_origin_stats, versions)
    )
    version = "_".join(versions.values())
    Table(spark, f"{output_path}/class_documents").refresh(
        sum_per_key(union_all(*class_counts), ["label"]), version
    )
    return (
        Table(spark, f"{output_path}/term_statistics")
        .refresh(merge_term_statistics(*term_stats), version)
        .read()
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary coverage and the count of fully out-of-vocabulary documents per corpus, split and project.

    A document with no in-vocabulary terms gives a classifier no features to predict from.
    """
    copies = col("copies")
    in_vocab_count = aggregate(
        unwrap_udt(COUNTS)["values"], lit(0.0), lambda acc, count: acc + count
    )
    total_stems = F.sum(copies * size("stems"))
    in_vocab_stems = F.sum(copies * col("known"))
    with open_study(spark, data_dir, CORPORA) as study:
        documents = with_project(study.vectors).withColumn(
            "known", in_vocab_count.cast("long")
        )
        coverage = documents.groupBy("corpus", "side", "project").agg(
            F.sum(copies).alias("documents"),
            total_stems.alias("stems"),
            in_vocab_stems.alias("known_stems"),
            safe_divide(in_vocab_stems, total_stems).alias("coverage"),
            weighted_count_if(col("known") == 0).alias("termless_documents"),
        )
        return checkpoint(coverage)


def top_terms_per_project(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most frequent stems per project and label."""
    group_cols = ["project", "label"]
    term_stats = vocabularies.term_statistics(
        read_stemmed_corpus(spark, data_dir), group_cols
    )
    ranked = top_n_per_group(
        term_stats, group_cols, vocabularies.vocabulary_order(), limit
    )
    return ranked.select(*group_cols, "place", "term", "total_count", "doc_count")


JOBS = (
    fit_vocabulary,
    unseen_terms,
    drop_unseen_tokens,
    build_feature_tables,
    update_model_statistics,
    vocabulary_coverage,
    top_terms_per_project,
)

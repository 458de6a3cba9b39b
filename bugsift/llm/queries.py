"""Queries that run the operators on full tables in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from bugsift.llm.embedding_duplicates import find_embedding_duplicate_groups
from bugsift.llm.mixing import plan_mix
from bugsift.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from bugsift.llm.neighbours import find_nearest_neighbours
from bugsift.llm.packing import split_into_pieces, pack_pieces
from bugsift.llm.repeated_lines import remove_repeated_lines
from bugsift.llm.repeated_passages import remove_repeated_passages
from bugsift.llm.support.tokenizer import TokenEncoder
from bugsift.llm.token_files import read_token_files, write_token_files
from bugsift.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    fit_classifier,
    flag_toxic,
    score_toxicity,
)
from bugsift.llm.warc import read_chunks, summarize_records, write_archives
from bugsift.sources.paths import literal
from bugsift.sources.tables import table_path
from bugsift.sources.workspace import checkpoint, resolve_output_dir

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(literal(table_path(data_dir, name)))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the 1,024-token sequences, with a checksum of its token ids."""
    pieces = split_into_pieces(docs, TokenEncoder())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as Simple-8b token files, read them back and return each document's position and checksum."""
    output_path = resolve_output_dir(spark, output_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, TokenEncoder()
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of every piece."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def warc_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and summarize each record."""
    output_path = resolve_output_dir(spark, output_dir)
    write_archives(read_table(spark, data_dir, "pages"), output_path)
    return summarize_records(read_chunks(spark, output_path)).drop("record_id", "url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 5, 2, 1, capped at three epochs, and return the words sampled per document."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping first occurrences, and return each document's remaining text."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 over five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping first occurrences, and return counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return find_embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation.

    ``predicted`` uses a global threshold, while ``rejected`` uses the per-language ``threshold``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = checkpoint(
        score_toxicity(docs, fit_classifier(docs, labels)).select(
            "doc_id", "lang", "score"
        )
    )
    return flag_toxic(scored, calibrate_thresholds(scored, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )

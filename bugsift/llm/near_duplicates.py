"""Near-duplicate document detection using SetSketch LSH, verified by exact Jaccard similarity of shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from bugsift.llm import setsketch
from bugsift.llm.support.components import connected_components
from bugsift.llm.support.linking import MatchPredicate, build_spanning_edges
from bugsift.llm.support.ragged import (
    RaggedArray,
    lengths_to_offsets,
    slice_text_batches,
)
from bugsift.llm.support.rows import (
    broadcast_if_few,
    select_id_and_text,
    skew_aware_join,
    deduplicate_by_id,
)
from bugsift.llm.support.scratch import ScratchDir
from bugsift.llm.support.words import WordBatch, hash_ngrams, hash_strings
from bugsift.sources.workspace import checkpoint

BLOCK_ROWS = 512
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Two documents match if the Jaccard similarity of their shingles is at least ``threshold``.

    ``miss`` bounds the false negative probability for a pair exactly at the threshold, separately for LSH
    banding and for the sketch estimate. It determines the number of bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_registers: int = 6
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError("threshold must be in (0, 1] and miss in (0, 1)")

    @property
    def bands(self) -> int:
        collision_prob = self.threshold**self.band_registers
        return (
            math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def reached_by(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check ``intersection / union >= threshold`` in integer arithmetic, so pairs exactly at the threshold match."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing."""
        words = WordBatch.of(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.words)
        shingles = hash_ngrams(word_hashes, self.shingle_words)
        hash_sets = []
        for start, count in zip(words.offsets.tolist(), words.lengths.tolist()):
            if count >= self.shingle_words:
                sorted_hashes = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                hash_sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                hash_sets.append(
                    hash_ngrams(word_hashes[start : start + count], max(count, 1))
                )
        return RaggedArray(
            np.concatenate(hash_sets),
            lengths_to_offsets([len(hashes) for hashes in hash_sets]),
        )

    def sketch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute the size, digest and SetSketch registers of each text's shingle set."""
        for batch in slice_text_batches(batches):
            shingle_sets = self.shingle_sets(batch["text"])
            registers = setsketch.sketch(
                shingle_sets, self.bands * self.band_registers, self.seed
            )
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "n_shingles": shingle_sets.lengths,
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_sets.row(row))
                        for row in range(len(batch))
                    ],
                    "registers": [row.tobytes() for row in registers],
                }
            )

    def match_sketches(self, sketches: pa.StructArray) -> MatchPredicate:
        """Build a predicate for pairs that may meet the threshold, given their set sizes and joint estimate."""
        sizes = sketches.field("n_shingles").to_numpy()
        registers = (
            RaggedArray.of_bytes(sketches.field("registers"))
            .values.view(setsketch.REGISTER_DTYPE)
            .reshape(len(sizes), -1)
        )

        def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = self.reached_by(
                np.minimum(sizes[left], sizes[right]),
                np.maximum(sizes[left], sizes[right]),
            )
            left, right = left[mask], right[mask]
            comparison = setsketch.SketchComparison.of(
                registers[left], sizes[left], registers[right], sizes[right]
            )
            mask[mask] = comparison.may_reach(self.threshold, self.miss)
            return mask

        return matches

    def match_texts(self, texts: pa.Array) -> MatchPredicate:
        """Build a predicate for pairs whose exact Jaccard similarity meets the threshold."""
        shingle_sets = self.shingle_sets(texts)
        vocab, shingle_ids = np.unique(shingle_sets.values, return_inverse=True)
        id_sets = RaggedArray(shingle_ids, shingle_sets.offsets)
        sizes = shingle_sets.lengths
        in_left = np.zeros(len(vocab), bool)

        def count_shared_shingles(left_row: int, right: np.ndarray) -> np.ndarray:
            left_set = id_sets.row(left_row)
            right_sets = id_sets.take(right)
            in_left[left_set] = True
            intersection = np.add.reduceat(
                in_left[right_sets.values], right_sets.offsets[:-1], dtype=np.int64
            )
            in_left[left_set] = False
            return intersection

        def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_rows, group_starts = np.unique(left, return_index=True)
            intersection = np.concatenate(
                list(
                    map(
                        count_shared_shingles,
                        left_rows,
                        np.split(right, group_starts[1:]),
                    )
                )
            )
            return self.reached_by(
                intersection, sizes[left] + sizes[right] - intersection
            )

        return matches


def _find_identical_shingle_sets(sketches: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each duplicate's ``id`` to its ``original``, the smallest id with an identical shingle set."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = skew_aware_join(
        sketches.select("id", "digest"),
        scratch.table(digest_groups.filter("copies > 1")),
        "digest",
    )
    return scratch.table(duplicates.filter("id != original").select("id", "original"))


def _assign_lsh_buckets(
    sketches: DataFrame, config: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Return each document's shared LSH buckets as ``groups``, deduplicating buckets with identical members.

    ``centrality`` sums the bucket sizes, since a document in many large buckets is similar to many others.
    """
    band_bytes = config.band_registers * setsketch.REGISTER_DTYPE.itemsize
    bucket_keys = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(config.bands)
    ]
    banded = sketches.select("id", explode(array(*bucket_keys)).alias("bucket"))
    shared_buckets = scratch.table(
        banded.groupBy("bucket").agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    members = scratch.table(skew_aware_join(banded, shared_buckets, "bucket"))
    membership_hash = bit_xor(xxhash64("id")).alias("group")
    bucket_groups = scratch.table(
        members.groupBy("bucket", "copies").agg(membership_hash)
    )
    return scratch.table(
        skew_aware_join(members.drop("copies"), bucket_groups, "bucket")
        .groupBy("id")
        .agg(collect_set("group").alias("groups"), F.sum("copies").alias("centrality"))
    )


def _find_candidate_groups(
    sketches: DataFrame, config: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Return the connected components of the pairs that share an LSH bucket and pass the sketch filter."""
    buckets = _assign_lsh_buckets(sketches, config, scratch)
    payload = struct("n_shingles", "registers").alias("payload")
    candidate_sketches = sketches.join(
        broadcast_if_few(buckets.select("id")), "id", "left_semi"
    )
    members = candidate_sketches.join(buckets, "id").select(
        explode("groups").alias("group"), "id", "centrality", payload
    )
    candidate_edges = build_spanning_edges(
        scratch.table(members), lit(1 / BLOCK_ROWS), config.match_sketches, scratch
    )
    non_roots = connected_components(candidate_edges, scratch).toDF("id", "group")
    roots = non_roots.select(col("group").alias("id"), "group").distinct()
    return scratch.table(non_roots.union(roots).join(buckets.drop("groups"), "id"))


def _verify_candidate_groups(
    texts: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    members = texts.toDF("id", "payload").join(broadcast_if_few(candidates), "id")
    sized_members = scratch.table(members.withColumn("bytes", octet_length("payload")))
    load = least(greatest(col("bytes") / BLOCK_BYTES, lit(1 / BLOCK_ROWS)), lit(0.5))
    return connected_components(
        build_spanning_edges(sized_members, load, config.match_texts, scratch), scratch
    )


def _compute_sizes_and_components(
    texts: DataFrame, config: SimilarityConfig, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return shingle counts for all documents, and component ids for all but each component's smallest id."""
    schema = "id long, n_shingles long, digest binary, registers binary"
    sketches = scratch.table(
        texts.mapInArrow(lambda batches: config.sketch_batches(batches), schema)
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    duplicates = _find_identical_shingle_sets(valid_sketches, scratch)
    originals = valid_sketches.join(
        broadcast_if_few(duplicates.select("id")), "id", "left_anti"
    )
    components = _verify_candidate_groups(
        texts, _find_candidate_groups(originals, config, scratch), config, scratch
    )

    duplicate_counts = duplicates.groupBy("original").agg(F.count("*").alias("copies"))
    component_lookup = scratch.table(
        duplicate_counts.join(
            components.toDF("original", "component_id"), "original", "left"
        )
    )
    duplicate_components = skew_aware_join(
        duplicates, component_lookup, "original"
    ).select("id", coalesce("component_id", "original"))
    return sketches.select("id", "n_shingles"), components.union(duplicate_components)


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per document.

    Documents with identical shingle sets are reduced to one representative. The rest are bucketed by LSH
    banding, and pairs in a bucket are filtered by the joint estimate. Only the remaining texts are shuffled
    for exact verification. Tasks compare in bounded blocks and emit spanning edges rather than all pairs.

    A text shorter than one shingle counts as a single shingle. Null or blank texts have an empty set, match
    nothing and are kept. Rows with a null id also match nothing and are kept. Rows are deduplicated by id,
    keeping the greatest text. Empty input returns no rows. Other columns are ignored.
    """
    texts = deduplicate_by_id(
        select_id_and_text(docs, id_column, text_column), "doc_id", "text"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sizes, duplicates = _compute_sizes_and_components(texts, config, scratch)
        return checkpoint(
            sizes.join(duplicates, "id", "left").select(
                col("id").alias("doc_id"),
                "n_shingles",
                coalesce("component_id", "id").alias("component_id"),
                col("component_id").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    with ScratchDir(docs.sparkSession) as scratch:
        duplicates = checkpoint(
            _compute_sizes_and_components(
                select_id_and_text(docs, id_column, text_column), config, scratch
            )[1].select("id")
        )
    ids_to_drop = broadcast_if_few(duplicates)
    return docs.join(ids_to_drop, docs[id_column] == ids_to_drop["id"], "left_anti")

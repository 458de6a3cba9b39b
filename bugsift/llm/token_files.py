"""Write and read a tokenized corpus as Simple-8b encoded files.

A corpus folder contains ``tokens-NNNNNNNN.s8b`` files and a Parquet ``manifest`` table listing them.
Reading the files in name order yields documents in ascending id order. File layout (little-endian):

    data:           the encoded words of all blocks                          (64 bits each)
    block offsets:  the word offset of each block, then the total word count (64 bits each)
    document index: id, null-id flag and token count of each document        (64, 8 and 64 bits)
    footer:         word count, block count, document count and ``MAGIC``    (64 bits each)
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from bugsift.llm import simple8b
from bugsift.llm.simple8b import IDS_PER_BLOCK, WORD_DTYPE
from bugsift.llm.support.files import estimate_file_count, new_file, open_file
from bugsift.llm.support.ragged import (
    RaggedArray,
    split_ranges_by_size,
    lengths_to_offsets,
)
from bugsift.llm.support.sharing import share
from bugsift.llm.support.tokenizer import TOKEN, TokenEncoder
from bugsift.operators.ordering import running_totals
from bugsift.sources.paths import literal, qualify_path

MAGIC = b"S8BTOK01"
FOOTER_FORMAT = "<qqq8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
OFFSET_DTYPE = np.dtype("<i8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])
MANIFEST_SCHEMA = "file string, documents long, tokens long, bytes long"
TOKENS_PER_READ = 1 << 19


def _write_file(
    stream: pa.NativeFile, batches: Iterable[tuple[pa.Array, RaggedArray]]
) -> np.ndarray:
    """Stream batches of document ids and token ids to a file, and return its document index."""
    buffer = np.empty(0, TOKEN)
    block_lengths = []
    entries = []

    def write_blocks(ids: np.ndarray) -> None:
        words = simple8b.encode(ids)
        stream.write(words.values)
        block_lengths.append(words.lengths)

    for doc_ids, tokens in batches:
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            tokens.lengths,
        ]
        entries.append(np.rec.fromarrays(fields, DOCUMENT_DTYPE))
        buffer = np.concatenate([buffer, tokens.values])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) // IDS_PER_BLOCK * IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
    write_blocks(buffer)
    offsets = lengths_to_offsets(np.concatenate(block_lengths)).astype(OFFSET_DTYPE)
    index = np.concatenate(entries)
    footer = struct.pack(
        FOOTER_FORMAT, offsets[-1], len(offsets) - 1, len(index), MAGIC
    )
    stream.write(offsets.tobytes() + index.tobytes() + footer)
    return index


class TokenFile:
    """Random-access reader for an open token file, usable from Spark tasks or a training data loader."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        body_bytes = stream.size() - FOOTER_BYTES
        if body_bytes < 0 or not (
            footer := stream.read_at(FOOTER_BYTES, body_bytes)
        ).endswith(MAGIC):
            raise ValueError("not a complete token file")
        num_words, num_blocks, num_documents, _ = struct.unpack(FOOTER_FORMAT, footer)
        metadata = stream.read_at(
            body_bytes - num_words * WORD_DTYPE.itemsize,
            num_words * WORD_DTYPE.itemsize,
        )
        self._block_offsets = np.frombuffer(metadata, OFFSET_DTYPE, num_blocks + 1)
        self.documents = np.frombuffer(
            metadata, DOCUMENT_DTYPE, num_documents, self._block_offsets.nbytes
        )
        self.starts = lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks that contain them."""
        start_block = start // IDS_PER_BLOCK
        end_block = -(-end // IDS_PER_BLOCK)
        offsets = self._block_offsets[start_block : end_block + 1]
        skipped_tokens = start_block * IDS_PER_BLOCK
        data = self._stream.read_at(
            (offsets[-1] - offsets[0]) * WORD_DTYPE.itemsize,
            offsets[0] * WORD_DTYPE.itemsize,
        )
        num_tokens = min(end_block * IDS_PER_BLOCK, self.starts[-1]) - skipped_tokens
        ids = simple8b.decode(
            RaggedArray(np.frombuffer(data, WORD_DTYPE), offsets - offsets[0]),
            num_tokens,
        )
        return ids[start - skipped_tokens : end - skipped_tokens]


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(literal(f"{folder}/manifest"))


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TokenEncoder,
    id_column: str = "doc_id",
    text_column: str = "text",
    files: int | None = None,
) -> DataFrame:
    """Tokenize full texts, write them to a new folder in ascending id order, and return the manifest.

    Texts are range-partitioned by id in a single shuffle, and each task streams one file. ``files``
    defaults to about one per input split. The manifest is committed last; the write fails if one exists.

    A null or empty text is encoded as just the end token. Every row is written: rows with duplicate ids
    are ordered by text, and null ids sort first. Empty input produces an empty manifest and no files.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder, shared_encoder = qualify_path(spark, folder), share(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = shared_encoder.value.encode_batches(batches)
        if (first_batch := next(encoded, None)) is None:
            return
        name = f"tokens-{TaskContext.get().partitionId():08d}.s8b"
        with new_file(f"{folder}/{name}") as stream:
            index = _write_file(stream, chain([first_batch], encoded))
            entry = {
                "file": name,
                "documents": len(index),
                "tokens": index["n_tokens"].sum(),
                "bytes": stream.tell(),
            }
        yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("string").alias("text"),
    )
    ordered = texts.repartitionByRange(
        files or estimate_file_count(texts), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    manifest = ordered.withColumn("text", make_valid_utf8("text")).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def _read_file(path: str, token_offset: int) -> Iterator[pa.RecordBatch]:
    with open_file(path) as stream:
        token_file = TokenFile(stream)
        for start_doc, end_doc in split_ranges_by_size(
            token_file.documents["n_tokens"], TOKENS_PER_READ
        ):
            documents, starts = (
                token_file.documents[start_doc:end_doc],
                token_file.starts[start_doc : end_doc + 1],
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
                    ),
                    "start": token_offset + starts[:-1],
                    "n_tokens": np.diff(starts),
                    "ids": RaggedArray(
                        token_file.ids(starts[0], starts[-1]), starts - starts[0]
                    ).to_binary(),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values. A missing or truncated file raises an error.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(
                f"{folder}/{entry['file']}", entry["through"] - entry["tokens"]
            )

    manifest = _read_manifest(spark, folder).select("file", "tokens")
    with_totals = running_totals(manifest, ["file"], {"through": "tokens"}).repartition(
        max(1, manifest.count())
    )
    return with_totals.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )

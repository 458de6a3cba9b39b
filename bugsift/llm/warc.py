"""Write and read WARC 1.1 archives using DataFrames of payload chunks.

Payloads are streamed to and from files as rows keyed by record id and chunk number, so neither the
writer nor the reader buffers a full record in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    length,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bugsift.llm import warc_records
from bugsift.llm.support.files import new_file, open_file
from bugsift.llm.support.rows import skew_aware_join
from bugsift.llm.support.scratch import ScratchDir
from bugsift.operators.skew import spread
from bugsift.sources.paths import literal, qualify_path
from bugsift.sources.workspace import checkpoint

CHUNK_BYTES = 64 << 10
BATCH_BYTES = 4 << 20
BATCH_ROWS = 2048
MIN_REVISIT_BYTES = 100

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


def _with_record_metadata(pages: DataFrame, date: str) -> DataFrame:
    """Add the payload ``length`` and ``digest``, and a unique name-based UUID as ``record_id``."""
    with_digest = pages.withColumns(
        {"length": length("payload"), "digest": sha2("payload", 256)}
    )
    name_hash = md5(
        concat_ws(
            " ", monotonically_increasing_id(), "page_id", "url", "digest", lit(date)
        )
    )
    record_id = regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return with_digest.withColumn("record_id", record_id)


def _with_revisit_targets(
    records: DataFrame, min_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Add the ``original`` record that each duplicate revisits, or null. Payloads are compared by digest only."""
    original = F.min(
        struct(col("page_id").isNull().alias("lacks_id"), "page_id", "url", "record_id")
    )
    by_digest = records.where(col("length") >= min_bytes).groupBy("digest")
    duplicate_groups = by_digest.agg(
        original.alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    joined = skew_aware_join(records, scratch.table(duplicate_groups), "digest", "left")
    return joined.withColumn(
        "original", when(col("original.record_id") != col("record_id"), col("original"))
    )


def _chunk_rows(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode records into one row per payload chunk. Revisits and empty payloads produce a single empty chunk."""
    original = col("original")
    chunk_indices = sequence(
        lit(0), (greatest(col("length") - 1, lit(0)) / chunk_bytes).cast("int")
    )
    slices = transform(
        chunk_indices,
        lambda index: substring("payload", index * chunk_bytes + 1, chunk_bytes),
    )
    chunks = when(original.isNull(), slices).otherwise(array(lit(b"")))
    return records.select(
        "record_id",
        posexplode(chunks).alias("chunk_no", "data"),
        "page_id",
        "url",
        "length",
        "digest",
        original["record_id"].alias("original_id"),
        original["url"].alias("original_url"),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    files: int | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one record per row to ``*.warc.gz`` files in a new folder, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes a
    response record and the rest become revisit records. The id is stored in the ``WARC-Page-ID`` header.
    Payloads are materialized once with their record ids, and shuffled only if there are very many
    duplicates or ``files`` is set. The manifest is committed last; the write fails if one exists.

    Payloads may be text (written as UTF-8) or binary; null is treated as empty. A null or empty URL is
    written as ``about:blank``, and invalid URI characters are percent-encoded. Rows with duplicate or
    null ids, including fully identical rows, each get their own record. Null ids sort last when choosing
    the response record. Empty input produces an empty manifest and no archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_rows(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():08d}.warc.gz"
        with new_file(f"{folder}/{name}") as stream:
            num_records = warc_records.write_records(
                stream, chain([first_chunk], chunks), date
            )
            entry = {"file": name, "records": num_records, "bytes": stream.tell()}
        yield pa.RecordBatch.from_pylist([entry])

    normalized = pages.select(
        col(id_column).cast("long").alias("page_id"),
        make_valid_utf8(col(url_column).cast("string")).alias("url"),
        coalesce(col(payload_column).cast("binary"), lit(b"")).alias("payload"),
    )
    with ScratchDir(spark) as scratch:
        records = _with_revisit_targets(
            scratch.table(_with_record_metadata(spread(normalized), date)),
            min_revisit_bytes,
            scratch,
        )
        partitioned = records.repartition(files, "record_id") if files else records
        manifest = _chunk_rows(partitioned, chunk_bytes).mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(literal(f"{folder}/manifest"))


def _read_archive(path: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with open_file(path) as stream:
        for chunk in warc_records.read_chunks(stream, chunk_bytes):
            rows.append({"archive": path, **chunk})
            buffered_bytes += len(chunk["data"])
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream every ``*.warc`` and ``*.warc.gz`` file under a folder into a DataFrame of payload chunks.

    Each row has ``archive``, ``record_id``, ``chunk_no`` (zero-based), ``is_last``, up to ``chunk_bytes``
    of ``data``, and the payload's running size and hex SHA-256 in ``bytes_so_far`` and ``digest_so_far``.
    The last chunk also has the record's ``headers``, with lowercase keys. The payload of an HTTP message is
    its body as stored, and an empty payload produces one empty chunk. A corrupt archive raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield from _read_archive(row["path"], chunk_bytes)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    paths = reader.load(literal(folder)).select("path")
    return paths.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the payload size and digest computed while reading.

    A revisit record takes its size and digest from the original record, whose page id goes in
    ``refers_to``. All three are null if the original is missing from ``chunks``.
    """
    headers = col("headers")
    is_revisit = col("record_type").eqNullSafe("revisit")
    records = checkpoint(
        chunks.where("is_last")
        .withColumn("record_type", headers["warc-type"])
        .select(
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            "record_type",
            "record_id",
            headers["warc-target-uri"].alias("url"),
            when(is_revisit, headers["warc-refers-to"])
            .otherwise(col("record_id"))
            .alias("holder_id"),
            "bytes_so_far",
            "digest_so_far",
        )
    )
    own_payload = when(~is_revisit, struct("page_id", "bytes_so_far", "digest_so_far"))
    keyed = records.where(col("holder_id").isNotNull())
    targets = keyed.groupBy("holder_id").agg(
        F.min(own_payload).alias("holder"), count_if(is_revisit).alias("copies")
    )
    revisit_targets = checkpoint(targets.where("copies > 0"))
    payload = coalesce(own_payload, "holder")
    return skew_aware_join(records, revisit_targets, "holder_id", "left").select(
        "page_id",
        payload["bytes_so_far"].alias("payload_bytes"),
        payload["digest_so_far"].alias("payload_digest"),
        "record_type",
        when(is_revisit, payload["page_id"]).alias("refers_to"),
        "record_id",
        "url",
    )

"""WARC archive tests using both the library reader and manual parsing. All pages and records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re
import tracemalloc
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from bugsift.llm import warc_records
from bugsift.llm.warc import read_chunks, summarize_records, write_archives
from tests.llm.samples import EDGE_CASE_TEXTS, numbered, table, with_colliding_columns
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def record(block: bytes, *fields: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def chunks_of(data: bytes) -> list[dict]:
    return list(warc_records.read_chunks(pa.BufferReader(data), 4))


def test_chunked_round_trip_preserves_pages(spark, tmp_path, as_if_huge):
    htmls = [
        *EDGE_CASE_TEXTS,
        *["a" * 99] * 2,
        *["é" * 50] * 3,
        *["hot " * 700] * 30,
        "b" * 1000,
        FAKE_RECORD_HEADER * 9000,
    ]
    urls = [
        "https://example.org/a b?é",
        None,
        "",
        "https://example.org/\r\nWARC-Type: forged",
    ]
    pages = [
        (page_id, urls[index % 4], html)
        for index, (page_id, html) in enumerate(numbered(htmls))
    ]
    folder = tmp_path / "crawl [1]"
    warc_date = datetime(2024, 5, 6, tzinfo=UTC)
    manifest = write_archives(
        with_colliding_columns(table(spark, pages, PAGE_SCHEMA)),
        str(folder),
        warc_date,
        chunk_bytes=1000,
        files=3,
    )
    assert sum(row.records for row in manifest.collect()) == len(pages)

    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    expected = {}
    for page_id, payload in payloads.items():
        original_id = min(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        dedup_fields = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page_id
            else ("response", None)
        )
        expected[page_id] = (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *dedup_fields,
        )
    chunks_df = read_chunks(spark, str(folder), chunk_bytes=500)
    assert_rows(
        summarize_records(chunks_df).drop("record_id", "url"), expected.values()
    )

    reassembled = {}
    for chunk in chunks_df.orderBy("chunk_no").collect():
        data = reassembled[chunk.record_id] = (
            reassembled.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 500 and chunk.chunk_no == max(len(data) - 1, 0) // 500
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        )

    members = [
        member
        for file in folder.glob("*.warc.gz")
        for member in gzip_members(file.read_bytes())
    ]
    assert len(members) == len(reassembled) == len(pages)
    for member in members:
        header, block = member.split(b"\r\n\r\n", 1)
        fields = dict(
            line.split(": ", 1) for line in header.decode("ascii").split("\r\n")[1:]
        )
        page_id = int(fields["WARC-Page-ID"])
        assert (fields["WARC-Type"], fields["WARC-Date"]) == (
            expected[page_id][3],
            "2024-05-06T00:00:00Z",
        )
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        stored_payload = block[:-4].split(b"\r\n\r\n", 1)[1]
        assert stored_payload == reassembled[fields["WARC-Record-ID"]]
        assert (
            reassembled.get(fields.get("WARC-Refers-To"), b"") + stored_payload
            == payloads[page_id]
        )


def test_archives_all_rows_with_duplicate_or_null_ids(spark, tmp_path):
    long_html = "x" * 100
    null_id_html = "y" * 100
    short_html = "z"
    records = [
        (None, long_html, "revisit", 5),
        (5, long_html, "response", None),
        (5, long_html, "revisit", 5),
        (5, short_html, "response", None),
        (5, short_html, "response", None),
        (None, null_id_html, "response", None),
        (None, null_id_html, "revisit", None),
    ]
    write_archives(
        table(
            spark, [(page_id, None, html) for page_id, html, *_ in records], PAGE_SCHEMA
        ),
        str(tmp_path),
    )
    actual_df = summarize_records(read_chunks(spark, str(tmp_path)))
    digests = {
        html: hashlib.sha256(html.encode()).hexdigest()
        for html in (long_html, null_id_html, short_html)
    }
    expected = [
        (page_id, len(html), digests[html], *dedup_fields)
        for page_id, html, *dedup_fields in records
    ]
    assert_rows(actual_df.drop("record_id", "url"), expected)
    assert actual_df.select("record_id").distinct().count() == len(records)


def test_reads_third_party_archives(spark, tmp_path):
    records = [
        record(b"software: test", "warc-type: warcinfo", "WARC-Record-ID: <a>"),
        record(
            b"",
            "WARC-Type: revisit",
            "WARC-Record-ID: <b>",
            "WARC-Refers-To:",
            " <elsewhere>",
        ),
    ]
    (tmp_path / "plain.warc").write_bytes(records[0])
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "notes.txt").write_text("not an archive")
    actual_df = summarize_records(read_chunks(spark, str(tmp_path))).select(
        "record_id", "record_type", "payload_bytes"
    )
    assert_rows(
        actual_df,
        [("<a>", "warcinfo", 14), ("<a>", "warcinfo", 14), ("<b>", "revisit", None)],
    )


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (record(b"payload")[:-8], "ends inside"),
        (record(b"payload", "WARC-Payload-Digest: sha256:" + "0" * 64), "digest"),
        (b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n", "length"),
        (record(b"payload") + b"stray bytes", "expected a WARC record"),
        (gzip.compress(record(b"payload" * 99))[:-12], "(?i)truncated"),
    ],
)
def test_corrupt_archive_raises(damaged, complaint):
    with pytest.raises((ValueError, OSError), match=complaint):
        chunks_of(damaged)


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk = b"0123456789abcdef" * 4096
    num_chunks = 1024
    digest = hashlib.sha256(chunk * num_chunks).hexdigest()
    page = {
        "record_id": "<a>",
        "page_id": 1,
        "url": None,
        "original_id": None,
        "length": len(chunk) * num_chunks,
    }
    rows = (
        page | {"digest": digest, "chunk_no": chunk_no, "data": chunk}
        for chunk_no in range(num_chunks)
    )
    tracemalloc.start()
    try:
        with pa.OSFile(str(tmp_path / "huge"), "wb") as stream:
            warc_records.write_records(stream, rows, "2024-05-06T00:00:00Z")
        with pa.OSFile(str(tmp_path / "huge")) as stream:
            digests = [
                row["digest_so_far"]
                for row in warc_records.read_chunks(stream, len(chunk))
            ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (len(digests), digests[-1]) == (num_chunks, digest) and peak < page[
        "length"
    ] / 16


def test_empty_table_writes_no_archives(spark, tmp_path):
    assert write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path)).isEmpty()
    assert summarize_records(read_chunks(spark, str(tmp_path))).isEmpty()

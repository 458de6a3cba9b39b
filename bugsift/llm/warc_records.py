"""Streaming reader and writer for WARC records (ISO 28500)."""

from __future__ import annotations

import hashlib
import io
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"
RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 4
MAX_LINE_BYTES = 1 << 24


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _build_record_header(chunk: dict, date: str) -> bytes:
    """Serialize the WARC and HTTP headers that precede a record's payload."""
    http_header = HTTP_HEADER_TEMPLATE.format(length=chunk["length"])
    is_revisit = chunk["original_id"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": chunk["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(chunk["url"]),
        "WARC-Page-ID": chunk["page_id"],
        "WARC-Payload-Digest": f"sha256:{chunk['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else chunk["length"]),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": chunk["original_id"],
            "WARC-Refers-To-Target-URI": _encode_uri(chunk["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join(["WARC/1.1", *lines, "", http_header]).encode()


def write_records(stream: pa.NativeFile, chunks: Iterable[dict], date: str) -> int:
    """Write ordered chunks as one gzip member per record, and return the number of records."""
    record_count = 0
    for _, record_chunks in groupby(chunks, itemgetter("record_id")):
        compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_WBITS)
        for chunk in record_chunks:
            if chunk["chunk_no"] == 0:
                stream.write(compressor.compress(_build_record_header(chunk, date)))
            stream.write(compressor.compress(chunk["data"]))
        stream.write(compressor.compress(RECORD_END) + compressor.flush())
        record_count += 1
    return record_count


def _read_headers(reader: io.BufferedReader) -> dict[str, str]:
    headers, name = {}, ""
    while (
        line := reader.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.strip().lower()
            headers[name] = (
                f"{headers[name]}, {value.strip()}"
                if name in headers
                else value.strip()
            )
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(
            f"record {headers.get('warc-record-id')} does not state its length"
        )
    return headers


def _skip_http_headers(reader: io.BufferedReader, remaining: int) -> int:
    while line := reader.readline(min(remaining, MAX_LINE_BYTES)):
        remaining -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return remaining


def _check_digest(headers: dict[str, str], actual: str) -> None:
    """Validate the payload digest if the record declares a hex SHA-256 and contains the full payload."""
    algorithm, _, expected = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    is_partial = headers.get("warc-type") == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if (
        algorithm == "sha256"
        and len(expected) == len(actual)
        and expected != actual
        and not is_partial
    ):
        raise ValueError(
            f"the payload of record {headers.get('warc-record-id')} does not match its digest"
        )


def _iter_payload_chunks(
    reader: io.BufferedReader, headers: dict[str, str], chunk_bytes: int
) -> Iterator[dict]:
    length = int(headers["content-length"])
    record_id = headers.get("warc-record-id")
    if headers.get("content-type", "").lower().startswith("application/http"):
        length = _skip_http_headers(reader, length)
    digest, bytes_read = hashlib.sha256(), 0
    for chunk_no in count():
        data = reader.read(read_size := min(chunk_bytes, length - bytes_read))
        if len(data) < read_size:
            raise ValueError(f"the archive ends inside record {record_id}")
        digest.update(data)
        bytes_read += read_size
        chunk = {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "data": data,
            "bytes_so_far": bytes_read,
        }
        chunk |= {"digest_so_far": digest.hexdigest(), "is_last": bytes_read == length}
        if bytes_read == length:
            _check_digest(headers, chunk["digest_so_far"])
            yield chunk | {"headers": list(headers.items())}
            return
        yield chunk


def read_chunks(stream: pa.NativeFile, chunk_bytes: int) -> Iterator[dict]:
    """Yield the payload chunks of every record in an uncompressed or gzipped archive."""
    is_gzipped = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream.seek(0)
    reader = io.BufferedReader(
        pa.CompressedInputStream(stream, "gzip") if is_gzipped else stream, 1 << 20
    )
    while line := reader.readline(MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            yield from _iter_payload_chunks(reader, _read_headers(reader), chunk_bytes)
        elif line.strip():
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")

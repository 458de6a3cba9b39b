"""Streaming file I/O for tasks on a shared file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from bugsift.runtime import shuffle_width


def estimate_file_count(df: DataFrame) -> int:
    """Estimate how many output files are needed so that none is much larger than one input split."""
    return max(shuffle_width(df.sparkSession), df.rdd.getNumPartitions())


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a fully qualified path for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to the fully qualified path on success, so task retries are safe."""
    fs, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)

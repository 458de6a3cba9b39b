"""Output tables with atomic commits.

Each write goes to a new subdirectory and becomes visible only once its commit marker exists, so a job
that fails midway leaves the table unchanged. Data is never overwritten or deleted: readers of the old
version can finish, and ``superseded`` lists what a retention job may remove. Assumes a single writer.

Just before creating its marker, a write records its directory in manifest files. A manifest is valid only
if that directory has a commit marker, and it lets the next write avoid listing all earlier commits.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bugsift.sources import paths

MARKER = "_COMMITTED"
LATEST_NOTE = "_LATEST"
BATCH_NOTES = "_BATCHES"
MAX_NOTED_FOLDERS = 256
FOLDER_NAME = re.compile(
    r"(\d+)-(?:(replace)|append|from(\d+))-[0-9a-f]{8}(?:-([A-Za-z0-9_.-]+))?"
)


class Commit(NamedTuple):
    """A single write that applies ``batch`` and supersedes earlier commits numbered ``first`` and up."""

    number: int
    first: int
    batch: str
    name: str

    @classmethod
    def named(cls, name: str) -> Commit:
        number, replace_mode, first, batch = FOLDER_NAME.fullmatch(name).groups()
        return cls(
            int(number), 1 if replace_mode else int(first or number), batch or "", name
        )


def _active_commits(commits: Sequence[Commit]) -> list[Commit]:
    active: list[Commit] = []
    for commit in reversed(commits):
        if not active or commit.number < active[-1].first:
            active.append(commit)
    return active[::-1]


class Table:
    """A directory of commits, read as the latest full replacement plus all subsequent appends."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first, by listing the table directory."""
        fs, pattern = paths.locate(self.spark, f"{paths.literal(self.path)}/*/{MARKER}")
        names = (
            marker.getPath().getParent().getName()
            for marker in fs.globStatus(pattern) or ()
        )
        return sorted(map(Commit.named, filter(FOLDER_NAME.fullmatch, names)))

    def _noted(self, manifest: str) -> list[Commit]:
        """Return a manifest's commits, or an empty list if it is truncated or its last commit is incomplete."""
        *names, footer = paths.read_text_file(
            self.spark, f"{self.path}/{manifest}"
        ).split("\n")
        is_committed = footer == MARKER and paths.exists(
            self.spark, f"{self.path}/{names[-1]}/{MARKER}"
        )
        return list(map(Commit.named, names)) if is_committed else []

    def _recent(self) -> list[Commit]:
        """Return the most recent active commits, falling back to a directory listing after an interrupted commit."""
        return self._noted(LATEST_NOTE) or _active_commits(self.commits())

    def _current(self, first: int = 1) -> list[Commit]:
        recent = self._recent()
        active = (
            recent
            if not recent or recent[0].first <= first
            else _active_commits(self.commits())
        )
        return [commit for commit in active if commit.number >= first]

    def latest(self) -> Commit | None:
        """Return the latest completed commit, if any."""
        return next(reversed(self._recent()), None)

    def folders(self) -> list[str]:
        """Return the directories of the current table version."""
        return [f"{self.path}/{commit.name}" for commit in self._current()]

    def superseded(self) -> list[str]:
        """Return the directories of superseded commits, which new readers will not open."""
        commits = self.commits()
        return [
            f"{self.path}/{commit.name}"
            for commit in sorted(set(commits) - set(_active_commits(commits)))
        ]

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return self.latest() is not None

    def is_at(self, batch: str) -> bool:
        """Return whether the latest commit belongs to the given batch."""
        return any(commit.batch == batch for commit in self._recent()[-1:])

    def holds(self, batch: str) -> bool:
        """Return whether the given batch has already been committed."""
        candidates = batch and (self._noted(f"{BATCH_NOTES}/{batch}") or self._recent())
        return any(commit.batch == batch for commit in candidates)

    @contextmanager
    def _committing(self, mode: str, batch: str) -> Iterator[str]:
        recent = self._recent()
        number = recent[-1].number + 1 if recent else 1
        name = f"{number:08d}-{mode}-{uuid.uuid4().hex[:8]}" + (
            f"-{batch}" if batch else ""
        )
        if not FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"a batch name may hold letters, digits and _ . - only: {batch!r}"
            )
        yield f"{self.path}/{name}"
        active_names = [
            commit.name for commit in _active_commits([*recent, Commit.named(name)])
        ]
        if batch:
            paths.write_text_file(
                self.spark, f"{self.path}/{BATCH_NOTES}/{batch}", f"{name}\n{MARKER}"
            )
        paths.write_text_file(
            self.spark,
            f"{self.path}/{LATEST_NOTE}",
            "\n".join([*active_names[-MAX_NOTED_FOLDERS:], MARKER]),
        )
        paths.write_text_file(self.spark, f"{self.path}/{name}/{MARKER}", "")
        if self.latest() != Commit.named(name):
            raise OSError(
                f"the write {name} is not the latest in {self.path}; is another job writing there?"
            )

    def writing(self, batch: str = "") -> AbstractContextManager[str]:
        """Yield a new output directory that replaces the table if the block exits without an error."""
        return self._committing("replace", batch)

    def _write(
        self, rows: DataFrame, mode: str, batch: str, partition_by: Sequence[str] = ()
    ) -> Table:
        if not self.holds(batch):
            with self._committing(mode, batch) as commit_dir:
                rows.write.parquet(commit_dir, partitionBy=list(partition_by) or None)
            self.schema = rows.schema
        return self

    def replace(
        self, rows: DataFrame, batch: str = "", partition_by: Sequence[str] = ()
    ) -> Table:
        """Replace the table contents with ``rows``. Idempotent when a batch name is given."""
        return self._write(rows, "replace", batch, partition_by)

    def append(self, rows: DataFrame, batch: str = "") -> Table:
        """Append ``rows`` to the table. Idempotent when a batch name is given."""
        return self._write(rows, "append", batch)

    def refresh(self, rows: DataFrame, version: str) -> Table:
        """Replace the table contents with ``rows``, unless the latest commit is for this input ``version``."""
        if not self.is_at(version):
            with self.writing(version) as commit_dir:
                rows.write.parquet(commit_dir)
        self.schema = rows.schema
        return self

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        if self.schema is None and not commits:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(
            *(paths.literal(f"{self.path}/{commit.name}") for commit in commits)
        )

    def read(self) -> DataFrame:
        """Read the current version. A table with a declared schema reads as empty before its first commit."""
        return self._read(self._current())


class KeyedTable(Table):
    """A merge-on-read table with one row per key, designed for frequent upserts.

    ``combine`` reduces rows to one per key. An upsert writes only its own reduced batch, and reads merge
    the batches. Compaction is tiered: every ``compact_after`` directories at one level are merged into one
    at the next. Each row is therefore rewritten a logarithmic number of times, not on every compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 32,
    ):
        if compact_after < 2:
            raise ValueError(
                f"a compaction takes two batches or more, got {compact_after}"
            )
        super().__init__(spark, path, schema)
        self.combine = combine
        self.compact_after = compact_after

    def append(self, rows: DataFrame, batch: str = "") -> Table:
        """Upsert ``rows``. Idempotent when a batch name is given."""
        number, span = latest.number + 1 if (latest := self.latest()) else 1, 1
        while number % (span * self.compact_after) == 0:
            span *= self.compact_after
        if span == 1:
            return super().append(self.combine(rows), batch)
        to_compact = self._current(first=number - span + 1)
        return self._write(
            self.combine(rows.unionByName(self._read(to_compact))),
            f"from{to_compact[0].first}",
            batch,
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.combine(super().read())

"""CSV sheet layouts, and parsing of sheets uploaded as text in a table's ``content`` column.

Spark's CSV source only reads files, so the text is split into records with a regex and each record is
parsed with ``from_csv``. File-based sheets are handled by ``sheet_files`` instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    from_csv,
    inline,
    instr,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    substr,
    when,
)

from bugsift.operators.skew import spread
from bugsift.sources.csv_files import DIALECT

UPLOAD_COLUMNS = ("upload_id", "kind", "file_name", "uploaded_at")

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"

# Spark's CSV parser fails on records with over 20,480 fields. Records within this size cannot reach that limit.
_SAFE_RECORD_BYTES = 20_000


class Layout(NamedTuple):
    """The exact header line and output column names for one kind of sheet."""

    header: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)

    def parse(self, record: Column) -> Column:
        """Parse a CSV record into a struct of strings. Missing fields are null and extra fields are ignored."""
        truncated = regexp_extract(
            record, rf"\A{_FIELD}(?:,{_FIELD}){{0,{len(self.columns) - 1}}}", 0
        )
        safe_record = when(
            octet_length(record) > _SAFE_RECORD_BYTES, truncated
        ).otherwise(record)
        return from_csv(safe_record, self.schema, DIALECT)


LAYOUTS = {
    "labels": Layout("ID,CLASSIFIED,TYPE", ("issue_id", "classified", "issue_type")),
    "summaries": Layout(",ID,SUMMARY", ("row_index", "issue_id", "summary")),
    "hand": Layout(
        ",ID,SUMMARY,CLASSIFIED", ("row_index", "issue_id", "summary", "classified")
    ),
}


class Sheets(Protocol):
    """A batch of CSV sheets, each identified by an ``upload_id``."""

    @property
    def spark(self) -> SparkSession: ...

    def rejected(self) -> DataFrame:
        """Return the sheets that cannot be loaded, with a ``reason`` of ``empty`` or ``bad_header``."""

    def records(self, kind: str, balanced: bool = False) -> DataFrame:
        """Return the records of valid sheets of the given kind. ``record_no`` increases within each sheet.

        A single large sheet can skew the data. With ``balanced``, records are repartitioned across all
        cores, unless the input already has enough splits that no single sheet dominates.
        """

    def without(self, upload_ids: DataFrame) -> Sheets:
        """Exclude sheets whose ``upload_id`` is in ``upload_ids``, which must be distinct."""


def verdict() -> Column:
    """Return ``ok`` if an upload starts with the exact header for its kind, otherwise ``empty`` or ``bad_header``."""
    content = col("content")
    status = when(content.isNull() | (content == ""), "empty")
    for kind, (header, _) in LAYOUTS.items():
        has_header = (
            (content == header)
            | content.startswith(f"{header}\n")
            | content.startswith(f"{header}\r\n")
        )
        status = status.when((col("kind") == kind) & has_header, "ok")
    return status.otherwise("bad_header")


def _records_after_header() -> Column:
    content = col("content")
    body = substr(content, nullif(instr(content, "\n"), lit(0)))
    return regexp_extract_all(body, lit(_NEXT_RECORD), 1)


@dataclass(frozen=True)
class UploadedSheets:
    """A ``Sheets`` implementation backed by rows of the upload table."""

    uploads: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.uploads.sparkSession

    def rejected(self) -> DataFrame:
        return self.uploads.select(*UPLOAD_COLUMNS, verdict().alias("reason")).filter(
            col("reason") != "ok"
        )

    def records(self, kind: str, balanced: bool = False) -> DataFrame:
        valid_uploads = self.uploads.filter((col("kind") == kind) & (verdict() == "ok"))
        records = valid_uploads.select(
            "upload_id",
            "uploaded_at",
            posexplode(_records_after_header()).alias("record_no", "record"),
        )
        if balanced:
            records = spread(records, splits_per_core=2)
        # Expand the struct with a generator so downstream filters do not re-parse each record.
        fields = inline(array(LAYOUTS[kind].parse(col("record"))))
        return records.select(
            "upload_id", "uploaded_at", col("record_no").cast("long"), fields
        )

    def without(self, upload_ids: DataFrame) -> UploadedSheets:
        return UploadedSheets(self.uploads.join(upload_ids, "upload_id", "left_anti"))


def record_shapes(uploads: DataFrame) -> DataFrame:
    """Return each record's ``issue_id`` and ``extra_fields``, its field count minus the header's.

    Every upload is included with its ``verdict``; uploads without records have a null ``extra_fields``.
    """
    records = uploads.withColumn("verdict", verdict()).select(
        "upload_id",
        "kind",
        "verdict",
        explode_outer(when(col("verdict") == "ok", _records_after_header())).alias(
            "record"
        ),
    )
    records = spread(records, splits_per_core=2)
    record, kind = col("record"), col("kind")
    issue_id = coalesce(
        *(
            when(kind == name, layout.parse(record)["issue_id"])
            for name, layout in LAYOUTS.items()
        )
    )
    expected_count = coalesce(
        *(when(kind == name, len(layout.columns)) for name, layout in LAYOUTS.items())
    )
    field_count = regexp_count(record, lit(rf"\G{_FIELD},")) + 1
    return records.select(
        "upload_id",
        "verdict",
        issue_id.alias("issue_id"),
        when(record.isNotNull(), field_count - expected_count).alias("extra_fields"),
    )

"""Read sheets from directories of CSV files, record by record, using Spark's CSV source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from bugsift.operators.relational import broadcast_if_small, union_all
from bugsift.operators.skew import spread
from bugsift.sources.csv_files import read_csv
from bugsift.sources.paths import literal
from bugsift.sources.tables import UNLIMITED_FILE_AGE
from bugsift.sources.uploads import LAYOUTS, UPLOAD_COLUMNS
from bugsift.sources.workspace import checkpoint

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Set lineSep explicitly. Otherwise Spark detects one line ending per file and normalizes it inside quoted fields too.
READ_OPTIONS = {"lineSep": "\n", "maxColumns": 100_000, "recursiveFileLookup": True}

# Maximum number of excluded files to prune from the scan. Any others are read, then dropped by an anti join.
MAX_SKIPPED_FILES = 10_000


def _file_identity() -> list[Column]:
    """Return columns identifying a row's source file. Re-uploading under the same name gives a new ``upload_id``."""
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    upload_id = xxhash64(path, modified_at, "_metadata.file_size")
    return [
        upload_id.alias("upload_id"),
        modified_at.alias("uploaded_at"),
        path.alias("path"),
    ]


def _listed_paths(scan: DataFrame) -> DataFrame:
    """Return a scan's input file paths, including zero-byte files, without moving them out of the JVM."""
    spark = scan.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).select(
        regexp_replace("value", r"\A(\w+):///", "$1:/").alias("path")
    )


def _validate_headers(
    spark: SparkSession, kind: str, patterns: Sequence[str]
) -> DataFrame:
    """Validate headers and return one row per file, with its status in ``verdict``.

    The text source silently strips a byte order mark, so it is detected by comparing total line bytes to file size.
    """
    lines = spark.read.text(list(patterns), lineSep="\n", recursiveFileLookup=True)
    line_no = monotonically_increasing_id().alias("line_no")
    numbered_lines = lines.select(
        *_file_identity(), "_metadata.file_size", "value", line_no
    )
    files = numbered_lines.groupBy("upload_id", "uploaded_at", "path", "file_size").agg(
        min_by("value", "line_no").alias("first_line"),
        F.sum(octet_length("value") + 1).alias("line_bytes"),
    )
    header = LAYOUTS[kind].header
    first_line = col("first_line")
    size = col("file_size")
    has_header = (first_line == header) | (
        (first_line == f"{header}\r") & (size > len(header) + 1)
    )
    status = (
        when(size.isNull(), "empty")
        .when(has_header & (col("line_bytes") >= size), "ok")
        .otherwise("bad_header")
    )
    file_name = url_decode(
        F.replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    return files.join(_listed_paths(lines), "path", "full").select(
        coalesce("upload_id", xxhash64("path")).alias("upload_id"),
        lit(kind).alias("kind"),
        file_name.alias("file_name"),
        "uploaded_at",
        "path",
        status.alias("verdict"),
    )


def _parse_records(scan: DataFrame) -> DataFrame:
    """Number the records, strip the CR that CRLF line endings leave on the last field, and drop CR-only lines.

    A quoted last value that really ends in a CR is indistinguishable, so its CR is also stripped.
    """
    *columns, surplus_col = scan.columns
    is_last = {
        name: coalesce(*columns[index + 1 :], surplus_col).isNull()
        for index, name in enumerate(columns)
    }

    def strip_cr(name: str) -> Column:
        trimmed = nullif(left(name, length(name) - 1), lit(""))
        return (
            when(is_last[name] & col(name).endswith("\r"), trimmed)
            .otherwise(col(name))
            .alias(name)
        )

    non_blank = scan.filter(~(col(columns[0]).eqNullSafe("\r") & is_last[columns[0]]))
    return non_blank.select(
        *_file_identity(),
        monotonically_increasing_id().alias("record_no"),
        *map(strip_cr, columns),
    )


@dataclass(frozen=True)
class SheetFiles:
    """``Sheets`` backed by CSV files of any size. Files are listed and validated once, at creation."""

    files: DataFrame
    scans: Mapping[str, DataFrame]

    @classmethod
    def at(
        cls, spark: SparkSession, places: Mapping[str, str | Sequence[str]]
    ) -> SheetFiles:
        """Create an instance from a mapping of sheet kind to a directory or a list of files and directories."""
        if not places or not set(places) <= set(LAYOUTS):
            raise ValueError(
                f"expected folders for some of {sorted(LAYOUTS)}, got {sorted(places)}"
            )
        patterns = {
            kind: list(map(literal, [paths] if isinstance(paths, str) else paths))
            for kind, paths in places.items()
        }
        scans = {
            kind: read_csv(
                spark,
                patterns.get(kind, []),
                f"{layout.schema}, surplus string",
                **READ_OPTIONS,
            )
            for kind, layout in LAYOUTS.items()
        }
        return cls(
            checkpoint(
                union_all(
                    *(_validate_headers(spark, kind, patterns[kind]) for kind in places)
                )
            ),
            scans,
        )

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession

    def rejected(self) -> DataFrame:
        invalid_files = self.files.filter(col("verdict").isin("empty", "bad_header"))
        return invalid_files.select(*UPLOAD_COLUMNS, col("verdict").alias("reason"))

    def records(self, kind: str, balanced: bool = False) -> DataFrame:
        excluded_files = self.files.filter(
            (col("kind") == kind) & (col("verdict") != "ok")
        ).select("path")
        skipped_paths = [row.path for row in excluded_files.take(MAX_SKIPPED_FILES)]
        records = _parse_records(
            self.scans[kind].filter(~col("_metadata.file_path").isin(skipped_paths))
        )
        if len(skipped_paths) == MAX_SKIPPED_FILES:
            records = records.join(
                broadcast_if_small(excluded_files, excluded_files.count()),
                "path",
                "left_anti",
            )
        return (
            spread(records.drop("path"), splits_per_core=2)
            if balanced
            else records.drop("path")
        )

    def without(self, upload_ids: DataFrame) -> SheetFiles:
        flagged_files = self.files.join(
            upload_ids.withColumn("known", lit("known")), "upload_id", "left"
        )
        updated_files = flagged_files.withColumn(
            "verdict", coalesce("known", "verdict")
        ).drop("known")
        return replace(self, files=checkpoint(updated_files))


def watch_sheet_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``path`` of each file added to ``folder``, regardless of its modification time."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    return reader.load(
        literal(folder),
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    ).select("path")


def sheets_from_batch(batch_df: DataFrame, kind: str) -> SheetFiles:
    """Return the sheets in a ``watch_sheet_folder`` micro-batch. ``files_per_batch`` bounds the paths collected."""
    return SheetFiles.at(
        batch_df.sparkSession, {kind: [row.path for row in batch_df.collect()]}
    )

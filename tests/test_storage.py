"""Tests for output tables, CSV I/O, and the rerun behavior of jobs that write output."""

import csv
import io
import os
import random
import re
import subprocess
import sys
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from bugsift.operators.relational import sum_per_key
from bugsift.plans import corpus, end_to_end, features, harvest, sheets
from bugsift.sources import paths, sheet_files, store
from bugsift.sources.csv_files import read_csv, write_csv
from bugsift.sources.sheet_files import SheetFiles
from bugsift.sources.store import KeyedTable, Table
from bugsift.sources.tables import read_table, table_path
from bugsift.sources.uploads import LAYOUTS, UploadedSheets
from tests.brute_force import bayes as expected_bayes
from tests.brute_force import corpus as expected_corpus
from tests.brute_force import pages as expected_pages
from tests.brute_force import sheets as expected_sheets
from tests.odd_tables import START
from tests.support import Tables, arrow_table, assert_rows, write_tables
from tests.test_exact_jobs import EXPECTED, JOBS


def random_edge_case_texts(rng, count):
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "a",
        "#",
        "é",
        "🔥",
        "NULL",
        "\x85",
        "\x00",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(count)]


def sheet_rows(folder):
    rows = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with open(path, newline="", encoding="utf-8") as csv_file:
            assert csv_file.readline() == ",ID,SUMMARY\n"
            rows += csv.reader(csv_file)
    return rows


def write_upload_folders(tables, root):
    """Write each upload of a known kind to a CSV file named after its ID, and return the folder for each kind."""
    folders = {kind: root / f"{kind} [files]" for kind in LAYOUTS}
    for folder in folders.values():
        folder.mkdir()
    for upload_id, kind, _, _, content in tables["csv_uploads"]:
        if kind in folders:
            (folders[kind] / f"{upload_id} é+%.csv").write_bytes(
                (content or "").encode()
            )
    return {kind: str(folder) for kind, folder in folders.items()}


def assert_files_load_like_uploads(spark, tables, folders, output_dir):
    files = SheetFiles.at(spark, folders).files.collect()
    id_map = {
        row.upload_id: int(row.file_name.removesuffix(" é+%.csv")) for row in files
    }
    loaded = sheets.load_csv_folders(spark, folders, output_dir).collect()
    assert Counter((id_map[row[0]], *row[1:]) for row in loaded) == Counter(
        expected_sheets.load_csv_uploads(tables)
    )
    statuses = [
        row[:2]
        for row in expected_sheets.validate_csv_uploads(tables)
        if row[0] in id_map.values()
    ]
    rejected = Table(spark, f"{output_dir}/rejected_files").read().collect()
    reasons = sorted((id_map[row.upload_id], row.reason) for row in rejected)
    assert reasons == sorted(row for row in statuses if row[1] != "ok")


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(10, numPartitions=1).selectExpr(
                "if(id < 9, id, raise_error('stop')) AS other"
            )
        )
    assert_rows(Table(spark, str(tmp_path)).read(), [(0,), (1,), (2,)])
    assert_rows(table.read(), [(0,), (1,), (2,)])
    assert_rows(table.replace(spark.range(1)).read(), [(0,)])


def test_replace_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, str(tmp_path)).replace(spark.range(2))
    old_df = table.read()
    old_folders = table.folders()
    table.replace(spark.range(5, 6))
    assert_rows(old_df, [(0,), (1,)])
    assert table.superseded() == old_folders
    assert (tmp_path / "notes.txt").exists()


def test_reading_missing_table_requires_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path / "none"), "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "none")).read()


def test_upserts_are_idempotent_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        partial(sum_per_key, keys=["id"]),
        compact_after=2,
    )
    for batch_id in (1, 2, 2, 3, 3, 1, 4, 5, 6, 4, 7):
        table.append(spark.range(batch_id).withColumn("n", lit(1)), f"batch{batch_id}")
    assert_rows(table.read(), [(key, 7 - key) for key in range(7)])
    assert [
        spark.read.parquet(folder).filter("id = 0").first().n
        for folder in table.folders()
    ] == [4, 2, 1]
    assert len(table.superseded()) == 4


def test_file_operations_per_append_stay_constant(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_NOTED_FOLDERS", 8)
    table = Table(spark, str(tmp_path))
    calls = []
    original_locate = paths.locate
    monkeypatch.setattr(
        paths,
        "locate",
        lambda session, path: calls.append(path) or original_locate(session, path),
    )
    call_stats = []
    for batch_id in range(30):
        calls.clear()
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch{batch_id}"
        )
        call_stats.append((len(calls), any("*" in path for path in calls)))
    assert set(call_stats[1:]) == {(call_stats[1][0], False)}
    assert_rows(table.read(), [(batch_id,) for batch_id in range(30)])


@pytest.mark.parametrize("lost", ["marker", "note"])
def test_interrupted_commit_does_not_lose_or_duplicate_batch(spark, tmp_path, lost):
    table = (
        Table(spark, str(tmp_path))
        .append(spark.range(1), "first")
        .append(spark.range(1, 2), "second")
    )
    if lost == "marker":
        Path(table.folders()[-1], store.MARKER).unlink()
    else:
        paths.write_text_file(
            spark, f"{tmp_path}/{store.LATEST_NOTE}", table.commits()[0].name
        )
    assert_rows(
        table.append(spark.range(1, 2), "second")
        .append(spark.range(1), "first")
        .read(),
        [(0,), (1,)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_corpus",
        "write_summary_csv",
        "update_model_statistics",
        "retrain_from_crawl",
    ],
)
def test_folder_names_are_not_treated_as_glob_patterns(spark, tables, tmp_path, name):
    (tmp_path / "in {a}").symlink_to(tables.folder)
    assert_rows(
        JOBS[name](spark, f"{tmp_path}/in {{a}}", f"{tmp_path}/run[1]"),
        EXPECTED[name](tables),
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [text or None for text in random_edge_case_texts(random.Random(5), 3000)]
    tables = write_tables(
        tmp_path / "in",
        issue_summaries=[(*pair, None) for pair in zip(texts[::2], texts[1::2])],
    )
    expected = expected_sheets.write_summary_csv(tables)
    assert_rows(sheets.write_summary_csv(spark, tables.folder, str(tmp_path)), expected)
    written = sheet_rows(Table(spark, f"{tmp_path}/sheets").folders()[0])
    assert (
        sorted(
            (int(index), issue_id or None, summary or None)
            for index, issue_id, summary in written
        )
        == expected
    )


def test_read_csv_uses_header_for_column_names(spark, tmp_path):
    rows = [("AB-1", ' two\nlines, "quoted" '), ("AB-2", None)]
    loaded_df = read_csv(
        spark,
        write_csv(
            spark.createDataFrame(rows, "ID string, SUMMARY string"), str(tmp_path)
        ),
    )
    assert loaded_df.dtypes == [("ID", "string"), ("SUMMARY", "string")]
    assert_rows(loaded_df, rows)


def random_uploads():
    rng, uploads = random.Random(6), []
    for upload_id in range(150):
        kind = rng.choice(list(LAYOUTS))
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(random_edge_case_texts(rng, rng.randint(0, 5)) for _ in range(20))
        body = buffer.getvalue().removesuffix(rng.choice(["", "\r\n"]))
        header = LAYOUTS[kind].header + rng.choice(["\n", "\r\n"])
        uploads.append((upload_id, kind, "random.csv", START, header + body))
    uploads.append(
        (
            -1,
            "labels",
            "wide.csv",
            START,
            "ID,CLASSIFIED,TYPE\nAB-1,BUG,BUG" + ",surplus" * 30_000,
        )
    )
    return uploads


def test_random_upload_parsing_matches_python_csv(spark, tmp_path):
    tables = write_tables(tmp_path, csv_uploads=random_uploads())
    assert_rows(
        sheets.load_csv_uploads(spark, tables.folder),
        expected_sheets.load_csv_uploads(tables),
    )
    assert_rows(
        sheets.validate_csv_uploads(spark, tables.folder),
        expected_sheets.validate_csv_uploads(tables),
    )


def test_random_file_parsing_matches_python_csv(spark, tmp_path):
    uploads = [
        (*upload[:4], re.sub('\r(?=")', "\r.", upload[4]))
        for upload in random_uploads()
    ]
    tables = write_tables(tmp_path, csv_uploads=uploads)
    assert_files_load_like_uploads(
        spark, tables, write_upload_folders(tables, tmp_path), f"{tmp_path}/out"
    )


def test_file_reader_strips_trailing_carriage_return_from_last_field_only(
    spark, tmp_path
):
    (tmp_path / "sheet.csv").write_bytes(b'ID,CLASSIFIED,TYPE\n"a\r","b\r\n","c\r"\n')
    records_df = SheetFiles.at(spark, {"labels": str(tmp_path)}).records("labels")
    assert_rows(records_df.select(*LAYOUTS["labels"].columns), [("a\r", "b\r\n", "c")])


def test_folder_ingestion_matches_upload_table_and_loads_each_file_once(
    spark, tables, tmp_path, monkeypatch
):
    folders = write_upload_folders(tables, tmp_path)
    sheets.load_csv_folders(spark, {"labels": folders["labels"]}, f"{tmp_path}/out")
    monkeypatch.setattr(sheet_files, "MAX_SKIPPED_FILES", 3)
    assert_files_load_like_uploads(spark, tables, folders, f"{tmp_path}/out")


def test_loads_200mb_csv_with_1gb_heap(spark, tmp_path):
    (tmp_path / "in").mkdir()
    record = '7,AB-1,"two\nlines, ' + "padding " * 10 + '"\n'
    (tmp_path / "in" / "large.csv").write_text(",ID,SUMMARY\n" + record * 2_000_000)
    command = [
        sys.executable,
        "-m",
        "bugsift",
        "load",
        "--summaries",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
    ]
    submit_args = "--driver-memory 1g --master local[2] --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    subprocess.run(
        command,
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        cwd=Path(__file__).parents[1],
        check=True,
    )
    assert Table(spark, f"{tmp_path}/out/summaries").read().count() == 2_000_000


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    # The first CSV is synthetic and deliberately malformed.
    contents = [
        'ID,CLASSIFIED,TYPE\nAB-1,"a"b,c\nAB-2,"never closed\n',
        "ID,CLASSIFIED,TYPE\nAB-3,BUG,BUG\n",
    ]
    uploads = [
        (upload_id, "labels", "a.csv", START, text)
        for upload_id, text in enumerate(contents)
    ]
    tables = write_tables(tmp_path, csv_uploads=uploads)
    assert (1, "ok", 1, 0, 0, 0, 0) in sheets.validate_csv_uploads(
        spark, tables.folder
    ).collect()


def test_harvest_rerun_replaces_csv_output(spark, tables, tmp_path):
    previous_tables = write_tables(
        tmp_path / "earlier", issue_labels=[("GONE-1", "BUG", "BUG")]
    )
    harvest.harvest_labelled_summaries(spark, previous_tables.folder, str(tmp_path))
    harvest.harvest_labelled_summaries(spark, tables.folder, str(tmp_path))
    (folder,) = Table(spark, f"{tmp_path}/sheets").folders()
    expected = [
        [issue_id, summary or ""]
        for issue_id, summary in expected_pages.harvest_labelled_summaries(tables)
    ]
    assert sorted(row[1:] for row in sheet_rows(folder)) == sorted(expected)
    for partition_dir in Path(folder).glob("project=*"):
        rows = sheet_rows(partition_dir)
        assert [int(row[0]) for row in rows] == list(range(len(rows)))
        assert len({expected_corpus.project(row[1]) for row in rows}) == 1
    failed_pages = [
        row[:2] for row in expected_pages.lookup_issue_pages(tables) if row[1] != "ok"
    ]
    assert_rows(Table(spark, f"{tmp_path}/failed_pages").read(), failed_pages)


def test_no_upload_is_loaded_twice(spark, tables, tmp_path):
    uploads_df = read_table(spark, tables.folder, "csv_uploads")
    sheets.load_sheets(
        UploadedSheets(uploads_df.filter("upload_id < 9")), str(tmp_path)
    )
    assert_rows(
        sheets.load_sheets(UploadedSheets(uploads_df), str(tmp_path)),
        expected_sheets.load_csv_uploads(tables),
    )
    rejected = [
        row[:2]
        for row in expected_sheets.validate_csv_uploads(tables)
        if row[1] != "ok"
    ]
    assert_rows(
        Table(spark, f"{tmp_path}/rejected_files").read().select("upload_id", "reason"),
        rejected,
    )


def test_label_merge_handles_late_and_duplicate_uploads(spark, tables, tmp_path):
    labels_df, uploads_df = (
        read_table(spark, tables.folder, name)
        for name in ("issue_labels", "csv_uploads")
    )
    for batch_filter in ("upload_id < 2", "upload_id >= 2", "upload_id != 1"):
        merged_df = sheets.apply_label_sheets(
            labels_df, UploadedSheets(uploads_df.filter(batch_filter)), str(tmp_path)
        )
    assert_rows(merged_df, expected_sheets.merge_label_uploads(tables))
    records = [
        (row[0], row[3], row[5])
        for row in expected_sheets.load_csv_uploads(tables)
        if row[1] == "labels"
    ]
    rejected_df = (
        Table(spark, f"{tmp_path}/rejected_records")
        .read()
        .select("upload_id", "issue_id", "classified")
    )
    assert_rows(rejected_df, [record for record in records if None in record])


def test_summary_merge_is_idempotent(spark, tables, tmp_path):
    harvest.merge_harvested_summaries(spark, tables.folder, str(tmp_path))
    first_run = expected_pages.merge_harvested_summaries(tables)
    expected = [
        (issue_id, summary, "kept" if action == "kept" else "unchanged")
        for issue_id, summary, action in first_run
    ]
    assert_rows(
        harvest.merge_harvested_summaries(spark, tables.folder, str(tmp_path)), expected
    )


def test_model_statistics_update_is_idempotent(spark, tables, tmp_path):
    features.update_model_statistics(spark, tables.folder, str(tmp_path))
    rerun_df = features.update_model_statistics(spark, tables.folder, str(tmp_path))
    assert_rows(rerun_df, expected_corpus.update_model_statistics(tables))
    rows_by_label = expected_corpus.group_by(
        expected_corpus.sides(tables)[0], lambda row: row.label
    )
    stored_df = Table(spark, f"{tmp_path}/class_documents").read()
    assert_rows(
        stored_df, [(label, len(rows)) for label, rows in rows_by_label.items()]
    )


def test_model_statistics_track_input_changes_and_reuse_unchanged_audited_counts(
    spark, tables, tmp_path
):
    audited = {name: tables[name] for name in ("issue_labels", "issue_summaries")}
    hand_labelled = tables["hand_labelled"]
    folder = write_tables(tmp_path / "in", **audited).folder
    for rows in (hand_labelled[:40], hand_labelled, hand_labelled[:40]):
        pq.write_table(
            arrow_table("hand_labelled", rows), table_path(folder, "hand_labelled")
        )
        merged_df = features.update_model_statistics(spark, folder, f"{tmp_path}/out")
        assert_rows(merged_df, expected_corpus.update_model_statistics(Tables(folder)))
    assert len(Table(spark, f"{tmp_path}/out/shares/audited").commits()) == 1
    updated_tables = write_tables(
        tmp_path / "in", **audited | {"issue_labels": audited["issue_labels"][:50]}
    )
    merged_df = features.update_model_statistics(spark, folder, f"{tmp_path}/out")
    assert_rows(merged_df, expected_corpus.update_model_statistics(updated_tables))


def test_old_corpus_is_stored_as_audited_partition(spark, tables, tmp_path):
    corpus.build_corpus(spark, tables.folder, str(tmp_path))
    (folder,) = Table(spark, f"{tmp_path}/corpus").folders()
    assert_rows(
        spark.read.parquet(f"{folder}/origin=audited"),
        expected_corpus.stream_join_labels(tables),
    )


def test_csv_folders_and_upload_table_produce_same_classifier(spark, tables, tmp_path):
    report_df = end_to_end.classify_csv_folders(
        spark, write_upload_folders(tables, tmp_path), f"{tmp_path}/out"
    )
    assert_rows(report_df, expected_bayes.classify_csv_files(tables))
    kind_by_id = {upload[0]: upload[1] for upload in tables["csv_uploads"]}
    statuses = [
        row[:2]
        for row in expected_sheets.validate_csv_uploads(tables)
        if kind_by_id[row[0]] in LAYOUTS
    ]
    rejected_df = (
        Table(spark, f"{tmp_path}/out/rejected_files")
        .read()
        .select("file_name", "reason")
    )
    assert_rows(
        rejected_df,
        [
            (f"{upload_id} é+%.csv", status)
            for upload_id, status in statuses
            if status != "ok"
        ],
    )


def test_csv_folders_and_upload_table_produce_same_corpus(spark, tables, tmp_path):
    corpus_df = corpus.corpus_from_csv_folders(
        spark, write_upload_folders(tables, tmp_path), f"{tmp_path}/out"
    )
    assert_rows(corpus_df, expected_sheets.corpus_from_csv_files(tables))

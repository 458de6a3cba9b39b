"""Tests for streaming job restarts and failure recovery."""

import itertools
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bugsift.operators import skew
from bugsift.sources.store import Table
from bugsift.sources.tables import SCHEMAS, table_path
from bugsift.streaming import corpus, crawl
from bugsift.streaming.corpus import pair_table, start_label_join, stream_join_labels
from bugsift.streaming.hand_labels import class_count_table, start_folder_ingestion
from bugsift.streaming.runner import start, stream_table
from tests.support import arrow_table, assert_rows, submit_selected_jobs
from tests.test_exact_jobs import EXPECTED, JOBS


def append_table_file(
    folder: Path, table_name: str, file_index: int, rows: list[tuple]
) -> None:
    """Add a Parquet part file to a table."""
    table_dir = Path(table_path(str(folder), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), table_dir / f"part-{file_index}")


def uncommit_last_batch(output_dir: Path) -> int:
    """Delete the last checkpoint commit to simulate a crash between write and commit, and return its batch ID."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    return last_batch_id


@pytest.fixture(scope="module")
def restarted(request, spark, tables, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_with_restart(name):
        """Stream the first of three files, delete that batch's commit, then restart with all files present."""
        input_dir = base_dir / name / "in[1]"
        output_dir = base_dir / name / "out[1]"
        for file_indices in ([0], [1, 2]):
            for table, file_index in itertools.product(SCHEMAS, file_indices):
                append_table_file(
                    input_dir, table, file_index, tables[table][file_index::3]
                )
            df = JOBS[name](
                spark,
                tables.folder,
                str(output_dir),
                lambda *args: stream_table(spark, input_dir, args[-1]),
            )
            last_batch_id = uncommit_last_batch(output_dir)
        return last_batch_id, df.toArrow()

    return submit_selected_jobs(request, run_with_restart)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_restart_ingests_new_files_and_batch_replay_is_idempotent(
    restarted, tables, name
):
    last_batch_id, rows = restarted[name].result()
    assert last_batch_id >= 2
    assert_rows(rows, EXPECTED[name](tables))


@pytest.mark.parametrize(
    ("files", "batches"),
    [(0, []), (1, [1]), (2, [1, 1]), (3, [1, 1, 1]), (6, [2, 2, 2])],
)
def test_table_is_streamed_in_place_for_any_file_count(spark, tmp_path, files, batches):
    batch_sizes = []
    for file_indices in (range(files), [files]):
        (tmp_path / "issue_labels.parquet").mkdir(exist_ok=True)
        for file_index in file_indices:
            append_table_file(
                tmp_path,
                "issue_labels",
                file_index,
                [(f"AB-{file_index}", "BUG", None)],
            )
        writer = stream_table(spark, str(tmp_path), "issue_labels").writeStream
        start(
            writer.foreachBatch(lambda df, _: batch_sizes.append(df.count())),
            f"{tmp_path}/out",
        ).awaitTermination()
    assert batch_sizes == [*batches, 1]


@pytest.mark.parametrize(
    ("source", "start_stream", "table_of"),
    [
        ("issue_summaries", corpus.start_term_frequencies, corpus.frequency_table),
        ("issue_pages", crawl.start_page_summaries, crawl.summary_table),
        ("issue_pages", crawl.start_fetch_outcomes, crawl.outcome_table),
    ],
)
def test_aggregates_are_kept_in_state_store_and_written_per_batch(
    spark, tables, tmp_path, source, start_stream, table_of
):
    table = table_of(spark, str(tmp_path))
    assert table.read().isEmpty()
    query = start_stream(stream_table(spark, tables.folder, source), str(tmp_path))
    query.awaitTermination()
    state_rows = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_rows.get("stateStoreSave") == table.read().count() > 0
    assert spark.read.parquet(f"{table.path}/batch=0").columns == table.read().columns


def test_resume_fails_when_existing_totals_are_not_in_state_store(
    spark, tables, tmp_path
):
    Table(spark, corpus.frequency_table(spark, str(tmp_path)).path).append(
        spark.range(1), "batch0"
    )
    with pytest.raises(ValueError, match="new output folder"):
        corpus.stream_vocabulary(spark, tables.folder, str(tmp_path))


def test_salted_join_matches_rows_across_restarts(spark, tmp_path):
    ids = ["HOT-1"] * 9 + ["HOT-2"] * 5 + ["HOT-3"] * 4 + ["AB-1", None]
    rows = {
        "issue_labels": [(issue_id, "BUG", None) for issue_id in ids],
        "issue_summaries": [
            (issue_id, f"text {i}", None) for i, issue_id in enumerate(reversed(ids))
        ],
    }
    for batch in range(2):
        for name in rows:
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(name, rows[name][batch::2]),
                tmp_path / name / f"{batch}.parquet",
            )
        streams = [
            spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / name))
            for name in rows
        ]
        start_label_join(
            *streams, str(tmp_path), ["HOT-1", "HOT-2"], ["HOT-1", "HOT-3"]
        ).awaitTermination()
    summaries = rows["issue_summaries"]
    expected = [
        (left, "BUG", text)
        for left in ids
        for right, text, _ in summaries
        if left and left == right
    ]
    assert_rows(pair_table(spark, str(tmp_path)).read(), expected)


def test_key_that_becomes_hot_is_distributed_across_state_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
    output_dir, labels, summaries = tmp_path / "out", [], []
    for batch, (label_count, summary_count) in enumerate([(2, 2), (1, 60), (30, 1)]):
        new_labels = [("HOT-1", "BUG", None)] * label_count + [
            ("AB-1", "NUG", None),
            (None, "BUG", None),
        ]
        ids = ["HOT-1"] * summary_count + ["AB-1", None]
        new_summaries = [
            (issue_id, f"text {batch} {i}", None) for i, issue_id in enumerate(ids)
        ]
        append_table_file(tmp_path, "issue_labels", batch, new_labels)
        append_table_file(tmp_path, "issue_summaries", batch, new_summaries)
        labels, summaries = labels + new_labels, summaries + new_summaries
        expected = [
            (*left[:2], right[1])
            for left in labels
            for right in summaries
            if left[0] and left[0] == right[0]
        ]
        assert_rows(stream_join_labels(spark, str(tmp_path), str(output_dir)), expected)
        uncommit_last_batch(output_dir)
    uncommit_last_batch(output_dir / "lane2")
    assert_rows(stream_join_labels(spark, str(tmp_path), str(output_dir)), expected)
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(f"{output_dir}/lane1/progress")
    )
    partition_sizes = [
        row["count"] for row in state_df.groupBy("partition_id").count().collect()
    ]
    assert sum(partition_sizes) == 62 and max(partition_sizes) < 31


def test_new_csv_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    input_dir = tmp_path / "in box[1]"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    csv_text = ',ID,SUMMARY,CLASSIFIED\n0,AB-1,"two\nlines",BUG\n1,AB-2,unlabelled,\n'
    (input_dir / "first.csv").write_text(csv_text)
    (input_dir / "wrong.csv").write_text(",ID,SUMMARY\n0,AB-3,no class\n")
    start_folder_ingestion(spark, str(input_dir), output_dir).awaitTermination()
    (input_dir / "late 100%.csv").write_text(csv_text + "2,CD-1,wish,NUG")
    os.utime(input_dir / "late 100%.csv", (10**9, 10**9))
    start_folder_ingestion(spark, str(input_dir), output_dir).awaitTermination()
    assert_rows(
        class_count_table(spark, output_dir).read(),
        [("AB", "BUG", 2), ("CD", "NUG", 1)],
    )
    assert_rows(
        Table(spark, f"{output_dir}/hand_labelled").read().select("summary"),
        [("two\nlines",)] * 2 + [("wish",)],
    )
    incomplete, rejected = (
        Table(spark, f"{output_dir}/{name}")
        for name in ("incomplete_records", "rejected_files")
    )
    assert_rows(
        incomplete.read().select("issue_id", "missing"), [("AB-2", "classified")] * 2
    )
    assert_rows(
        rejected.read().select("file_name", "reason"), [("wrong.csv", "bad_header")]
    )

"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bugsift.jobs import discover_jobs, writes_own_output
from bugsift.plans.corpus import corpus_from_csv_folders
from bugsift.plans.end_to_end import classify_csv_folders, study_csv_folders
from bugsift.plans.sheets import load_csv_folders
from bugsift.session import build_session
from bugsift.sources.store import Table
from bugsift.sources.uploads import LAYOUTS

FOLDER_COMMANDS = {
    "load": (load_csv_folders, "load folders of CSV files into a table per kind"),
    "corpus": (
        corpus_from_csv_folders,
        "build the labelled corpus from folders of CSV files",
    ),
    "classify": (
        classify_csv_folders,
        "train and test a classifier on folders of CSV files",
    ),
    "study": (
        study_csv_folders,
        "run all experiments and grid searches on folders of CSV files",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bugsift", description="Tell bug reports from other issues."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder for what the job stores, or else for its result"
    )
    for name, (_, help_text) in FOLDER_COMMANDS.items():
        command_parser = subparsers.add_parser(name, help=help_text)
        for kind, layout in LAYOUTS.items():
            command_parser.add_argument(
                f"--{kind}", help=f"folder of files with the header {layout.header}"
            )
        command_parser.add_argument(
            "--output", required=True, help="folder for the report and everything else"
        )
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command in FOLDER_COMMANDS:
        folders = {kind: getattr(args, kind) for kind in LAYOUTS if getattr(args, kind)}
        return FOLDER_COMMANDS[args.command][0](spark, folders, args.output)
    job = discover_jobs()[args.job]
    if writes_own_output(job):
        return job(spark, args.data, output_dir=args.output)
    result_df = job(spark, args.data)
    return (
        Table(spark, f"{args.output}/{args.job}").replace(result_df).read()
        if args.output
        else result_df
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    else:
        _run_command(build_session(), args).show(30, truncate=60)

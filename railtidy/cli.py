"""Command-line interface to list jobs, run a job, or process a directory of export files."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from railtidy.jobs import JOBS
from railtidy.plans.publishing import FolderCleaningRun
from railtidy.plans.salvage import FILE_COUNTS, salvage_folder
from railtidy.session import build_session
from railtidy.settings import DEFAULTS, Settings
from railtidy.sources.exports import EXPORT_LAYOUT, infer_layout_from_header

_THRESHOLD_HELP = "similarity score from which two station names are merged"
_SETTINGS_HELP = (
    "TOML file with the threshold, the station key rules and the validity limits"
)
_BY_HEADER_HELP = (
    "take the columns from the files' common header instead of the standard order"
)
_SPLIT_FUSED_HELP = (
    "take quotes for stray if they enclose lines as wide as whole records"
)


def _print_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _resolve_settings(
    args: argparse.Namespace, default: Settings = DEFAULTS
) -> Settings:
    settings = (
        Settings.from_toml(args.settings.read_text("utf-8"))
        if args.settings
        else default
    )
    return (
        settings
        if args.threshold is None
        else replace(settings, threshold=args.threshold)
    )


def _run_job(args: argparse.Namespace) -> None:
    job, job_kwargs = JOBS[args.job], {}
    job_params = inspect.signature(job).parameters
    if "settings" in job_params:
        job_kwargs["settings"] = _resolve_settings(args, job_params["settings"].default)
    elif args.settings or args.threshold is not None:
        raise SystemExit(f"{args.job} takes no threshold or other settings")
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = args.output_dir
    elif args.output_dir:
        raise SystemExit(f"{args.job} takes no output folder")
    result_df = job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _create_folder_run(args: argparse.Namespace) -> FolderCleaningRun:
    spark = build_session(args.master)
    layout = (
        infer_layout_from_header(spark, args.input_dir)
        if args.by_header
        else EXPORT_LAYOUT
    )
    return FolderCleaningRun(
        spark, args.input_dir, args.output_dir, _resolve_settings(args), layout
    )


def _run_clean(args: argparse.Namespace) -> None:
    _create_folder_run(args).clean()


def _run_deliver(args: argparse.Namespace) -> None:
    run = _create_folder_run(args)
    run.deliver()
    run.count_outputs().show(truncate=False)


def _run_salvage(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    layout = (
        infer_layout_from_header(spark, args.input_dir)
        if args.by_header
        else EXPORT_LAYOUT
    )
    layout = replace(layout, splits_fused=args.split_fused)
    salvage_folder(spark, args.input_dir, args.output_dir, layout)
    counts_df = spark.read.parquet(f"{args.output_dir}/{FILE_COUNTS}")
    counts_df.orderBy("n_rejected", ascending=False).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railtidy", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_print_jobs
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output-dir", help="where the job stores its tables, models or reports"
    )
    run_parser.add_argument("--threshold", type=int, help=_THRESHOLD_HELP)
    run_parser.add_argument("--settings", type=Path, help=_SETTINGS_HELP)
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show if the result is not saved"
    )
    run_parser.set_defaults(command=_run_job)

    for name, handler, help_text in (
        (
            "clean",
            _run_clean,
            "write the cleaned data set and audit report of a folder of exports",
        ),
        (
            "deliver",
            _run_deliver,
            "like clean, plus the chart tables; resumes an interrupted run",
        ),
    ):
        folder_parser = subparsers.add_parser(name, help=help_text)
        folder_parser.add_argument("input_dir")
        folder_parser.add_argument("output_dir")
        folder_parser.add_argument("--threshold", type=int, help=_THRESHOLD_HELP)
        folder_parser.add_argument("--settings", type=Path, help=_SETTINGS_HELP)
        folder_parser.add_argument(
            "--by-header", action="store_true", help=_BY_HEADER_HELP
        )
        folder_parser.set_defaults(command=handler)

    salvage_parser = subparsers.add_parser(
        "salvage", help="part the sound records from the broken lines"
    )
    salvage_parser.add_argument("input_dir")
    salvage_parser.add_argument("output_dir")
    salvage_parser.add_argument(
        "--by-header", action="store_true", help=_BY_HEADER_HELP
    )
    salvage_parser.add_argument(
        "--split-fused", action="store_true", help=_SPLIT_FUSED_HELP
    )
    salvage_parser.set_defaults(command=_run_salvage)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("railtidy").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)

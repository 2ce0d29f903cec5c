"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from vitrine.plans import get_all_jobs
from vitrine.session import build_session
from vitrine.sources.sinks import save_table
from vitrine.workspace import mark_output_folder

Jobs = Mapping[str, Callable[..., DataFrame]]


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vitrine", description="Run one of the Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--out",
            help="the folder for the job's outputs and, in result/, the rows it returns",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        if "seed" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--seed", type=int, help="the seed of the job's random draws"
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job named in ``argv``, looking it up in ``jobs`` (default: all jobs in ``vitrine.plans``)."""
    args = _build_parser(jobs or get_all_jobs()).parse_args(argv)
    optional_args = {"out_dir": args.out, "seed": getattr(args, "seed", None)}
    job_params = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value
        for name, value in optional_args.items()
        if name in job_params and value is not None
    }
    spark = build_session(args.master)
    if args.out:
        mark_output_folder(spark, args.out)
    result_df = args.job(spark, args.data, **job_kwargs)
    if args.out:
        result_df = save_table(result_df, f"{args.out}/result")
    if args.show:
        result_df.show(args.show, truncate=60)

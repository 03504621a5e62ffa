"""Command-line interface: ``keyloom <command> --store <folder> ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.cli.commands import COMMANDS
from keyloom.streaming.landing import await_all


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="keyloom", description="Run a job on a store of tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, *job_args) in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for job_arg in job_args:
            job_arg.declare(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show or write its DataFrame, or await its streaming queries."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"keyloom {args.command}").getOrCreate()
    job, *job_args = COMMANDS[args.command]
    result = job(
        **{job_arg.parameter: job_arg.resolve(spark, args) for job_arg in job_args}
    )
    if not isinstance(result, DataFrame):
        await_all(result)
    elif args.output:
        result.write.parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)

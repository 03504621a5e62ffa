"""Command-line interface: ``python -m keyloom.llm <query> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keyloom.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query on a directory of tables and write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="keyloom.llm", description="Run a query on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "--data", required=True, help="a folder of <table>.parquet"
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"keyloom {args.query.__name__}").getOrCreate()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

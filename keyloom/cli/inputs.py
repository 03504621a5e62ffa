"""Argument types that convert command-line options into job arguments."""

from __future__ import annotations

import inspect
from abc import ABC, abstractmethod
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.search import Search
from keyloom.sources.lines import read_lines
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store
from keyloom.streaming.landing import read_landing

Job = Callable[..., Any]


@dataclass(frozen=True)
class JobArgument(ABC):
    """Base class that maps one or more CLI options to the job argument named by ``parameter``."""

    parameter: str

    @property
    def flag(self) -> str:
        """The name of the primary CLI option."""
        return "--" + self.parameter.replace("_", "-")

    @abstractmethod
    def declare(self, parser: ArgumentParser, job: Job) -> None:
        """Add the options to a subcommand's parser."""

    def resolve(self, spark: SparkSession, args: Namespace) -> Any:
        """Return the job argument's value from the parsed options."""
        return getattr(args, self.parameter)


@dataclass(frozen=True)
class ValueArgument(JobArgument):
    """A single value, or a list if ``many`` is set. Optional if the job defines a default."""

    help: str
    kind: Callable[[str], Any] = str
    many: bool = False

    def declare(self, parser: ArgumentParser, job: Job) -> None:
        default = inspect.signature(job).parameters[self.parameter].default
        parser.add_argument(
            self.flag,
            type=self.kind,
            nargs="+" if self.many else None,
            default=default,
            required=default is inspect.Parameter.empty,
            help=self.help,
        )


@dataclass(frozen=True)
class FlagArgument(JobArgument):
    """A boolean flag that defaults to false."""

    help: str

    def declare(self, parser: ArgumentParser, job: Job) -> None:
        parser.add_argument(self.flag, action="store_true", help=self.help)


@dataclass(frozen=True)
class KeyValueArgument(JobArgument):
    """A mapping passed as ``KEY=VALUE`` pairs."""

    help: str
    key_kind: Callable[[str], Any] = str
    kind: Callable[[str], Any] = str

    def declare(self, parser: ArgumentParser, job: Job) -> None:
        _add_key_value_option(parser, self.flag, self.help)

    def resolve(self, spark: SparkSession, args: Namespace) -> dict[Any, Any]:
        pairs = getattr(args, self.parameter)
        return {self.key_kind(key): self.kind(value) for key, value in pairs}


class StoreArgument(JobArgument):
    """A ``Store`` with its own path, file format and options."""

    def declare(self, parser: ArgumentParser, job: Job) -> None:
        parser.add_argument(
            self.flag, required=True, help="the folder or URI of the tables"
        )
        parser.add_argument(
            f"{self.flag}-format", choices=["parquet", "orc"], default="parquet"
        )
        _add_key_value_option(
            parser, f"{self.flag}-options", "reader, writer and file system options"
        )

    def resolve(self, spark: SparkSession, args: Namespace) -> Store:
        return Store(
            spark,
            getattr(args, self.parameter),
            file_format=getattr(args, f"{self.parameter}_format"),
            options=dict(getattr(args, f"{self.parameter}_options")),
        )


class CsvFilesArgument(JobArgument):
    """CSV files, read as a DataFrame of raw lines."""

    def declare(self, parser: ArgumentParser, job: Job) -> None:
        parser.add_argument(
            "--csv", required=True, help="a file, folder or glob, also compressed"
        )

    def resolve(self, spark: SparkSession, args: Namespace) -> DataFrame:
        return read_lines(spark, args.csv)


@dataclass(frozen=True)
class StreamSourceArgument(JobArgument):
    """A streaming source that reads rows matching ``spec`` from a landing directory."""

    spec: TableSpec

    def declare(self, parser: ArgumentParser, job: Job) -> None:
        columns = ", ".join(self.spec.columns)
        parser.add_argument(
            "--landing", required=True, help=f"a folder of Parquet: {columns}"
        )

    def resolve(self, spark: SparkSession, args: Namespace) -> DataFrame:
        return read_landing(spark, args.landing, self.spec)


class SearchArgument(JobArgument):
    """A search query built from term, exact-match and range filters."""

    def declare(self, parser: ArgumentParser, job: Job) -> None:
        _add_key_value_option(
            parser,
            "--words",
            "terms that a text field must hold, as in 'title=Blue Night'",
        )
        _add_key_value_option(
            parser, "--exact", "whole values of exact fields, as in status=Official"
        )
        _add_key_value_option(
            parser, "--ranges", "bounds of integer fields, as in year=1970..2009"
        )

    def resolve(self, spark: SparkSession, args: Namespace) -> Search:
        ranges = {
            name: tuple(map(int, bounds.split(".."))) for name, bounds in args.ranges
        }
        return Search(dict(args.words), dict(args.exact), ranges)


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag, type=pair, nargs="+", default=[], metavar="KEY=VALUE", help=help_text
    )

"""Discover the library's queries, table specs and reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from keyloom import plans
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's functions whose first parameters are ``(spark, data_dir)``, by name."""
    return {
        member.__name__: member
        for member in filter(inspect.isfunction, _iter_module_members())
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def all_tables() -> list[TableSpec]:
    """Return all table specs declared in this package, deduplicated by name."""
    return list(
        {
            spec.name: spec
            for spec in _iter_module_members()
            if isinstance(spec, TableSpec)
        }.values()
    )


def get_store_tables(store: Store) -> dict[str, TableSpec]:
    """Return the specs of a store's inherited, snapshot-backed and written tables, by name."""
    inherited = get_store_tables(store.base).values() if store.base else ()
    specs = [
        *inherited,
        *filter(store.has_snapshot, all_tables()),
        *store.written_tables(),
    ]
    return {spec.name: spec for spec in specs}


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if there is none.

    Approximate and model-based queries have no reference SQL.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _iter_module_members() -> Iterator[object]:
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        yield from vars(importlib.import_module(module.name)).copy().values()

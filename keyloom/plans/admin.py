"""Admin commands for running queries by name and maintaining a store."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

from keyloom.plans.registry import all_queries
from keyloom.sources.records import create_literal_df
from keyloom.sources.store import Store


def run_query(store: Store, name: str, settings: Mapping[str, str]) -> DataFrame:
    """Run a registered query by name without modifying the store."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"no query {name}; there are {', '.join(sorted(queries))}")
    parameters = {parameter: json.loads(value) for parameter, value in settings.items()}
    return queries[name](store.spark, store.folder.root, **parameters)


def repartition_table(store: Store, table: str, partitions: int) -> DataFrame:
    """Repartition a table into more partitions than its size-based default."""
    specs = {spec.name: spec for spec in store.written_tables()}
    if table not in specs:
        raise ValueError(f"no written table {table}; there are {', '.join(specs)}")
    return store.table(specs[table]).repartition(partitions).read()


def list_unused_paths(store: Store) -> DataFrame:
    """List the files and folders of superseded table versions. Nothing is deleted."""
    tables = map(store.table, store.written_tables())
    unused_paths = [
        (table.spec.name, path) for table in tables for path in table.unused_paths()
    ]
    return create_literal_df(
        store.spark, {"table_name": "string", "path": "string"}, unused_paths
    )

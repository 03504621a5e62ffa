"""Register stored tables and named functions for use in Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store


def run_sql(
    store: Store,
    tables: Iterable[TableSpec],
    query: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the store's ``tables`` as temporary views under their own names and run ``query``.

    The views stay registered in the session as snapshots taken at the time of the call. ``args``
    binds named parameters such as ``:year``.
    """
    for spec in tables:
        store.read(spec).createOrReplaceTempView(spec.name)
    return store.spark.sql(query, dict(args or {}))


def register_namespace(
    store: Store, tables: Iterable[TableSpec], namespace: str
) -> None:
    """Register the current snapshots of the store's ``tables`` as ``<namespace>.<table>``.

    These are views in Spark's catalog, so other sessions that share the catalog see them too.
    """
    store.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_validate_identifier(namespace)}")
    for spec in tables:
        source = store.table(spec).sql_source()
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in spec.columns.items()
        )
        query = f"SELECT * FROM {source}" if source else f"SELECT {nulls} WHERE false"
        store.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.`{spec.name}` AS {query}")


def register_sql_function(
    spark: SparkSession, name: str, parameters: str, body: str
) -> None:
    """Register a SQL expression as the temporary function ``name``.

    Spark inlines the body, so the function adds no overhead to the expression.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {_validate_identifier(name)}({parameters}) RETURN {body}"
    )


def _validate_identifier(name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot be used as a name in SQL")
    return name

"""Table loaders that write every input row to either the target table or a quarantine table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators import Transform, unchanged
from keyloom.operators.merge import has_non_null_key
from keyloom.runtime import run_concurrently
from keyloom.sources.csv import ParseResult
from keyloom.sources.lines import LINE_COLUMNS
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store
from keyloom.sources.table import KeyedTable


def rejected_lines_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for CSV lines rejected while loading ``spec``.

    The key includes the line text, so a later file with the same name cannot overwrite a different
    rejected line.
    """
    columns = {**LINE_COLUMNS, "reason": "string", "field_no": "int"}
    return TableSpec(
        f"{spec.name}_rejected_lines", columns, ("file_name", "line_id", "line")
    )


def rejected_rows_spec(spec: TableSpec, source_spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for source rows that have no valid key in ``spec``."""
    columns = {**source_spec.columns, "reason": "string"}
    return TableSpec(f"{spec.name}_rejected_rows", columns, source_spec.key)


def reload_csv(
    table: KeyedTable, parsed: ParseResult, transform: Transform = unchanged
) -> KeyedTable:
    """Overwrite a table and its quarantine table with parsed CSV lines.

    Applies ``transform`` to the valid rows, then deduplicates by key, keeping the last line.
    """
    run_concurrently(
        table.store.spark,
        lambda: table.replace(transform(parsed.rows), latest_by="line_id"),
        lambda: table.store.table(rejected_lines_spec(table.spec)).replace(
            parsed.rejects
        ),
    )
    return table


def upsert_csv(
    table: KeyedTable, parsed: ParseResult, transform: Transform = unchanged
) -> KeyedTable:
    """Like :func:`reload_csv`, but upsert into both tables instead of overwriting them."""
    run_concurrently(
        parsed.rows.sparkSession,
        lambda: table.upsert(transform(parsed.rows), latest_by="line_id"),
        lambda: quarantine(
            table.store, rejected_lines_spec(table.spec), parsed.rejects
        ),
    )
    return table


def write_keyed(
    table: KeyedTable,
    df: DataFrame,
    source_spec: TableSpec,
    write: Callable[[DataFrame], object],
) -> KeyedTable:
    """Pass rows whose key columns are all non-null to ``write``, and quarantine the rest.

    ``source_spec`` describes the table ``df`` came from. The quarantine uses its columns and key.
    """
    key = table.spec.key
    null_key_df = df.filter(~has_non_null_key(key)).withColumn(
        "reason", null_key_reason(key)
    )
    run_concurrently(
        df.sparkSession,
        lambda: write(df.filter(has_non_null_key(key))),
        lambda: quarantine(
            table.store, rejected_rows_spec(table.spec, source_spec), null_key_df
        ),
    )
    return table


def quarantine(store: Store, spec: TableSpec, rejected_df: DataFrame) -> KeyedTable:
    """Upsert rejected rows into a quarantine table, deduplicating redelivered or reloaded rows."""
    return store.table(spec).upsert(rejected_df, latest_by="reason")


def null_key_reason(key: Sequence[str]) -> Column:
    """Return a reason naming the first null key column, e.g. ``null_year``, or null if none is."""
    return F.coalesce(*(F.when(F.col(name).isNull(), f"null_{name}") for name in key))

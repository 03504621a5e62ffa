"""Column name helpers for operators that must pass through arbitrary input columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name ``_<name>``, appending underscores to avoid collisions."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def quoted_columns(df: DataFrame) -> list[str]:
    """Return all column names in backticks so dots are not parsed as nested field access."""
    return ["`" + column.replace("`", "``") + "`" for column in df.columns]

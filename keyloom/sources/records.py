"""Helpers for conforming data to a declared schema."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bind_schema(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``fields``, a mapping of column name to Spark SQL type.

    A camel-case field such as ``countryCode`` falls back to the column ``country_code``.

    Raises:
        ValueError: If a field has no matching column. Spark's readers would fill it with nulls.
    """
    input_cols = set(df.columns)
    source_cols = {
        name: name if name in input_cols else _snake_case(name) for name in fields
    }
    missing = [
        name for name, source_col in source_cols.items() if source_col not in input_cols
    ]
    if missing:
        raise ValueError(
            f"no column for {', '.join(missing)} among {', '.join(df.columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST(`{source_cols[name]}` AS {dtype}) AS `{name}`"
            for name, dtype in fields.items()
        )
    )


def create_literal_df(
    spark: SparkSession, fields: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from plain Python values, matched to ``fields`` by position."""
    struct_fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in fields.items())
    rows_json = json.dumps([dict(zip(fields, row, strict=True)) for row in rows])
    return spark.tvf.inline(
        F.from_json(F.lit(rows_json), f"array<struct<{struct_fields}>>")
    )


def _snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()

"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.plans.labour.tables import UNEMPLOYMENT, UNEMPLOYMENT_LINES
from keyloom.plans.messages.keywords import MESSAGES
from keyloom.plans.music.tables import ALBUMS, COUNTRIES, PERFORMER_WRITES, PERFORMERS
from keyloom.plans.weather.tables import READINGS, SKY_LABELS, STATIONS, WEATHER_LINES
from keyloom.sources.lines import BULK_LINES

INPUT_TABLES = {
    spec.name: spec
    for spec in (
        *(PERFORMERS, ALBUMS, COUNTRIES, PERFORMER_WRITES, BULK_LINES),
        *(STATIONS, READINGS, SKY_LABELS, WEATHER_LINES),
        *(UNEMPLOYMENT, UNEMPLOYMENT_LINES, MESSAGES),
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

Rows = Iterable[Sequence[object] | Mapping[str, object]]


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(to_arrow_schema(spark_schema), rows), spark_schema
    )


def lines(spark: SparkSession, *texts: str, file_name: str = "input.csv") -> DataFrame:
    """Create a DataFrame of text lines with ids starting at 1."""
    rows = [(line_id, file_name, text) for line_id, text in enumerate(texts, 1)]
    return create_df(spark, BULK_LINES.schema, rows)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write input tables by name as Parquet snapshots and return their folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        columns = INPUT_TABLES[name].columns
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        pq.write_table(_to_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in INPUT_TABLES:
                connection.read_parquet(str(path)).to_table(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence[object]]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to tuples, preserving order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return [tuple(row) for row in rows]


def assert_rows(
    actual: DataFrame | pa.Table, expected: object, ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual_rows = to_tuples(actual)
    expected_rows = to_tuples(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def rows_by_file(df: DataFrame) -> list[list[tuple]]:
    """Return each input Parquet file's rows in stored order, with files sorted by path."""
    paths = sorted(unquote(urlparse(uri).path) for uri in df.inputFiles())
    return [to_tuples(pq.ParquetFile(path).read()) for path in paths]


def known_styles_by_name(data_dir: str) -> dict[str, list[str]]:
    """Return each performer's distinct styles in list order, excluding null and ``Unknown``."""
    return {
        name: [
            style
            for style in dict.fromkeys(styles or [])
            if style not in (None, "Unknown")
        ]
        for name, styles in to_tuples(
            run_duckdb(data_dir, "SELECT name, styles FROM performers")
        )
    }


def tokenize_message(text: str | None) -> list[str]:
    """Lowercase a message and split it into tokens on ASCII whitespace."""
    return re.findall(r"\S+", (text or "").lower(), re.ASCII)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def _to_arrow_table(schema: pa.Schema, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other

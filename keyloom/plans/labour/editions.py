"""Ingestion of the labour statistics CSV editions, across which each year appears many times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.series import summarize_changes
from keyloom.plans.labour.tables import RATE, UNEMPLOYMENT, UNEMPLOYMENT_LINES
from keyloom.sources.csv import PlainCsv, decimal, integer, text
from keyloom.sources.loading import reload_csv
from keyloom.sources.store import Store

_FIELD_FOR_TYPE = {
    "bigint": integer(kind="bigint"),
    "int": integer(),
    "double": decimal(9, "double"),
    "string": text().optional(),
}

TABLE_COLUMNS = tuple(UNEMPLOYMENT.columns)


def edition_layout(columns: Sequence[str] = TABLE_COLUMNS) -> PlainCsv:
    """Return the CSV layout for files with a header row and the given table columns."""
    fields = {name: _FIELD_FOR_TYPE[UNEMPLOYMENT.columns[name]] for name in columns}
    return PlainCsv(fields, header=True)


def load_unemployment(
    store: Store, lines: DataFrame, columns: Sequence[str] = TABLE_COLUMNS
) -> DataFrame:
    """Truncate and reload the labour table with the last valid record for each year.

    Fields map to table columns by position unless ``columns`` names them. Footnotes are specific
    to an edition, so they are stored as an empty string for every year.
    """
    return reload_csv(
        store.table(UNEMPLOYMENT),
        edition_layout(columns).parse(lines),
        lambda df: df.withColumn("footnotes", F.lit("")),
    ).read()


def unemployment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the labour table from all editions and return it."""
    store = Store.scratch(spark, data_dir)
    return load_unemployment(store, store.read(UNEMPLOYMENT_LINES))


def csv_scan_header(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the valid lines of all editions into typed rows with footnotes and source metadata.

    With ``strict``, a malformed line fails the job.
    """
    return edition_layout().rows(
        Store(spark, data_dir).read(UNEMPLOYMENT_LINES), strict
    )


def unemployment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and by how much each year's rate was revised across editions."""
    return summarize_changes(
        csv_scan_header(spark, data_dir), "year", "line_id", RATE
    ).select(
        "year",
        F.col("rows").alias("editions"),
        *(
            F.col(name).alias(f"{name}_rate")
            for name in ("first", "last", "min", "max")
        ),
        F.col("changes").alias("revisions"),
    )

"""Upsert pending edits into the performers table in ``write_id`` order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.merge import (
    CELLS,
    has_non_null_key,
    latest_per_cell,
    latest_per_key,
)
from keyloom.plans.music.tables import PERFORMER_WRITES, PERFORMERS
from keyloom.sources.loading import write_keyed
from keyloom.sources.store import Store


def winning_writes(writes: DataFrame) -> DataFrame:
    """Return the latest full-row write per name, with the performer columns and ``write_id``."""
    valid_writes = PERFORMERS.bind(writes, "write_id").filter(
        has_non_null_key(PERFORMERS.key)
    )
    return latest_per_key(valid_writes, PERFORMERS.key, ["write_id"])


def apply_row_writes(store: Store) -> DataFrame:
    """Upsert the latest pending write per performer name as a full row."""
    table = store.table(PERFORMERS)
    upsert = partial(table.upsert, latest_by="write_id")
    return write_keyed(
        table, store.read(PERFORMER_WRITES), PERFORMER_WRITES, upsert
    ).read()


def apply_column_writes(store: Store) -> DataFrame:
    """Upsert each performer field from the latest pending write that marks it as changed."""
    table = store.table(PERFORMERS)
    upsert = partial(table.upsert_columns, latest_by="write_id", changed="changed")
    return write_keyed(
        table, store.read(PERFORMER_WRITES), PERFORMER_WRITES, upsert
    ).read()


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performers after applying pending writes as full-row upserts."""
    return apply_row_writes(Store.scratch(spark, data_dir))


def upsert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performers after upserting only the changed columns of pending writes."""
    return apply_column_writes(Store.scratch(spark, data_dir))


def upsert_lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost updates: fields where full-row and column-level upserts would differ.

    Editors submit full records, including stale values. ``intended`` is the value after applying
    only the changed columns, and ``written`` is the value after applying full rows. If only a
    full-row upsert would insert a performer, all of its ``intended`` values are null.
    """

    def build_comparison(name: str) -> Column:
        update = F.col(CELLS)[name]
        values = (
            F.when(update.isNotNull(), update["value"]).otherwise(F.col(name)),
            F.col("row")[name],
        )
        intended, written = (
            F.to_json(value) if name == "styles" else value for value in values
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            intended.alias("intended"),
            written.alias("written"),
        )

    store = Store(spark, data_dir)
    writes = store.read(PERFORMER_WRITES)
    column_updates = latest_per_cell(
        writes, PERFORMERS.key, PERFORMERS.values, "write_id", "changed"
    )
    return (
        winning_writes(writes)
        .select("name", F.struct(*PERFORMERS.values).alias("row"))
        .join(column_updates, "name", "left")
        .join(store.read(PERFORMERS), "name", "left")
        .select("name", F.inline(F.array(*map(build_comparison, PERFORMERS.values))))
        .filter(~F.equal_null("intended", "written"))
    )

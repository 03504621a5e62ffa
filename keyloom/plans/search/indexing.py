"""Build and incrementally update the search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.merge import sum_per_key
from keyloom.operators.search import SearchSchema
from keyloom.plans.music.edits import winning_writes
from keyloom.plans.music.tables import ALBUMS, PERFORMER_WRITES, PERFORMERS
from keyloom.runtime import materialize
from keyloom.sources.store import Store

ALBUM_SEARCH = SearchSchema(
    ALBUMS, text=("title", "performer"), exact=("year", "country", "status")
)

PERFORMER_SEARCH = SearchSchema(
    PERFORMERS,
    text=("name", "born", "died", "styles"),
    exact=("country", "gender", "type"),
)


def rebuild_index(store: Store, schema: SearchSchema) -> DataFrame:
    """Rebuild a table's index from scratch and truncate its change table.

    Changes record the index version (``edition``) they apply to, so the index stays consistent if
    the job is interrupted at any point.
    """
    entries = schema.segments(store.read(schema.table))
    index = store.table(schema.index).rebuild(entries, in_segments=True)
    store.table(schema.index_changes).truncate()
    return index.read()


def read_index(store: Store, schema: SearchSchema) -> DataFrame:
    """Return the index entries from the last rebuild with subsequent changes applied."""
    index = store.table(schema.index)
    changes = store.table(schema.index_changes)
    base_entries = index.read()
    if not changes.has_files():
        return base_entries
    deltas = changes.read().filter(F.col("edition") == index.edition())
    added = deltas.filter(F.col("sign") > 0).select(base_entries.columns)
    return base_entries.join(deltas, base_entries.columns, "left_anti").unionByName(
        added
    )


def update_index(store: Store, schema: SearchSchema, df: DataFrame) -> DataFrame:
    """Index the new or updated rows in ``df``, writing only the entries that change.

    Deltas are added to a separate counter table, where a removal and a later addition of the same
    entry cancel out. They are computed against the index itself, so the update is idempotent and
    can run before or after the rows are written to the source table.

    Returns:
        The changed entries, each with an ``action`` of ``add`` or ``remove``.
    """
    current = read_index(store, schema).join(df, schema.key, "left_semi")
    desired = schema.entries(df)
    deltas = desired.withColumn("sign", F.lit(1)).unionByName(
        current.withColumn("sign", F.lit(-1))
    )
    changes = materialize(
        sum_per_key(deltas, desired.columns, ["sign"], drop_zeros=True)
    )
    index_version = F.lit(store.table(schema.index).edition())
    store.table(schema.index_changes).add(
        changes.withColumn("edition", index_version), drop_zeros=True
    )
    action = F.when(F.col("sign") > 0, "add").otherwise("remove")
    return changes.withColumn("action", action).drop("sign")


def index_performers(store: Store) -> DataFrame:
    """Rebuild the performer index."""
    return rebuild_index(store, PERFORMER_SEARCH)


def index_albums(store: Store) -> DataFrame:
    """Rebuild the album index and return the album count and first title per field and term."""
    return (
        rebuild_index(store, ALBUM_SEARCH)
        .groupBy("term", "field")
        .agg(F.count("*").alias("album_count"), F.min("title").alias("first_title"))
        .select("field", "term", "album_count", "first_title")
    )


def index_pending_writes(store: Store) -> DataFrame:
    """Update the performer index with the pending full-row writes."""
    updates = materialize(winning_writes(store.read(PERFORMER_WRITES)))
    return update_index(store, PERFORMER_SEARCH, updates)


def search_index_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the performer index, with one row per distinct field, term and name."""
    return index_performers(Store.scratch(spark, data_dir))


def search_index_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the album index and return its term dictionary."""
    return index_albums(Store.scratch(spark, data_dir))


def search_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performer index entries added or removed by the pending writes."""
    store = Store.scratch(spark, data_dir)
    index_performers(store)
    return index_pending_writes(store)

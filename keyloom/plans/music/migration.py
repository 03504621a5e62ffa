"""Copying the performers to another store, and keeping the copy true to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.arrays import as_set, true_condition_names
from keyloom.operators import Transform, unchanged
from keyloom.plans.music.edits import apply_row_writes
from keyloom.plans.music.tables import PERFORMERS
from keyloom.runtime import materialize
from keyloom.sources.store import Store


def with_style_sets(performers: DataFrame) -> DataFrame:
    """Normalize each performer's ``styles`` to a set for migration and comparison."""
    return performers.withColumn("styles", as_set(F.col("styles")))


def migrate(
    source: Store, target: Store, transform: Transform = unchanged
) -> DataFrame:
    """Upsert the source performers into the target, preserving target-only rows.

    Each store has its own location, format and options, so they may be on different clusters.
    ``transform`` may modify or filter rows before they are written.
    """
    performers = with_style_sets(source.read(PERFORMERS))
    return target.table(PERFORMERS).upsert(transform(performers)).read()


def find_mismatched_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return source rows that are missing or different in the target.

    ``status`` is ``missing`` or ``different``, and ``differing`` lists the mismatched columns.
    """
    target_rows = with_style_sets(target).select(
        "name", F.struct(*PERFORMERS.values).alias("copy")
    )
    is_missing = F.col("copy").isNull()
    mismatch_flags = {
        name: ~is_missing & ~F.equal_null(name, f"copy.{name}")
        for name in PERFORMERS.values
    }
    return (
        with_style_sets(source)
        .join(target_rows, "name", "left")
        .withColumn("status", F.when(is_missing, "missing").otherwise("different"))
        .withColumn(
            "differing", F.array_join(true_condition_names(mismatch_flags), ",")
        )
        .filter(is_missing | (F.col("differing") != ""))
        .drop("copy")
    )


def reconcile(source: Store, target: Store) -> DataFrame:
    """Upsert only the performers that are missing or different in the target, and report them.

    Raises:
        RuntimeError: If mismatches remain after the upsert.
    """
    source_rows = source.read(PERFORMERS)
    target_table = target.table(PERFORMERS).create()
    mismatches = materialize(find_mismatched_rows(source_rows, target_table.read()))
    if remaining := find_mismatched_rows(
        source_rows, target_table.upsert(mismatches).read()
    ).count():
        raise RuntimeError(f"{remaining} performers still differ after the repair")
    return mismatches.select("name", "status", "differing")


def migrate_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the performers to an empty store and return the migrated rows."""
    return migrate(Store(spark, data_dir), Store.scratch(spark))


def migration_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending writes to the source, reconcile a stale copy and report the repaired rows."""
    source = Store.scratch(spark, data_dir)
    target = Store.scratch(spark, data_dir)
    apply_row_writes(source)
    return reconcile(source, target)

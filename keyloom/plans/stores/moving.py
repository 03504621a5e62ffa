"""Copying any tables to another store, each through a transform and under a new key if wanted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import Transform, unchanged
from keyloom.operators.joins import union_all
from keyloom.operators.merge import has_non_null_key
from keyloom.operators.ranking import top_k_per_group
from keyloom.plans.labour.tables import UNEMPLOYMENT
from keyloom.plans.music.tables import ALBUMS, COUNTRIES, PERFORMERS
from keyloom.plans.registry import get_store_tables
from keyloom.plans.weather.tables import READINGS, SKY_LABELS, STATIONS
from keyloom.runtime import run_concurrently, materialize, materialize_and_count
from keyloom.sources.loading import null_key_reason, quarantine, rejected_rows_spec
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

BASE_TABLES = (
    PERFORMERS,
    ALBUMS,
    COUNTRIES,
    STATIONS,
    READINGS,
    SKY_LABELS,
    UNEMPLOYMENT,
)

SOURCE_KEY = "source_key"


def migrate_table(
    source: Store,
    target: Store,
    spec: TableSpec,
    transform: Transform | None = None,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert a table into the target, preserving its other rows, and return column statistics.

    ``transform`` may modify or drop rows, but must preserve the ``source_key`` column. Its output
    is deduplicated on the target key, keeping the row with the smallest source key. Duplicates and
    rows with a null key column are quarantined in the target.

    Returns:
        One row per column, with the target row count (``stored``), the number of rows quarantined
        by this run (``set_aside``), and the column's ``nulls`` and ``distinct_values`` counts in
        the target.
    """
    source_df = source.read(spec)
    if transform is None and key is None:
        return _summarize_migrated_table(
            spec.name, target.table(spec).upsert(source_df).read(), set_aside=0
        )
    transformed = (transform or unchanged)(
        source_df.withColumn(SOURCE_KEY, F.struct(*spec.key))
    )
    columns = dict(transformed.drop(SOURCE_KEY).dtypes)
    target_spec = (
        TableSpec(spec.name, columns, tuple(key))
        if key
        else replace(spec, columns=columns)
    )
    valid = transformed.filter(has_non_null_key(target_spec.key))
    deduplicated = materialize(
        top_k_per_group(valid, target_spec.key, [F.asc(SOURCE_KEY)], 1, "_place")
    )
    reason = F.coalesce(null_key_reason(target_spec.key), F.lit("repeated_key"))
    rejected, rejected_count = materialize_and_count(
        transformed.join(deduplicated, SOURCE_KEY, "left_anti").withColumn(
            "reason", reason
        )
    )
    transformed_spec = TableSpec(spec.name, dict(transformed.dtypes), (SOURCE_KEY,))
    quarantine(
        target,
        rejected_rows_spec(
            target_spec.named(f"{spec.name}_migration"), transformed_spec
        ),
        rejected,
    )
    return _summarize_migrated_table(
        spec.name, target.table(target_spec).upsert(deduplicated).read(), rejected_count
    )


def migrate_tables(
    source: Store,
    target: Store,
    tables: Sequence[str] | None = None,
    transforms: Mapping[str, Transform] | None = None,
    keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Copy some or all tables to another store, with a transform and a new key for any of them."""
    specs, transforms, keys = get_store_tables(source), transforms or {}, keys or {}
    if unknown := {*(tables or ()), *transforms, *keys} - specs.keys():
        raise ValueError(
            f"no table {', '.join(sorted(unknown))}; there are {', '.join(specs)}"
        )
    migrations = (
        partial(
            migrate_table,
            source,
            target,
            specs[name],
            transforms.get(name),
            keys.get(name),
        )
        for name in dict.fromkeys(tables or specs)
    )
    return union_all(run_concurrently(source.spark, *migrations))


def _summarize_migrated_table(
    table_name: str, target_df: DataFrame, set_aside: int
) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("stored"),
            F.lit(set_aside).cast("long").alias("set_aside"),
            F.count_if(F.col(name).isNull()).alias("nulls"),
            F.count_distinct(name).alias("distinct_values"),
        )
        for name in target_df.columns
    )
    summary = target_df.agg(F.array(*column_stats).alias("columns"))
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the base tables, trimming titles and re-keying albums, and return column stats."""
    return migrate_tables(
        Store(spark, data_dir),
        Store.scratch(spark),
        [spec.name for spec in BASE_TABLES],
        transforms={
            ALBUMS.name: lambda albums: albums.withColumn("title", F.trim("title"))
        },
        keys={ALBUMS.name: ("performer", "title")},
    )

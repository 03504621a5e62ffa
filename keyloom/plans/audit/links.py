"""Referential integrity checks. Stores do not enforce foreign keys, so joins can drop rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import union_all
from keyloom.plans.music.tables import ALBUMS, COUNTRIES, PERFORMERS
from keyloom.plans.weather.tables import READINGS, SKY_LABELS, STATION, STATIONS
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

# Foreign keys as (child table, foreign key column, parent table).
LINKS = (
    (ALBUMS, "performer", PERFORMERS),
    (ALBUMS, "country", COUNTRIES),
    (PERFORMERS, "country", COUNTRIES),
    (READINGS, STATION, STATIONS),
    (READINGS, "sky_condition", SKY_LABELS),
)


def audit_link(
    store: Store, child: TableSpec, foreign_key: str, parent: TableSpec
) -> DataFrame:
    """Count null and unmatched foreign keys in one row. Each distinct value is joined once."""

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    (key,) = parent.key
    value_counts = store.read(child).groupBy(F.col(foreign_key).alias("value")).count()
    parent_keys = store.read(parent).select(
        F.col(key).alias("value"), F.lit(True).alias("listed")
    )
    is_dangling = F.col("value").isNotNull() & F.col("listed").isNull()
    return value_counts.join(parent_keys, "value", "left").agg(
        F.lit(f"{child.name}.{foreign_key}").alias("link"),
        count_rows_where(F.lit(True)).alias("total_rows"),
        count_rows_where(F.col("value").isNull()).alias("null_rows"),
        count_rows_where(is_dangling).alias("dangling_rows"),
        F.count_if(is_dangling).alias("dangling_values"),
    )


def dangling_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct values of each foreign key that have no matching parent row."""
    store = Store(spark, data_dir)
    return union_all(audit_link(store, *link) for link in LINKS)

"""Skew profiling for candidate leading keys, to run before changing a table's key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import union_all
from keyloom.operators.merge import has_non_null_key
from keyloom.plans.messages.keywords import MESSAGES
from keyloom.plans.music.tables import ALBUMS, PERFORMERS
from keyloom.plans.weather.tables import READINGS, STATION
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

CANDIDATE_KEYS = (
    (ALBUMS, ("performer",)),
    (ALBUMS, ("country", "year")),
    (PERFORMERS, ("country",)),
    (READINGS, (STATION,)),
    (READINGS, ("year", "month")),
    (MESSAGES, ("user_id",)),
)


def profile_key(
    store: Store, table: TableSpec, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row with a key's group size statistics and its count of rows with a null in it."""
    group_size = F.when(has_non_null_key(key_columns), F.col("count"))
    key_counts = store.read(table).groupBy(*key_columns).count()
    return key_counts.agg(
        F.lit(table.name).alias("table_name"),
        F.lit(",".join(key_columns)).alias("leading_key"),
        F.count(group_size).alias("groups"),
        F.avg(group_size).alias("mean_rows"),
        F.max(group_size).alias("largest_rows"),
        F.try_divide(F.max(group_size), F.sum(group_size)).alias("largest_share"),
        F.coalesce(
            F.sum(F.when(~has_non_null_key(key_columns), F.col("count"))), F.lit(0)
        ).alias("unkeyed_rows"),
    )


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardinality and largest group size of each candidate leading key."""
    store = Store(spark, data_dir)
    return union_all(profile_key(store, table, key) for table, key in CANDIDATE_KEYS)

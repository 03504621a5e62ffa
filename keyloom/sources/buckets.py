"""Bucketed tables, for joins on the table key that shuffle only the other side."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import HOT_KEY_ROWS, MAX_HOT_KEYS, find_hot_keys
from keyloom.runtime import materialize, materialize_and_count
from keyloom.sources.spec import TableSpec


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table for ``spec`` at ``path``, hashed by key into ``buckets`` sorted files."""

    spec: TableSpec
    path: str
    buckets: int

    def write(self, df: DataFrame) -> BucketedTable:
        """Write ``df`` with one file per bucket."""
        key = self.spec.key
        (
            self.spec.bind(df)
            .repartition(self.buckets, *key)
            .write.bucketBy(self.buckets, *key)
            .sortBy(*key)
            .saveAsTable(self._catalog_name, format="parquet", path=self.path)
        )
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its bucketing metadata, even if another session wrote it."""
        key = ", ".join(f"`{name}`" for name in self.spec.key)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._catalog_name} ({self.spec.schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets:d} BUCKETS LOCATION :path",
            {"path": self.path},
        )
        return spark.table(self._catalog_name)

    def look_up(self, df: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
        """Inner-join ``df`` to the table on its key, without shuffling the table.

        Salting would defeat the bucketing, so rows with hot keys skip the shuffle and are
        broadcast-joined to the matching table rows, of which there are at most ``MAX_HOT_KEYS``.
        """
        table = self.read(df.sparkSession)
        key = list(self.spec.key)
        hot_keys, count = materialize_and_count(
            find_hot_keys(df, key, hot_key_rows, MAX_HOT_KEYS)
        )

        def join_by_bucket(left_df: DataFrame) -> DataFrame:
            return left_df.repartition(self.buckets, *key).join(
                table.hint("merge"), key
            )

        if not count:
            return join_by_bucket(df)
        hot_keys = F.broadcast(hot_keys.select(*key))
        hot_matches = df.join(
            F.broadcast(materialize(table.join(hot_keys, key, "left_semi"))), key
        )
        return join_by_bucket(df.join(hot_keys, key, "left_anti")).unionByName(
            hot_matches
        )

    @property
    def _catalog_name(self) -> str:
        return f"{self.spec.name}_{hashlib.sha256(self.path.encode()).hexdigest()[:12]}"

"""A versioned table with primary key upsert semantics."""

from __future__ import annotations

import dataclasses
import math
import uuid
from collections.abc import Callable, Sequence, Set
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.joins import fits_broadcast, union_all
from keyloom.operators.merge import (
    latest_per_cell,
    latest_per_key,
    patch_per_key,
    sum_per_key,
)
from keyloom.runtime import (
    cached,
    estimate_plan_bytes,
    estimate_file_bytes,
    get_sort_task_count,
)
from keyloom.sources.records import bind_schema
from keyloom.sources.spec import TableSpec
from keyloom.sources.versions import (
    Load,
    Version,
    list_old_version_files,
    publish_version,
)

if TYPE_CHECKING:
    from keyloom.sources.store import Store

_PARTITION = "_partition"

# Cap automatic repartitioning, because each version's manifest lists every partition.
MAX_PARTITIONS = 1 << 16

# Compact partitions once small writes have left this many excess files per partition.
_FILES_PER_PARTITION = 4

# Merge precedence, lowest to highest: null (existing row), false (delete), true (upsert).
_INCOMING = "_incoming"

Combine = Callable[[DataFrame, Sequence[str]], DataFrame]


class KeyedTable:
    """A table with one row per key, in files sorted by key. Get one from :meth:`Store.table`.

    The partition count scales with table size, and a merge rewrites only the affected partitions.
    Within those, only existing rows that share a leading key with the changes are shuffled. That
    shuffle both merges and co-locates them. The remaining rows are copied without a shuffle.

    A write creates the table if needed, and fails without committing if any key column is null.
    Concurrent writers are not supported.
    """

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self.store = store
        self.spec = spec

    def exists(self) -> bool:
        """Return whether the table has been written or has an initial snapshot."""
        return self._version().number > 0 or self.store.has_snapshot(self.spec)

    def edition(self) -> int:
        """Return the current version number, which is the number of committed writes."""
        return self._version().number

    def has_applied(self, load: Load) -> bool:
        """Return whether ``load`` has already been applied, making a retry a no-op."""
        return self._version().includes(load)

    def has_files(self) -> bool:
        """Return whether the table has data files, without scanning them. They may be empty."""
        return self.sql_source() is not None

    def sql_source(self) -> str | None:
        """Return a Spark SQL ``FROM`` reference to the current files, or None if there are none."""
        version = self._version()
        if not version.number:
            return self.store.snapshot_source(self.spec)
        path_glob = self.store.folder.path(
            "{" + ",".join(version.folders.values()) + "}"
        )
        return f"{version.file_format}.`{path_glob}`" if version.folders else None

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        version = self._version()
        return self._scan(version) if version.number else self.store.snapshot(self.spec)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions needed to look up the keys in ``keys_df``."""
        version = self._version()
        if not version.is_divided:
            return self.read()
        return self._scan(version.only(self._touched(keys_df, version)))

    def read_splits(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read only the partitions whose hyphen-joined ``split_by`` values match ``predicate``."""
        version = self._version()
        if not version.is_divided:
            return self.read()
        return self._scan(
            version.only(
                {p for p in version.folders if predicate(p.rpartition("-")[0])}
            )
        )

    def create(self) -> KeyedTable:
        """Create an empty table if it does not already exist."""
        return self if self.exists() else self.truncate()

    def truncate(self) -> KeyedTable:
        """Delete all rows and clear the record of applied loads."""
        return self._publish(self._version().emptied())

    def rebuild(self, df: DataFrame, in_segments: bool = False) -> KeyedTable:
        """Atomically overwrite the table. ``df`` must not contain duplicate keys.

        ``in_segments`` skips the shuffle and writes each partition of ``df`` as its own file,
        sorted by key. This suits read-only tables, since a merge rewrites all of those files.
        """
        validated_df = self._keyed(self.spec.bind(df))
        empty_version = self._version().emptied()
        if in_segments:
            version = _empty_repartitioned_version(empty_version, 1)
            return self._store(
                validated_df.withColumns(_partition_columns(version.spec)), version
            )
        return self._write(validated_df, empty_version)

    def replace(self, df: DataFrame, latest_by: str | None = None) -> KeyedTable:
        """Atomically overwrite the table, keeping the row with the highest ``latest_by`` per key."""
        return self._write(self._latest(df, latest_by), self._version().emptied())

    def upsert(self, df: DataFrame, latest_by: str | None = None) -> KeyedTable:
        """Upsert full rows. If keys are duplicated, pass ``latest_by`` to keep the latest row."""
        if latest_by or self.spec.version:
            incoming_df = self._latest(df, latest_by)
            if not self.has_files():
                return self._write(incoming_df, self._version())
        else:
            incoming_df = self._keyed(self.spec.bind(df))
        return self._merge(
            incoming_df.withColumn(_INCOMING, F.lit(True)), self._latest_wins
        )

    def upsert_columns(
        self, df: DataFrame, latest_by: str | None = None, changed: str | None = None
    ) -> KeyedTable:
        """Upsert only the columns in ``df``, including null values, and leave the rest unchanged.

        ``changed`` names an array column listing which of those columns each row updates. Each
        cell takes its value from the update with the highest ``latest_by``.
        """
        update_cols = [name for name in self.spec.values if name in df.columns]
        dtypes = {name: self.spec.columns.get(name, dtype) for name, dtype in df.dtypes}
        updates_df = self._keyed(bind_schema(df, dtypes))
        patches_df = latest_per_cell(
            updates_df, self.spec.key, update_cols, latest_by, changed
        )
        return self._merge(patches_df, partial(patch_per_key, columns=update_cols))

    def add(
        self, df: DataFrame, load: Load | None = None, drop_zeros: bool = False
    ) -> KeyedTable:
        """Increment each non-key column by the corresponding values in ``df``.

        Set ``drop_zeros`` for tables where an all-zero row is equivalent to a missing row.
        """
        sum_counters = partial(
            sum_per_key, counters=self.spec.values, drop_zeros=drop_zeros
        )
        return self.accumulate(self.spec.bind(df), sum_counters, load)

    def accumulate(
        self, df: DataFrame, combine: Combine, load: Load | None = None
    ) -> KeyedTable:
        """Aggregate ``df`` into the table with ``combine``, which must return one row per key."""
        return self._merge(
            self.spec.bind(combine(self._keyed(df), self.spec.key)), combine, load
        )

    def remove(self, keys_df: DataFrame) -> KeyedTable:
        """Delete the rows whose keys appear in ``keys_df``."""
        return self.apply_changes(
            keys_df, upserted=self._scan(self._version().emptied())
        )

    def apply_changes(
        self, removed: DataFrame, upserted: DataFrame, load: Load | None = None
    ) -> KeyedTable:
        """Atomically delete the keys in ``removed`` and then upsert the rows in ``upserted``."""
        deletes_df = removed.select(*self.spec.key).withColumn(_INCOMING, F.lit(False))
        changes_df = union_all(
            [upserted.withColumn(_INCOMING, F.lit(True)), deletes_df]
        )
        return self._merge(
            self._keyed(self.spec.bind(changes_df, _INCOMING)), self._latest_wins, load
        )

    def repartition(self, num_partitions: int) -> KeyedTable:
        """Rewrite the table into ``num_partitions`` partitions, or more if its size requires it."""
        return self._write(
            self.read(), _empty_repartitioned_version(self._version(), num_partitions)
        )

    def unused_paths(self) -> list[str]:
        """List paths the current version does not need. Delete them only when the table is idle."""
        folder = self.store.folder
        data_dir = f"{self.spec.name}/data"
        data_paths = {f"{data_dir}/{name}" for name in folder.names(f"{data_dir}/*-*")}
        unused = data_paths.difference(self._version().folders.values())
        return sorted(
            map(folder.path, [*unused, *list_old_version_files(folder, self.spec.name)])
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        def require_non_null(name: str) -> Column:
            return F.coalesce(
                name, F.raise_error(f"null key column {name} in {self.spec.name}")
            )

        return df.withColumns({name: require_non_null(name) for name in self.spec.key})

    def _latest(self, df: DataFrame, latest_by: str | None) -> DataFrame:
        order_cols = [
            name for name in dict.fromkeys((self.spec.version, latest_by)) if name
        ]
        validated_df = self._keyed(self.spec.bind(df, *order_cols))
        return latest_per_key(validated_df, self.spec.key, order_cols).select(
            *self.spec.columns
        )

    def _latest_wins(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        order_cols = [name for name in (self.spec.version, _INCOMING) if name]
        return latest_per_key(df, key, order_cols).filter(
            F.coalesce(_INCOMING, F.lit(True))
        )

    def _merge(
        self, changes_df: DataFrame, combine: Combine, load: Load | None = None
    ) -> KeyedTable:
        """Merge ``changes_df`` into the table, rewriting the affected partitions."""
        version = self._version()
        if version.includes(load):
            return self
        version = version.after(load)
        size_bytes = estimate_file_bytes(changes_df)
        if not version.is_divided:
            existing_df = self.read() if self.exists() else self._scan(version)
            size_bytes += estimate_file_bytes(existing_df)
            return self._write(
                union_all([existing_df, changes_df]),
                version.only(()),
                combine,
                size_bytes,
            )
        with cached(changes_df):
            affected = self._touched(changes_df, version)
            if not affected:
                return self
            existing_df = self._scan(version.only(affected))
            if self._oversize(existing_df, affected) > 1 and (
                resized := self._finer(version)
            ):
                return self._write(
                    union_all([self._scan(version), changes_df]), resized, combine
                )
            merge_df, passthrough_df = self._separated(
                existing_df, changes_df, len(affected)
            )
            size_bytes += (
                estimate_plan_bytes(existing_df) if passthrough_df is None else 0
            )
            df = _repartition_for_write(
                union_all([merge_df, changes_df]),
                version.spec,
                combine,
                size_bytes,
                passthrough_df,
            )
            return self._store(
                df, version.only(version.folders.keys() - affected), affected
            )

    def _oversize(self, existing_df: DataFrame, partitions: Set[str]) -> int:
        """Return the ratio of average partition size to target size, rounded down."""
        return estimate_plan_bytes(existing_df) // (
            len(partitions) * self.store.partition_bytes
        )

    def _finer(self, version: Version) -> Version | None:
        """Return an empty version with more partitions, or None if the count should not grow.

        Uses the size of the whole table to distinguish overall growth from a single hot key.
        """
        factor = self._oversize(self._scan(version), version.folders.keys())
        num_partitions = min(version.spec.partitions * factor, MAX_PARTITIONS)
        return (
            _empty_repartitioned_version(version, num_partitions)
            if num_partitions > version.spec.partitions
            else None
        )

    def _separated(
        self, existing_df: DataFrame, changes_df: DataFrame, num_partitions: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split existing rows into those to merge and those that can skip the shuffle.

        Returns ``(existing_df, None)`` if compaction is due or the split is not worth its cost.
        """
        leading_key = self.spec.key[0]
        changed_keys_df = changes_df.select(leading_key).distinct()
        excess_files = len(existing_df.inputFiles()) - get_sort_task_count(
            estimate_plan_bytes(existing_df)
        )
        needs_compaction = excess_files >= _FILES_PER_PARTITION * num_partitions
        if (
            needs_compaction
            or fits_broadcast(existing_df)
            or not fits_broadcast(changed_keys_df)
        ):
            return existing_df, None
        merge_df = existing_df.join(changed_keys_df, leading_key, "left_semi")
        return merge_df, existing_df.join(changed_keys_df, leading_key, "left_anti")

    def _write(
        self,
        df: DataFrame,
        empty_version: Version,
        combine: Combine | None = None,
        size_bytes: int = 0,
    ) -> KeyedTable:
        """Overwrite the table with ``df``, optionally combined per key and partitioned by size."""
        size_bytes = size_bytes or estimate_file_bytes(df)
        if not empty_version.spec.split_by:
            min_partitions = min(
                math.ceil(size_bytes / self.store.partition_bytes), MAX_PARTITIONS
            )
            empty_version = _empty_repartitioned_version(
                empty_version, max(empty_version.spec.partitions, min_partitions)
            )
        return self._store(
            _repartition_for_write(df, empty_version.spec, combine, size_bytes),
            empty_version,
        )

    def _store(
        self, df: DataFrame, base: Version, partitions: Set[str] | None = None
    ) -> KeyedTable:
        """Write the pre-partitioned ``df`` to new folders and commit them on top of ``base``.

        Passing the ``partitions`` that ``df`` covers avoids listing all existing folders.
        """
        folder = self.store.folder
        data_dir = f"{self.spec.name}/data"
        write_id = f"{base.number + 1:012d}-{uuid.uuid4().hex[:8]}"
        if base.spec.is_partitioned:
            output_df = df.withColumn(
                _PARTITION, F.concat(_PARTITION, F.lit(f".{write_id}"))
            )
            writer = self.store.writer(
                output_df.sortWithinPartitions(_PARTITION, *base.spec.order())
            )
            writer.save(folder.path(data_dir), base.file_format, "append", _PARTITION)
            if partitions is None:
                dir_names = folder.names(f"{data_dir}/{_PARTITION}=*.{write_id}")
                partitions = {
                    name.partition("=")[2].partition(".")[0] for name in dir_names
                }
            paths = {
                part: f"{data_dir}/{_PARTITION}={part}.{write_id}"
                for part in partitions
            }
            new_folders = {
                part: path for part, path in paths.items() if folder.exists(path)
            }
        else:
            new_folders = {"0": f"{data_dir}/{write_id}"}
            writer = self.store.writer(df.sortWithinPartitions(*base.spec.order()))
            writer.save(folder.path(new_folders["0"]), base.file_format)
        return self._publish(
            dataclasses.replace(base, folders={**base.folders, **new_folders})
        )

    def _touched(self, df: DataFrame, version: Version) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        return set(df.agg(F.collect_set(version.spec.partition_of_row())).first()[0])

    def _scan(self, version: Version) -> DataFrame:
        paths = [self.store.folder.path(name) for name in version.folders.values()]
        return self.store.reader().load(paths, version.file_format, self.spec.schema)

    def _version(self) -> Version:
        spec = self.spec
        version = self.store.version_of(spec.name)
        if version and (version.spec.columns, version.spec.key) != (
            spec.columns,
            spec.key,
        ):
            raise ValueError(f"{spec.name} is stored with other columns or another key")
        return version or Version(0, spec, self.store.file_format)

    def _publish(self, version: Version) -> KeyedTable:
        next_version = dataclasses.replace(version, number=version.number + 1)
        publish_version(self.store.folder, self.spec.name, next_version)
        return self


def _empty_repartitioned_version(version: Version, num_partitions: int) -> Version:
    """Return a copy of ``version`` with no data folders and the given partition count."""
    spec = dataclasses.replace(version.spec, partitions=num_partitions)
    return dataclasses.replace(version, spec=spec, folders={})


def _partition_columns(spec: TableSpec) -> dict[str, Column]:
    return {_PARTITION: spec.partition_of_row()} if spec.is_partitioned else {}


def _repartition_for_write(
    df: DataFrame,
    spec: TableSpec,
    combine: Combine | None,
    size_bytes: int,
    passthrough_df: DataFrame | None = None,
) -> DataFrame:
    """Shuffle ``df`` once to cluster rows by leading key without overloading any task.

    Range partitioning on the full key always achieves this, at the cost of a sampling pass. For
    unpartitioned tables, hash partitioning also works if the key is a single column, or if there
    is no ``combine`` step, in which case Spark can split a skewed key across files.
    ``passthrough_df`` is unioned into the result without a shuffle.

    Spark sizes range partitions by compressed bytes and caps their count at the session setting,
    so the count is set explicitly when the input file size, ``size_bytes``, requires more tasks
    than there are cores.
    """
    partition_cols = _partition_columns(spec)
    df = df.withColumns(partition_cols)
    if partition_cols or (combine and len(spec.key) > 1):
        num_tasks = get_sort_task_count(size_bytes)
        count_args = (
            [num_tasks]
            if num_tasks > df.sparkSession.sparkContext.defaultParallelism
            else []
        )
        df = df.repartitionByRange(
            *count_args, *partition_cols, *spec.order(whole_key=True)
        )
    else:
        df = (
            df.repartition(spec.key[0])
            if combine
            else df.hint("rebalance", spec.key[0])
        )
    if combine:
        df = spec.bind(combine(df, [*partition_cols, *spec.key]), *partition_cols)
    return (
        df
        if passthrough_df is None
        else df.unionByName(passthrough_df.withColumns(partition_cols))
    )

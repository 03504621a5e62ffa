"""A namespace of keyed tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from keyloom.runtime import scratch_path
from keyloom.sources.files import Folder
from keyloom.sources.spec import TableSpec
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import Version, latest_version

PARTITION_BYTES = 32 << 20

_SAVED = ".saved"


class Store:
    """A folder of tables, created on first write.

    Until a table is first written, reads fall back to its *snapshot*: plain Parquet at
    ``<root>/<table>.parquet``, or else the same table in the ``base`` store. Snapshots are
    read-only, so a store layered on another acts as a writable zero-copy clone.

    Args:
        spark: The session used to read and write tables.
        root: A path or URI on any file system that Spark is configured for.
        base: The underlying store for copy-on-write.
        file_format: The format for new tables, ``parquet`` or ``orc``.
        options: Reader, writer and file system options scoped to this store.
        partition_bytes: The approximate size a partition can reach before its table is
            repartitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Store | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_bytes: int = PARTITION_BYTES,
    ) -> None:
        self.spark = spark
        self.base = base
        self.file_format = file_format
        self.options = dict(options or {})
        self.partition_bytes = partition_bytes
        self.folder = Folder(spark, str(root), self.options)
        self._seen_versions: dict[str, int] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> Store:
        """Create a store in the cluster's shared folder, either empty or cloned from ``base``."""
        return cls(
            spark, scratch_path(spark, "store"), cls(spark, base) if base else None
        )

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return a handle to the table defined by ``spec``, which may not exist yet."""
        return KeyedTable(self, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows."""
        return self.table(spec).read()

    def version_of(self, table_name: str) -> Version | None:
        """Return a table's current version. Only the first call lists the full version history."""
        version = latest_version(
            self.folder, table_name, self._seen_versions.get(table_name, 0)
        )
        self._seen_versions[table_name] = version.number if version else 0
        return version

    def written_tables(self) -> list[TableSpec]:
        """Return the specs of all tables that have been written to this store."""
        versions = map(self.version_of, self.folder.names("*"))
        return [version.spec for version in versions if version]

    def has_snapshot(self, spec: TableSpec) -> bool:
        """Return whether a table has an initial snapshot, either here or in the base store."""
        in_base = self.base is not None and self.base.table(spec).exists()
        return in_base or self.folder.exists(f"{spec.name}.parquet")

    def snapshot(self, spec: TableSpec) -> DataFrame:
        """Read the snapshot that backs a table until its first write."""
        name = f"{spec.name}.parquet"
        if self.folder.exists(name):
            return spec.bind(self.reader().parquet(self.folder.path(name)))
        if self.base is None:
            raise FileNotFoundError(f"no table {spec.name} in {self.folder.root}")
        return self.base.read(spec)

    def snapshot_source(self, spec: TableSpec) -> str | None:
        """Return a Spark SQL ``FROM`` reference to the files behind :meth:`snapshot`."""
        name = f"{spec.name}.parquet"
        if self.folder.exists(name):
            return f"parquet.`{self.folder.path(name)}`"
        return self.base.table(spec).sql_source() if self.base else None

    @contextmanager
    def saving(self, name: str) -> Iterator[str]:
        """Yield a new path for a model or export, and write a marker file if the block succeeds."""
        save_path = f"{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        yield self.folder.path(save_path)
        self.folder.publish_text(save_path + _SAVED, "")

    def has_saved(self, name: str) -> bool:
        """Return whether :meth:`saving` has ever succeeded for ``name``."""
        return self.folder.last_name(f"{name}/*{_SAVED}") is not None

    def last_saved(self, name: str) -> str:
        """Return the path of the latest successful :meth:`saving` for ``name``."""
        marker = self.folder.last_name(f"{name}/*{_SAVED}")
        if marker is None:
            raise FileNotFoundError(
                f"nothing has been saved at {self.folder.path(name)}"
            )
        return self.folder.path(f"{name}/{marker.removesuffix(_SAVED)}")

    def reader(self) -> DataFrameReader:
        """Return a reader with this store's format and options."""
        return self.spark.read.format(self.file_format).options(**self.options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer with this store's format and options, in ``errorifexists`` mode."""
        return df.write.format(self.file_format).options(**self.options)

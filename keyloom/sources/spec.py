"""Schema, primary key and storage layout definitions for keyed tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.sources.records import bind_schema


def hash_partition_expr(*exprs: str, num_buckets: int = 4096) -> str:
    """Return a ``split_by`` SQL expression that hashes ``exprs`` into ``num_buckets`` buckets."""
    return f"pmod(hash({', '.join(exprs)}), {num_buckets:d})"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and storage layout. Nothing is inferred from the data.

    Attributes:
        name: The table's name in its store.
        columns: An ordered mapping of column name to Spark SQL type.
        key: The primary key columns. They also define the sort order, so rows that share a key
            prefix are co-located.
        descending: The key columns that are sorted in descending order.
        unsorted: Trailing key columns to skip when sorting because no read depends on their order.
        version: A column that resolves upsert conflicts. The row with the highest value is kept,
            regardless of write order.
        split_by: Low-cardinality SQL expressions over key columns, such as a day, to partition by.
            Each distinct combination of values is a *split*. Partition names sort by the string
            form of these values.
        partitions: The number of hash partitions on the first key column within each split. A
            write rewrites only the affected partitions. The count increases as the table grows.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    descending: tuple[str, ...] = ()
    unsorted: tuple[str, ...] = ()
    version: str | None = None
    split_by: tuple[str, ...] = ()
    partitions: int = 1

    def __post_init__(self) -> None:
        if not self.key or not set(self.key) <= set(self.columns):
            raise ValueError(f"the key of {self.name} must consist of its columns")
        if not {*self.descending, *self.unsorted} <= set(self.key):
            raise ValueError(
                f"only key columns of {self.name} can be descending or unsorted"
            )
        if self.version is not None and self.version not in self.values:
            raise ValueError(
                f"the version of {self.name} must be a column outside its key"
            )

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def is_partitioned(self) -> bool:
        """Whether the table can have more than one partition."""
        return self.partitions > 1 or bool(self.split_by)

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def order(self, whole_key: bool = False) -> list[Column]:
        """Return the storage sort order, or a total order over the full key if ``whole_key``."""
        sort_cols = (
            name for name in self.key if whole_key or name not in self.unsorted
        )
        return [
            F.desc(name) if name in self.descending else F.asc(name)
            for name in sort_cols
        ]

    def partition_of_row(self) -> Column:
        """Return each row's partition name: ``split_by`` values and hash bucket, hyphen-joined."""
        bucket = F.pmod(F.hash(self.key[0]), F.lit(self.partitions)).cast("string")
        values = (F.expr(expr).cast("string") for expr in self.split_by)
        return F.concat_ws(
            "-", *(F.regexp_replace(v, r"[^\w-]", "_") for v in values), bucket
        )

    def bind(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the table's columns, cast to their declared types, followed by ``extra_cols``."""
        dtypes = dict(df.dtypes)
        extra_fields = {
            name: dtypes[name] for name in extra_cols if name not in self.columns
        }
        return bind_schema(df, {**self.columns, **extra_fields})
